"""Test order-dependent operators against brute-force results on the default and large-input code paths."""

from itertools import accumulate
from random import Random
from statistics import median

import pytest

from normwright.operators.ordering import (
    as_of_join,
    compute_exact_medians,
    top_n_per_group,
    next_row,
    previous_row,
    running_max,
    running_sum,
    scan_groups,
    with_row_id,
)
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

SKEWED_GROUP_KEYS = ["hot", "hot", "hot", None, "", "z"]


@pytest.fixture(params=["plain", "sliced"])
def either_route(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


def test_running_values_carry_across_partitions(spark, either_route):
    rng = Random(4)
    rows = [
        (
            rng.choice(SKEWED_GROUP_KEYS),
            step,
            rng.randint(-5, 9),
            rng.choice([None] * 30 + [step]),
        )
        for step in range(200)
    ]
    result_df = scan_groups(
        create_dataframe(
            spark,
            "key string, step int, value int, rare int",
            rng.sample(rows, len(rows)),
        ),
        ["key"],
        ["step"],
        sum=running_sum("value"),
        highest=running_max("rare"),
        earlier=previous_row("step"),
        later=next_row("step"),
    )
    expected = []
    for key, step, _, _ in rows:
        window_rows, following_rows = (
            [row for row in rows if row[0] == key and (row[1] > step) == is_after]
            for is_after in (False, True)
        )
        max_value = max(
            (row[3] for row in window_rows if row[3] is not None), default=None
        )
        lag_and_lead = window_rows[-2][1] if len(window_rows) > 1 else None, (
            following_rows[0][1] if following_rows else None
        )
        expected.append(
            (step, sum(row[2] for row in window_rows), max_value, *lag_and_lead)
        )
    assert (
        collect_sorted_rows(
            result_df.selectExpr(
                "step", "sum", "highest", "earlier.step AS a", "later.step AS b"
            )
        )
        == expected
    )


def test_rows_are_numbered_without_gaps(spark, either_route):
    rng = Random(5)
    rows = [(f"file {i:03}", rng.randint(0, 4)) for i in range(100)]
    df = create_dataframe(
        spark, "path string, size bigint", rng.sample(rows, len(rows))
    )
    assert collect_sorted_rows(with_row_id(df, ["path"], first=7)) == [
        (*row, row_id) for row_id, row in enumerate(rows, 7)
    ]
    start_ids = accumulate((size for _, size in rows), initial=1)
    assert collect_sorted_rows(with_row_id(df, ["path"], span="size")) == [
        (*row, start_id) for row, start_id in zip(rows, start_ids)
    ]


def test_medians_are_exact_for_odd_and_even_groups(spark, either_route):
    rng = Random(6)
    groups = {
        size: [rng.choice([1, 2, 2, 3.5, 7, 8, 9]) for _ in range(size)]
        for size in range(1, 25)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_exact_medians(
        create_dataframe(spark, "key int, value double", rows), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (size, size, median(values)) for size, values in groups.items()
    ]


def test_as_of_join_matches_facts_to_effective_version(spark, either_route):
    rng = Random(7)
    facts = [
        (rng.choice(SKEWED_GROUP_KEYS), rng.randint(0, 9), fact_id)
        for fact_id in range(80)
    ]
    versions = [
        (rng.choice(SKEWED_GROUP_KEYS[:-1]), rng.randint(2, 9), version)
        for version in range(25)
    ]
    versions.append(("", None, 99))
    expected = []
    for key, event_time, fact_id in facts:
        key_versions = [
            (valid_from or 0, version)
            for version_key, valid_from, version in versions
            if version_key == key
        ]
        if candidates := [entry for entry in key_versions if entry[0] <= event_time]:
            expected.append((fact_id, max(candidates)[1]))
    input_dfs = (
        create_dataframe(spark, "key string, time int, id int", facts),
        create_dataframe(spark, "key string, since int, version int", versions),
    )
    assert collect_sorted_rows(
        as_of_join(*input_dfs, ["key"], "time", ["since", "version"]), "id", "version"
    ) == sort_rows(expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id DESC"],
        2,
        "place",
    )
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
