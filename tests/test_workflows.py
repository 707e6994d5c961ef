"""Tests for the core workflows against hand-calculated expected results."""

from collections import Counter

import pytest

from normwright.columns import QUANTITY_COLUMNS
from normwright.errors import InputError, InvalidRowsError, MissingColumnsError
from normwright.plans.generation import collapse_repeated_assignments
from normwright.plans.quality import clean_assignments
from normwright.plans.snapshots import (
    changed_quantities,
    count_snapshot_diff,
    snapshot_diff,
)
from normwright.plans.workflows import (
    equipment_report,
    generate_equipment,
    generate_resources,
    recalculate_equipment,
)
from tests.support import create_dataframe, collect_sorted_rows
from tests.worked_example import (
    ASSIGNMENT_SCHEMA,
    ASSIGNMENTS,
    INVALID_TYPE_NORM,
    NORM_SCHEMA,
    NORMS,
    DUPLICATE_NORM,
)

NULLS, ZEROS = (None, None, None), (0, 0, 0)
RECALCULATED_QUANTITIES = [
    (100, 40, 60),
    (20, None, 20),
    (60, 20, 40),
    NULLS,
    NULLS,
    NULLS,
    ZEROS,
    (8, 8, 0),
]


@pytest.fixture
def assignments(spark):
    return create_dataframe(spark, ASSIGNMENT_SCHEMA, ASSIGNMENTS[::-1])


@pytest.fixture
def norms_with(spark):
    return lambda *extra_rows: create_dataframe(
        spark, NORM_SCHEMA, [*extra_rows, *NORMS]
    )


def collect_quantities(df):
    return [row[1:] for row in collect_sorted_rows(df, "row_id", *QUANTITY_COLUMNS)]


def count_generated_rows(df):
    columns = [
        "task_id",
        "rsrc_id",
        "rsrc_type",
        "TASK__status_code",
        *QUANTITY_COLUMNS,
    ]
    return Counter(collect_sorted_rows(df.filter("norm_row_id IS NOT NULL"), *columns))


def test_report_derives_equipment_and_drops_labor(assignments, norms_with):
    report_df = equipment_report(assignments, norms_with())
    assert collect_sorted_rows(
        report_df,
        "row_id",
        "target_qty",
        "calc_target_qty",
        "calc_act_qty",
        "calc_remain_qty",
        "calc_ok",
    ) == [
        (1, 100, *NULLS, None),
        (2, 20, *NULLS, None),
        (3, 7, 60, 20, 40, True),
        (4, 5, *NULLS, False),
        (5, 3, *NULLS, False),
        (6, None, *NULLS, None),
        (7, 9, *ZEROS, True),
    ]


def test_report_emits_one_row_per_matching_norm_and_suffixes_conflicting_columns(
    assignments, norms_with
):
    report_df = equipment_report(
        assignments, norms_with(DUPLICATE_NORM).selectExpr("*", "'bill' AS proj_id")
    )
    matched_rows = collect_sorted_rows(
        report_df.filter("row_id = 3"), "calc_target_qty", "proj_id", "proj_id_boq"
    )
    assert matched_rows == [(60, "P1", "bill"), (120, "P1", "bill")]


def test_report_preserves_raw_norm_resource_type(assignments, norms_with):
    report_df = equipment_report(
        assignments, norms_with((4, " B1", "E9 ", " machine\t", " 2"))
    )
    assert collect_sorted_rows(
        report_df.filter("row_id = 4"), "resource_type", "calc_target_qty"
    ) == [(" machine\t", 240)]


def test_recalculation_nulls_underivable_quantities_and_is_idempotent(
    assignments, norms_with
):
    unused_duplicate_norm = (4, "B1", "L1", "Labor", "3")
    recalculated_df = recalculate_equipment(
        assignments, norms_with(unused_duplicate_norm)
    )
    assert collect_quantities(recalculated_df) == RECALCULATED_QUANTITIES
    assert collect_sorted_rows(
        recalculate_equipment(recalculated_df, norms_with())
    ) == collect_sorted_rows(recalculated_df)


def test_duplicate_norm_rejects_only_affected_project(assignments, norms_with):
    result_df = recalculate_equipment(assignments, norms_with(DUPLICATE_NORM)).filter(
        "row_id IN (1, 3, 7)"
    )
    assert collect_sorted_rows(result_df, "row_id", "refused", "target_qty") == [
        (1, True, 100),
        (3, True, 7),
        (7, False, 0),
    ]


def test_equipment_generation_adds_one_row_per_assignment_and_matching_norm(
    assignments, norms_with
):
    result_df = generate_equipment(assignments, norms_with().drop("resource_type"))
    assert result_df.columns == [*assignments.columns, "norm_row_id"]
    assert (
        collect_quantities(result_df.filter("norm_row_id IS NULL"))
        == RECALCULATED_QUANTITIES
    )
    assert count_generated_rows(result_df) == {
        ("T1", "E1", "Nonlabor", "", 60, 20, 40): 4,
        ("T1", "L1", "Nonlabor", "", 240, 80, 160): 4,
        ("T2", "E1", "Nonlabor", "", *NULLS): 1,
        ("T2", "L1", "Nonlabor", "", *NULLS): 1,
        ("T3", "E2", "Nonlabor", "", *ZEROS): 2,
    }


def test_resource_generation_inherits_status_and_treats_nulls_as_zero(
    assignments, norms_with
):
    result_df = generate_resources(assignments, norms_with(INVALID_TYPE_NORM))
    existing_row_quantities = collect_quantities(
        result_df.filter("norm_row_id IS NULL")
    )
    assert existing_row_quantities == [
        (100, 40, 60),
        (20, 0, 20),
        (60, 20, 40),
        *[ZEROS] * 5,
    ]
    assert count_generated_rows(result_df) == {
        ("T1", "E1", "Nonlabor", "In Progress", 60, 20, 40): 4,
        ("T1", "L1", "Labor", "In Progress", 240, 80, 160): 4,
        ("T2", "E1", "Nonlabor", "Not Started", *ZEROS): 1,
        ("T2", "L1", "Labor", "Not Started", *ZEROS): 1,
        ("T3", "E2", "Nonlabor", None, *ZEROS): 2,
    }


@pytest.mark.parametrize(
    ("generate", "rate", "budget"),
    [
        (generate_equipment, "1", 120),
        (generate_equipment, "tbd", None),
        (generate_resources, "tbd", 0),
    ],
)
def test_generation_uses_last_duplicate_norm_even_if_unparseable(
    assignments, norms_with, generate, rate, budget
):
    result_df = generate(assignments, norms_with((*DUPLICATE_NORM[:-1], rate)))
    assert (
        collect_sorted_rows(
            result_df.filter("task_id = 'T1' AND rsrc_id = 'E1'"), "target_qty"
        )
        == [(budget,)] * 9
    )


def test_strict_generation_error_identifies_norm_with_invalid_type(
    assignments, norms_with
):
    with pytest.raises(InvalidRowsError, match="E7.*Non-Labor"):
        generate_resources(assignments, norms_with(INVALID_TYPE_NORM), strict=True)


@pytest.mark.parametrize(
    "workflow",
    [equipment_report, recalculate_equipment, generate_equipment, generate_resources],
)
def test_missing_columns_from_both_inputs_are_reported_in_one_error(
    assignments, norms_with, workflow
):
    with pytest.raises(
        MissingColumnsError, match="assignments .*rsrc_id, act_qty; boq_norms .*: norm"
    ):
        workflow(assignments.drop("rsrc_id", "act_qty"), norms_with().drop("norm"))


def test_rejects_export_column_that_conflicts_with_boq_norm_column(
    assignments, norms_with
):
    with pytest.raises(InputError, match="rename Norm"):
        equipment_report(assignments.selectExpr("*", "9 AS Norm"), norms_with())


def test_snapshot_diff_joins_only_on_trimmed_keys(spark):
    before_rows = [
        ("T1", "E1", 1, "x"),
        ("T1", "E1", 2, "x"),
        ("T2", "E1", 3, "x"),
        ("T3", None, 4, "x"),
    ]
    after_rows = [
        (5, " T1", "E1"),
        (6, "T1", "E1"),
        (7, "t2", "E1"),
        (8, "T3", None),
        (9, "T3", " "),
    ]
    before_df = create_dataframe(
        spark, "task_id string, rsrc_id string, qty int, `note.1` string", before_rows
    )
    after_df = create_dataframe(
        spark, "QTY int, TASK_ID string, rsrc_id string", after_rows
    )

    diff = snapshot_diff(before_df, after_df)
    assert (diff.removed.columns, diff.added.columns) == (
        before_df.columns,
        after_df.columns,
    )
    assert (
        collect_sorted_rows(diff.removed)
        == collect_sorted_rows(snapshot_diff(after_df, before_df).added)
        == [("T2", "E1", 3, "x")]
    )
    assert collect_sorted_rows(diff.added) == [(7, "t2", "E1"), (9, "T3", "")]
    assert collect_sorted_rows(diff.common, "qty_before", "qty_after") == [
        (1, 5),
        (1, 6),
        (2, 5),
        (2, 6),
        (4, 8),
    ]
    assert collect_sorted_rows(count_snapshot_diff(before_df, after_df)) == [
        ("added", 2, 2),
        ("common", 2, 5),
        ("removed", 1, 1),
    ]
    with pytest.raises(MissingColumnsError, match="^after .*rsrc_id"):
        snapshot_diff(before_df, after_df.drop("rsrc_id"))


def test_identical_snapshots_have_no_changed_quantities(spark):
    df = create_dataframe(
        spark,
        ASSIGNMENT_SCHEMA,
        [*ASSIGNMENTS, (9, "P2", "T9", "M1", "Material", None, "B1", "inf", "-inf")],
    )
    assert changed_quantities(df, df).isEmpty()


def test_cleaning_and_deduplication_are_idempotent(spark, assignments):
    cleaned_df = clean_assignments(assignments)
    assert collect_sorted_rows(clean_assignments(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )
    duplicated_df = assignments.union(
        assignments.selectExpr("row_id + 10", "* EXCEPT (row_id)")
    )
    deduplicated_df = collapse_repeated_assignments(duplicated_df)
    assert (
        sum(copies for (copies,) in collect_sorted_rows(deduplicated_df, "copies"))
        == 16
    )
    assert (
        collect_sorted_rows(collapse_repeated_assignments(deduplicated_df), "copies")
        == [(1,)] * 11
    )


@pytest.mark.parametrize("generate", [generate_equipment, generate_resources])
def test_generated_rows_default_non_string_optional_columns_to_null(
    assignments, norms_with, generate
):
    typed_df = assignments.selectExpr(
        "*", "4711L AS acct_id", "double(NULL) AS role_id", "'x' AS user_field_131"
    )
    generated_df = generate(typed_df, norms_with()).filter("norm_row_id IS NOT NULL")
    assert set(
        collect_sorted_rows(generated_df, "acct_id", "role_id", "user_field_131")
    ) == {(None, None, "")}


def test_snapshot_diff_preserves_input_column_named_outcome(assignments):
    diff = snapshot_diff(
        assignments.selectExpr("*", "'mine' AS outcome"),
        assignments.filter("row_id < 8"),
    )
    assert collect_sorted_rows(diff.removed, "row_id", "outcome") == [(8, "mine")]
    assert set(collect_sorted_rows(diff.common, "outcome_before")) == {("mine",)}
