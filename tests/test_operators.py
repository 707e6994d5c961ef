"""Test the DataFrame transformation, validation and update operators."""

from math import nan

import pytest
from pyspark.sql import functions as F

from normwright.errors import InvalidRowsError, MissingColumnsError
from normwright.functions import clean_text
from normwright.operators.checks import require_columns, require_inputs, validate_domain
from normwright.operators.cleaning import clean_columns, filter_types
from normwright.operators.frames import (
    append_rows,
    fill_zero,
    project_columns,
    rename_columns,
    union_widening,
)
from normwright.operators.updates import get_latest_by_key, update_by_key, update_where
from tests.support import create_dataframe, collect_sorted_rows


def test_rename_columns_swaps_names_and_ignores_missing_columns(spark):
    renamed_df = rename_columns(
        create_dataframe(spark, "a int, B int", [(1, 2)]),
        {"a": "b", "b": "BOQ Item No.", "c": "d"},
    )
    assert renamed_df.columns == ["b", "BOQ Item No."]
    assert collect_sorted_rows(
        fill_zero(project_columns(renamed_df, ["BOQ Item No."]), ["BOQ Item No."])
    ) == [(2,)]


def test_append_rows_conforms_to_target_schema(spark):
    target_df = create_dataframe(
        spark, "cost string, day date, id int", [("unpriced", None, 1)]
    )
    appended_df = append_rows(
        target_df,
        create_dataframe(spark, "ID bigint, extra int, cost int", [(2, 9, 0)]),
    )
    assert appended_df.dtypes == target_df.dtypes
    assert collect_sorted_rows(appended_df) == [("0", None, 2), ("unpriced", None, 1)]


def test_union_widening_fills_missing_columns_with_null(spark):
    union_df = union_widening(
        create_dataframe(spark, "a int, b int", [(1, 2)]),
        create_dataframe(spark, "c int, a int", [(3, 4)]),
    )
    assert collect_sorted_rows(union_df) == [(1, 2, None), (4, None, 3)]


def test_cleaning_accepts_numeric_columns(spark):
    df = create_dataframe(
        spark, "item double, task int, qty double", [(101.0, 7, nan), (1.5, None, 2.0)]
    )
    assert collect_sorted_rows(clean_columns(df, ["item", "task"], ["qty"])) == [
        ("1.5", None, 2.0),
        ("101", "7", None),
    ]


def test_missing_columns_are_reported_per_input(spark):
    df = create_dataframe(spark, "TASK_ID string", [])
    require_columns(df, ["task_id"], "before")
    with pytest.raises(
        MissingColumnsError, match="before lacks .*: a, b; after lacks .*: c"
    ):
        require_inputs(before=(df, ["a", "task_id", "b"]), after=(df, ["c"]))


def test_validate_domain_rejects_nulls(spark):
    validate_domain(
        create_dataframe(spark, "type string", [("Labor",)]), "type", ["Labor"]
    )
    with pytest.raises(InvalidRowsError, match="31 offending"):
        validate_domain(
            create_dataframe(
                spark, "type string", [("Labor",), ("labor",), *[(None,)] * 30]
            ),
            "type",
            ["Labor"],
        )


def test_update_where_writes_nulls_and_reads_original_values(spark):
    df = create_dataframe(
        spark,
        "id int, hit boolean, a int, b int",
        [(1, True, 1, None), (2, False, 3, 4), (3, None, 5, 6)],
    )
    swapped_df = update_where(df, F.col("hit"), {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(swapped_df, "id", "a", "b") == [
        (1, None, 1),
        (2, 3, 4),
        (3, 5, 6),
    ]


def test_latest_update_is_applied_even_when_null(spark):
    target_df = create_dataframe(
        spark, "id int, qty int", [(1, 10), (2, 20), (None, 30)]
    )
    updates_df = create_dataframe(
        spark,
        "id int, step int, qty int",
        [(1, 2, None), (1, 1, 5), (9, 1, 1), (None, 1, 7)],
    )
    assert collect_sorted_rows(
        update_by_key(target_df, updates_df, ["id"], ["step"], ["qty"])
    ) == [(None, 7), (1, None), (2, 20)]
    latest_df = get_latest_by_key(updates_df, ["id"], ["step"], size="count(*)")
    assert collect_sorted_rows(latest_df) == [
        (None, 1, 7, 1),
        (1, 2, None, 2),
        (9, 1, 1, 1),
    ]


def test_filter_types_matches_literals_not_regex(spark):
    df = create_dataframe(
        spark, "rsrc_type string", zip(["LABOR (ext)", "Labor ext", "", None])
    )
    assert collect_sorted_rows(filter_types(df, ["Labor (ext)", "it's"])) == [
        ("LABOR (ext)",)
    ]
    assert filter_types(df, []).isEmpty()


def test_clean_text_and_clean_columns_format_numeric_keys_identically(spark):
    keys_df = create_dataframe(spark, "key double", zip([101.0, 12345678.0, 1.5, nan]))
    expected = [(None,), ("1.5",), ("101",), ("12345678",)]
    assert (
        collect_sorted_rows(keys_df.select(clean_text("key").alias("key")))
        == collect_sorted_rows(clean_columns(keys_df, ["key"]))
        == expected
    )
