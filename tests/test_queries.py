"""Test each query against its reference SQL."""

import pyarrow.parquet as pq
import pytest

from normwright.queries.catalog import all_queries, list_queries_with_sql
from tests.awkward_data import TABLES
from tests.support import assert_matches_sql

QUERIES = all_queries()

# One query for each code path specific to large or skewed input.
SIZE_ROUTED_QUERIES = [
    "equipment_report",
    "generate_resources",
    "snapshot_diff",
    "generate_missing_resources",
    "generation_diff",
    "incremental_recalculation",
    "norm_history",
    "norm_outliers",
    "underivable_assignments",
    "suggest_missing_items",
    "top_demand_activities",
    "resource_overload_periods",
    "stream_progress_at_norm_in_force",
    "stream_material_overruns",
    "only_before",
    "post_site_progress",
    "snapshot_change_feed",
]

# Expected row counts for queries that eagerly compute statistics, iterate or fit a model, or must return rows for empty input.
EMPTY_INPUT_CASES = {
    "snapshot_diff": 0,
    "merge_assignment_changes": 0,
    "update_cycle": 0,
    "snapshot_change_feed": 0,
    "diff_counts": 3,
    "productivity_rollup": 1,
    "boq_tree_rollup": 0,
    "explode_crew_demand": 0,
    "stream_derived_units": 0,
    "predict_missing_norms": 0,
    "cluster_items_by_resource_mix": 0,
    "balance_productivity": 0,
}


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(spark, awkward, name):
    assert assert_matches_sql(QUERIES[name](spark, awkward), name, awkward) > 0


@pytest.mark.parametrize("name", SIZE_ROUTED_QUERIES)
def test_query_matches_reference_sql_with_skew_handling(
    spark, awkward, as_if_huge, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_CASES.items())
def test_query_accepts_empty_tables(spark, awkward, tmp_path, name, rows):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert len(QUERIES[name](spark, str(tmp_path)).collect()) == rows
