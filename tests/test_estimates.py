"""Tests for sketch accuracy against exact results, and for stratified sampling."""

from collections import defaultdict
from math import ceil, floor
from statistics import mean

import pytest

from normwright.plans import estimates
from normwright.queries import estimates as queries
from normwright.queries.data_folder import tables
from tests.support import get_data_dir, query_cleaned_tables, collect_sorted_rows


def test_approx_resource_reach_is_close_to_exact_counts(spark, awkward):
    exact = query_cleaned_tables(
        awkward,
        """SELECT rsrc_id, count(*), count(DISTINCT task_id), count(DISTINCT item), count(DISTINCT proj_id)
           FROM assigned GROUP BY ALL""",
    )
    for estimated_row, exact_row in zip(
        collect_sorted_rows(queries.approx_resource_reach(spark, awkward)),
        exact,
        strict=True,
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.1, abs=0.5)


def test_overlap_is_exact_for_small_projects(spark, awkward):
    exact = query_cleaned_tables(
        awkward,
        """SELECT proj_id, sum(old), sum(new), count_if(old > 0), count_if(new > 0), count_if(old * new > 0)
           FROM (SELECT proj_id, task_id, rsrc_id, count_if(was) AS old, count_if(NOT was) AS new
                 FROM (SELECT true AS was, * FROM assigned UNION ALL BY NAME SELECT false AS was, * FROM reassigned)
                 GROUP BY ALL)
           GROUP BY ALL""",
    )
    assert collect_sorted_rows(queries.approx_snapshot_overlap(spark, awkward)) == exact


def test_sketches_handle_large_groups_and_projects_missing_from_a_snapshot(spark):
    columns = [
        "string(id DIV 2) AS task_id",
        "'E1' AS rsrc_id",
        "string(NULL) AS user_field_130",
    ]
    before_df = spark.range(200_000).selectExpr(
        "if(id < 2, 'gone', 'large') AS proj_id", *columns
    )
    after_df = spark.range(120_000, 260_000).selectExpr("'large' AS proj_id", *columns)
    removed_project, large_project = collect_sorted_rows(
        estimates.approx_snapshot_overlap(before_df, after_df)
    )
    assert removed_project == ("gone", 2, 0, 1, 0, 0)
    assert large_project[3:] == pytest.approx((99_999, 70_000, 40_000), abs=6_500)
    assert collect_sorted_rows(estimates.approx_resource_reach(before_df))[0][
        1:
    ] == pytest.approx((200_000, 100_000, 0, 2), rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, awkward):
    exact = query_cleaned_tables(
        awkward,
        """SELECT rsrc_id, list_sort(list(act_qty / (act_qty_mat * norm))) FROM based
           WHERE kind IN ('labor', 'nonlabor') AND act_qty > 1e-6 AND act_qty_mat * norm > 1e-6 GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.approx_usage_quantiles(spark, awkward))
    for (_, size, *quantiles), (_, ratios) in zip(estimated, exact, strict=True):
        assert size == len(ratios)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = max(floor((probability - 0.01) * size), 1)
            max_rank = min(ceil((probability + 0.01) * size) + 1, size)
            assert (
                ratios[min_rank - 1] * (1 - 1e-12)
                <= quantile
                <= ratios[max_rank - 1] * (1 + 1e-12)
            )


def test_review_sample_is_stratified_uniform_and_deterministic(spark):
    data_dir = get_data_dir("sf0.01")
    assignments_df, norms_df = tables(spark, data_dir, "assignments", "boq_norms")
    sample = collect_sorted_rows(estimates.review_sample(assignments_df, norms_df))
    assert sample == collect_sorted_rows(
        estimates.review_sample(assignments_df.repartition(5), norms_df)
    )

    groups = query_cleaned_tables(
        data_dir,
        """SELECT proj_id, target_qty_mat * norm IS NOT NULL, list_sort(list(row_id))
           FROM based WHERE kind = 'nonlabor' GROUP BY ALL""",
    )
    strata = {
        (project, is_calculable): row_ids for project, is_calculable, row_ids in groups
    }
    draws = defaultdict(dict)
    positions = []
    for project, is_calculable, draw_no, size, row_id, *_ in sample:
        assert size == len(strata[project, is_calculable])
        draws[project, is_calculable][row_id] = draw_no
        positions.append((strata[project, is_calculable].index(row_id) + 0.5) / size)
    for stratum, row_ids in strata.items():
        assert sorted(draws[stratum].values()) == list(
            range(1, min(20, len(row_ids)) + 1)
        )
    assert 0.45 < mean(positions) < 0.55
