"""Approximate portfolio statistics, using fixed-size sketches instead of exact distinct counts and sorts, plus sampling."""

from pyspark.sql import DataFrame

from normwright.columns import DERIVED_TYPES, NONLABOR, SNAPSHOT_KEY, TOLERANCE
from normwright.functions.sql import nan_to_null
from normwright.operators.cleaning import prepare_assignments, prepare_norms
from normwright.operators.derivation import flag_calc_ok, attach_derivation_inputs
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.operators.ordering import top_n_per_group
from normwright.plans.snapshots import union_exports
from normwright.sources.scratch import materialize

# Sketches of 2^12 entries have a standard error of 1.6%, and are exact or nearly so for small groups.
_SKETCH_BITS = 12
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_resource_reach(assignments: DataFrame) -> DataFrame:
    """Return each resource's exact row count and HyperLogLog estimates of its distinct activities, items and projects."""

    def approx_distinct_sql(column: str) -> str:
        # Hash the input because the sketch skips empty strings, which are valid values here.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}))"

    return aggregate_by(
        prepare_assignments(assignments),
        ["rsrc_id"],
        assignment_rows="count(*)",
        activities=approx_distinct_sql("task_id"),
        items=approx_distinct_sql("user_field_130"),
        projects=approx_distinct_sql("proj_id"),
    )


def approx_usage_quantiles(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the ratio of actual units to the norm allowance, per resource."""
    with_inputs = attach_derivation_inputs(
        prepare_assignments(assignments), prepare_norms(norms), DERIVED_TYPES
    )
    usage = with_columns(with_inputs, allowance=nan_to_null("act_qty_mat * norm"))
    quantiles = aggregate_by(
        usage.filter(f"allowance > {TOLERANCE} AND act_qty > {TOLERANCE}"),
        ["rsrc_id"],
        observations="count(*)",
        found=f"percentile_approx({nan_to_null('act_qty / allowance')}, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "rsrc_id",
        "observations",
        "found[0] AS p10",
        "found[1] AS p50",
        "found[2] AS p90",
    )


def approx_snapshot_overlap(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two exports per project, with exact row counts and theta sketch estimates of distinct and shared keys."""
    snapshots = union_exports(before, after, ["proj_id", *SNAPSHOT_KEY])
    sketches = aggregate_by(
        with_columns(
            snapshots,
            key="xxhash64(isnull(task_id), task_id, isnull(rsrc_id), rsrc_id)",
        ),
        ["proj_id"],
        rows_before="count_if(NOT later)",
        rows_after="count_if(later)",
        before=f"theta_sketch_agg(key, {_SKETCH_BITS}) FILTER (WHERE NOT later)",
        after=f"theta_sketch_agg(key, {_SKETCH_BITS}) FILTER (WHERE later)",
    )
    estimates = with_columns(
        sketches,
        keys_before="theta_sketch_estimate(before)",
        keys_after="theta_sketch_estimate(after)",
    )
    overlap_expr = "least(theta_sketch_estimate(theta_intersection(before, after)), keys_before, keys_after)"
    return with_columns(estimates, keys_common=overlap_expr).drop("before", "after")


def review_sample(
    assignments: DataFrame, norms: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of `sample_size` derivable and `sample_size` underivable equipment rows per project.

    The sample is meant for planner review. Rows are ranked by a hash of `seed` and `row_id`, so input order does not matter.
    """
    stratum_key = ["proj_id", "calc_ok"]
    flagged = flag_calc_ok(
        attach_derivation_inputs(
            prepare_assignments(assignments), prepare_norms(norms), [NONLABOR]
        )
    )
    equipment = materialize(
        flagged.select(*stratum_key, "row_id", "task_id", "rsrc_id")
    )
    sampled = top_n_per_group(
        equipment,
        stratum_key,
        [f"xxhash64({seed}, row_id)", "row_id"],
        sample_size,
        "draw_no",
    )
    with_counts = join_on(
        sampled,
        aggregate_by(equipment, stratum_key, stratum_rows="count(*)"),
        stratum_key,
    )
    return with_counts.select(
        *stratum_key, "draw_no", "stratum_rows", "row_id", "task_id", "rsrc_id"
    )
