"""Maintain and audit BOQ norms: revisions, history, duplicates, coverage and outliers."""

from pyspark.sql import DataFrame

from normwright.columns import (
    MATERIAL,
    NONLABOR,
    NORM_COLUMNS,
    NORM_KEY,
    NORM_JOIN_KEYS,
)
from normwright.functions.sql import has_type, nan_to_null
from normwright.operators.checks import require_inputs
from normwright.operators.cleaning import (
    clean_columns,
    filter_type,
    prepare_assignments,
    prepare_norms,
    split_by_norm_type,
)
from normwright.operators.derivation import get_latest_norms, aggregate_material_totals
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import join_on
from normwright.operators.ordering import (
    compute_exact_medians,
    next_row,
    previous_row,
    running_sum,
    scan_groups,
)
from normwright.operators.updates import get_latest_by_key
from normwright.sources.scratch import materialize

REVISION_ORDER = ("effective_at", "revision_id")
REVISION_COLUMNS = (*REVISION_ORDER, *NORM_COLUMNS, "resource_type")
TYPED_NORM_COLUMNS = ("row_id", *NORM_COLUMNS, "resource_type")


def get_first_boq_lines(items: DataFrame, columns: list[str]) -> DataFrame:
    """Return the `line_id` and `columns` of the first BOQ line for each non-null item."""
    lines = clean_columns(
        items.select("boq_item", "line_id", *columns), ["boq_item"]
    ).filter("boq_item IS NOT NULL")
    return get_latest_by_key(lines, ["boq_item"], ["~line_id"])


def revise_norms(
    norms: DataFrame, revisions: DataFrame, previous_result: DataFrame | None = None
) -> DataFrame:
    """Upsert revisions into the norms, keeping the latest revision, or else the last BOQ row, per item and resource.

    Rows with an invalid resource type are ignored. `action` is `inserted`, `updated` or `kept`. Revisions in
    `previous_result` are merged with the new ones, so the feed can be applied incrementally, in any order and idempotently.
    """
    require_inputs(
        boq_norms=(norms, TYPED_NORM_COLUMNS),
        norm_revisions=(revisions, REVISION_COLUMNS),
    )
    candidates = [
        split_by_norm_type(prepare_norms(norms.select(*TYPED_NORM_COLUMNS)))[0],
        split_by_norm_type(prepare_norms(revisions.select(*REVISION_COLUMNS)))[0],
    ]
    if previous_result is not None:
        candidates.append(
            previous_result.filter("revision_id IS NOT NULL").select(*REVISION_COLUMNS)
        )
    action_expr = "if(count(revision_id) = 0, 'kept', if(count(norm_row_id) = 0, 'inserted', 'updated'))"
    latest_norms = get_latest_by_key(
        union_widening(*candidates),
        NORM_KEY,
        [*REVISION_ORDER, "norm_row_id"],
        action=action_expr,
    )
    return latest_norms.select(
        *NORM_KEY, "resource_type", "norm", "revision_id", "effective_at", "action"
    )


def find_rejected_norm_sources(norms: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the distinct norm rows (by `row_id`) and revisions (by `revision_id`) that `revise_norms` rejects."""
    shared_columns = [*NORM_KEY, "resource_type"]
    sources = union_widening(
        norms.select("row_id", *shared_columns),
        revisions.select("revision_id", *shared_columns),
    )
    _, rejected = split_by_norm_type(prepare_norms(sources))
    return rejected.selectExpr(
        "norm_row_id AS row_id", "revision_id", *shared_columns
    ).distinct()


def norm_history(norms: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build each norm's validity periods (SCD Type 2), so that past calculations can be reproduced.

    The original BOQ rate has a null `valid_from`, and the last period has a null `valid_to`. A revision that leaves
    the rate unchanged does not start a new period.
    """
    revised = aggregate_by(
        prepare_norms(revisions),
        [*NORM_KEY, "effective_at"],
        norm="max_by(norm, revision_id)",
    )
    timeline = materialize(
        union_widening(revised, get_latest_norms(prepare_norms(norms)))
    )
    with_previous = scan_groups(
        timeline, NORM_KEY, ["effective_at"], earlier=previous_row("norm")
    )
    changes = with_previous.filter(
        "earlier IS NULL OR earlier.norm IS DISTINCT FROM norm"
    ).drop("earlier")
    periods = scan_groups(
        changes,
        NORM_KEY,
        ["effective_at"],
        version=running_sum("1"),
        later=next_row("effective_at"),
    )
    return periods.selectExpr(
        *NORM_KEY,
        "int(version) AS version",
        "norm",
        "effective_at AS valid_from",
        "later.effective_at AS valid_to",
    )


def norm_revision_impact(
    assignments: DataFrame, norms: DataFrame, revisions: DataFrame
) -> DataFrame:
    """For each revised norm, compute the units required by its item's remaining material at the old and new rates."""
    revised = aggregate_by(
        prepare_norms(revisions),
        NORM_KEY,
        revisions="count(DISTINCT revision_id)",
        new_norm="max_by(norm, struct(effective_at, revision_id))",
    )
    material = aggregate_material_totals(
        prepare_assignments(assignments), by=(), activities="count(DISTINCT task_id)"
    )
    rate_changes = join_on(
        revised, get_latest_norms(prepare_norms(norms)), NORM_KEY, "left"
    )
    joined = with_columns(
        join_on(rate_changes, material, ["boq_item"], "left"),
        remaining="nvl2(activities, remain_qty, 0D)",
    )
    return joined.selectExpr(
        *NORM_KEY,
        "revisions",
        "norm AS old_norm",
        "new_norm",
        "coalesce(activities, 0) AS activities",
        "remaining AS remaining_material",
        f"{nan_to_null('remaining * norm')} AS old_units",
        f"{nan_to_null('remaining * new_norm')} AS new_units",
    )


def duplicate_norms(norms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report duplicate norm keys, their last rate, and how many equipment rows and projects they block from recalculation."""
    duplicates = aggregate_by(
        prepare_norms(norms),
        NORM_KEY,
        norm_rows="count(*)",
        distinct_norms="count(DISTINCT norm)",
        last_row_id="max(norm_row_id)",
        last_norm="max_by(norm, norm_row_id)",
    ).filter("norm_rows > 1")
    equipment = filter_type(
        prepare_assignments(assignments), NONLABOR
    ).withColumnsRenamed(dict(NORM_JOIN_KEYS))
    usage = aggregate_by(
        equipment,
        NORM_KEY,
        nonlabor_rows="count(*)",
        projects="count(DISTINCT proj_id)",
    )
    return join_on(duplicates, usage, NORM_KEY, "left").fillna(
        0, ["nonlabor_rows", "projects"]
    )


def norm_coverage(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Report whether each item's scheduled material has usable norms, and count its norms that no assignment uses."""
    flagged = with_columns(
        prepare_assignments(assignments).withColumnsRenamed(dict(NORM_JOIN_KEYS)),
        material=has_type(MATERIAL),
    )
    usage = flagged.selectExpr(
        *NORM_KEY, "material", "if(material, target_qty, NULL) AS budget"
    )
    per_resource = aggregate_by(
        union_widening(
            usage, prepare_norms(norms).select(*NORM_COLUMNS, "norm_row_id")
        ),
        NORM_KEY,
        material_rows="count_if(material)",
        material_qty="sum(budget)",
        assigned="count(material) > 0",
        billed="count(norm_row_id) > 0",
        norm="max_by(norm, norm_row_id)",
    )
    per_item = aggregate_by(
        per_resource,
        ["boq_item"],
        material_rows="sum(material_rows)",
        material_qty=nan_to_null("coalesce(sum(material_qty), 0D)"),
        norm_resources="count_if(billed)",
        usable_norms="count(norm)",
        unassigned_norms="count_if(billed AND NOT assigned)",
    )
    verdict = """CASE WHEN material_rows = 0 THEN 'no_material' WHEN usable_norms = 0 THEN 'no_norms'
                      WHEN usable_norms < norm_resources THEN 'incomplete' ELSE 'covered' END"""
    return with_columns(per_item, verdict=verdict)


def norm_outliers(
    norms: DataFrame, items: DataFrame, factor: float = 5.0, min_peers: int = 3
) -> DataFrame:
    """Find norms that are non-positive or more than `factor` times above or below the median for their resource and unit.

    A misplaced decimal point is the usual cause. The median is exact, and is only used with at least `min_peers` positive norms.
    """
    peer_key = ["resource_id", "unit"]
    rates = (
        prepare_norms(norms)
        .selectExpr("norm_row_id AS row_id", *NORM_COLUMNS)
        .filter("norm IS NOT NULL")
    )
    rates_with_unit = materialize(
        join_on(
            rates,
            get_first_boq_lines(items, ["unit"]).drop("line_id"),
            ["boq_item"],
            "left",
        )
    )
    medians = compute_exact_medians(
        rates_with_unit.filter("norm > 0"), peer_key, "norm"
    )
    ratio = f"round({nan_to_null('try_divide(norm, median)')}, 6)"
    reason = f"""CASE WHEN norm <= 0 THEN 'not_positive' WHEN size < {min_peers} THEN NULL
                      WHEN {ratio} > {factor} THEN 'high' WHEN {ratio} < {1 / factor} THEN 'low' END"""
    outliers = with_columns(
        join_on(rates_with_unit, medians, peer_key, "left"), reason=reason
    ).filter("reason IS NOT NULL")
    return outliers.selectExpr(
        "row_id",
        "boq_item",
        *peer_key,
        "norm",
        "coalesce(size, 0) AS peers",
        "median AS median_norm",
        "reason",
    )
