"""Post site reports of installed material to the assignments, keeping actual and remaining units in sync with the site."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from normwright.columns import (
    DERIVED_TYPES,
    MATERIAL,
    WORK_JOIN_KEYS,
    TOLERANCE,
    WORK_KEY,
)
from normwright.functions.sql import has_type, nan_to_null
from normwright.operators.checks import require_columns
from normwright.operators.cleaning import (
    filter_type,
    prepare_assignments,
    prepare_norms,
    prepare_reports,
)
from normwright.operators.derivation import (
    MATERIAL_TOTALS,
    derived_quantities,
    find_hot_keys,
    get_material_rows,
    aggregate_material_totals,
    attach_derivation_inputs,
)
from normwright.operators.frames import (
    with_columns,
    project_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import join_salted
from normwright.operators.updates import update_where
from normwright.plans.workflows import require_workflow_columns
from normwright.sources.scratch import materialize

REPORT_COLUMNS = ("report_id", "proj_id", *WORK_KEY, "qty")

_PROJECT_KEY = ["proj_id"]
_GROUP_KEY = [*_PROJECT_KEY, *WORK_KEY]


class PostingResult(NamedTuple):
    """The updated `assignments`, and the deduplicated `reports` with a rejection `reason` (null if accepted)."""

    assignments: DataFrame
    reports: DataFrame


def post_reports(
    assignments: DataFrame, reports: DataFrame, norms: DataFrame
) -> PostingResult:
    """Allocate the reported quantity of each project, activity and item across its material rows, as `posted_qty`.

    Allocation is proportional to the positive budgets, or equal if there are none. It increases the actual quantity and
    reduces the remaining one, then actual and remaining labor and equipment are recalculated for that work. Missing numbers
    are treated as 0. A report is rejected as `unparseable_qty`, or as `no_material` if it matches no material row.
    """
    require_workflow_columns(assignments, norms, ["row_id", *_PROJECT_KEY], ["row_id"])
    require_columns(reports, REPORT_COLUMNS, "material_progress")
    prepared = prepare_assignments(assignments.drop("posted_qty"), zero_fill=True)
    hot_keys = find_hot_keys(prepared, _PROJECT_KEY)
    validated_reports = materialize(_match_reports_to_material(reports, prepared))
    report_totals = aggregate_by(
        validated_reports.filter("reason IS NULL"),
        [*_GROUP_KEY, "_rows", "_budget"],
        _posted="sum(qty)",
    )

    material = join_salted(
        filter_type(prepared, MATERIAL),
        materialize(report_totals),
        [*_PROJECT_KEY, *WORK_JOIN_KEYS],
        "left",
        hot=hot_keys,
    )
    share_expr = "if(_budget > 0, greatest(target_qty, 0) / _budget, 1 / _rows)"
    posted = with_columns(
        with_columns(material, posted_qty=nan_to_null(f"_posted * {share_expr}")),
        act_qty=nan_to_null("if(_posted IS NULL, act_qty, act_qty + posted_qty)"),
        remain_qty=nan_to_null(
            f"CASE WHEN _posted IS NULL THEN remain_qty WHEN remain_qty - posted_qty < {TOLERANCE} THEN 0"
            " ELSE remain_qty - posted_qty END"
        ),
    )

    material_totals = aggregate_material_totals(
        posted.filter("_posted IS NOT NULL"), [*_PROJECT_KEY, "task_id"]
    )
    with_inputs = attach_derivation_inputs(
        prepared,
        prepare_norms(norms),
        DERIVED_TYPES,
        _PROJECT_KEY,
        hot_keys,
        material_totals,
    )
    progress_updates = {
        name: units
        for name, units in derived_quantities(0.0).items()
        if name != "target_qty"
    }
    derived = update_where(
        with_inputs,
        with_inputs[MATERIAL_TOTALS["target_qty"]].isNotNull(),
        progress_updates,
    )
    combined = union_widening(
        posted, derived, prepared.filter(f"NOT {has_type(MATERIAL, *DERIVED_TYPES)}")
    )
    return PostingResult(
        project_columns(combined, [*prepared.columns, "posted_qty"]),
        validated_reports.drop("_rows", "_budget"),
    )


def _match_reports_to_material(reports: DataFrame, assignments: DataFrame) -> DataFrame:
    """Deduplicate reports and add the count and budget of their matching material rows, plus any rejection reason."""
    budgets = aggregate_by(
        get_material_rows(assignments),
        _GROUP_KEY,
        _rows="count(*)",
        _budget="sum(greatest(target_qty, 0))",
    )
    deduped = prepare_reports(
        reports.selectExpr(*REPORT_COLUMNS, "string(qty) AS raw_qty")
    ).distinct()
    reason = "CASE WHEN qty IS NULL THEN 'unparseable_qty' WHEN _rows IS NULL THEN 'no_material' END"
    return with_columns(
        join_salted(deduped, budgets, _GROUP_KEY, "left", spread_by=["report_id"]),
        reason=reason,
    )
