"""Stage the raw export and run data quality checks before derived units overwrite existing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    DERIVED_TYPES,
    LABOR,
    LOGICAL_NAMES,
    MATERIAL,
    NONLABOR,
    NORM_KEY,
    QUANTITY_COLUMNS,
    STATUS_COLUMN,
    NORM_JOIN_KEYS,
    RESOURCE_JOIN_KEY,
    TOLERANCE,
    WORK_KEY,
)
from normwright.functions import fold_case, to_number
from normwright.functions.sql import has_type, nan_to_null, sum_or_zero
from normwright.operators.checks import require_columns
from normwright.operators.cleaning import (
    clean_columns,
    filter_type,
    filter_types,
    prepare_assignments,
    prepare_norms,
    split_by_norm_type,
)
from normwright.operators.derivation import (
    attach_material_totals,
    get_latest_norms,
    find_hot_keys,
    lookup_norm,
    get_material_rows,
    aggregate_material_totals,
)
from normwright.operators.frames import (
    with_columns,
    rename_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.generation import first_status, inherit_status
from normwright.operators.joins import anti_join, join_on, join_salted, semi_join
from normwright.operators.skew import NO_HOT_VALUES, sample_hot_values
from normwright.operators.updates import get_latest_by_key
from normwright.sources.scratch import materialize

_KNOWN_TYPE_CASES = " ".join(
    f"WHEN {has_type(name)} THEN '{name}'" for name in (MATERIAL, *DERIVED_TYPES)
)

# Rule name -> SQL predicate that flags a material row as invalid, given its activity's status.
_PROGRESS_RULES = {
    "negative_quantity": "least(target_qty, act_qty, remain_qty) < 0",
    "actual_before_start": "status = 'Not Started' AND act_qty > 0",
    "remaining_after_finish": "status = 'Completed' AND remain_qty > 0",
}


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Convert the export to a typed table with logical column names and a `type_class`, keeping all rows.

    Idempotent: an already staged table is returned unchanged.
    """
    if "task_id" not in assignments.columns:
        assignments = rename_columns(
            assignments, {logical: name for name, logical in LOGICAL_NAMES.items()}
        )
    require_columns(
        assignments, ["row_id", "proj_id", *ASSIGNMENT_COLUMNS], "assignments"
    )
    prepared = with_columns(
        prepare_assignments(assignments),
        type_class=f"CASE {_KNOWN_TYPE_CASES} ELSE 'other' END",
    )
    columns = [
        "row_id",
        "proj_id",
        "task_id",
        "rsrc_id",
        "rsrc_type",
        "type_class",
        "user_field_130",
        *QUANTITY_COLUMNS,
    ]
    return rename_columns(prepared.select(columns), LOGICAL_NAMES)


def activity_status(assignments: DataFrame) -> DataFrame:
    """Return, per activity, the status new assignments inherit, its source row, and the number of conflicting rows."""
    prepared = prepare_assignments(assignments)
    status_counts = aggregate_by(
        prepared,
        ["task_id", STATUS_COLUMN],
        size="count(*)",
        first_row=f"min(nvl2({STATUS_COLUMN}, row_id, NULL))",
    )
    return aggregate_by(
        status_counts,
        ["task_id"],
        status=f"min_by({STATUS_COLUMN}, first_row)",
        status_row_id="min(first_row)",
        assignment_rows="sum(size)",
        disagreeing_rows="coalesce(sum(nvl2(first_row, size, 0)) - min_by(size, first_row), 0)",
    )


def underivable_assignments(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Return labor and equipment rows that have no matching material, or whose norm is `missing` or `unparseable`."""
    prepared = prepare_assignments(assignments)
    material_keys = with_columns(
        filter_type(prepared, MATERIAL).select("task_id", "user_field_130").distinct(),
        supplied="true",
    )
    norm_states = with_columns(
        get_latest_norms(prepare_norms(norms)),
        norm_state="nvl2(norm, 'ok', 'unparseable')",
    )
    derived = filter_types(prepared, DERIVED_TYPES)
    hot_keys = find_hot_keys(prepared)
    with_material = join_salted(
        derived, material_keys, ["task_id", "user_field_130"], "left", hot=hot_keys
    )
    return (
        join_salted(with_material, norm_states, NORM_JOIN_KEYS, "left", hot=hot_keys)
        .filter("supplied IS NULL OR norm IS NULL")
        .selectExpr(
            "row_id",
            "proj_id",
            "task_id",
            "rsrc_id",
            "user_field_130",
            "supplied IS NOT NULL AS has_material",
            "coalesce(norm_state, 'missing') AS norm_state",
            "target_qty",
        )
    )


def unparsed_numbers(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Return the raw quantity and norm strings that parse to null, each with its count and first row ID."""
    raw_values = union_widening(
        assignments.unpivot(
            "row_id", list(QUANTITY_COLUMNS), "column_name", "raw_text"
        ),
        norms.unpivot("row_id", "norm", "column_name", "raw_text"),
    )
    unparseable = raw_values.filter(F.isnull(to_number("raw_text")))
    return aggregate_by(
        unparseable,
        ["column_name", "raw_text"],
        cells="count(*)",
        first_row_id="min(row_id)",
    )


def resource_type_conflicts(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Return assignments whose resource type differs from their norm's, such as labor generated as equipment."""
    valid_norms, _ = split_by_norm_type(prepare_norms(norms))
    latest_norms = get_latest_norms(valid_norms, keep=["resource_type", "norm_row_id"])
    return (
        join_salted(prepare_assignments(assignments), latest_norms, NORM_JOIN_KEYS)
        .filter(
            f"NOT if(resource_type = 'Labor', {has_type(LABOR)}, {has_type(NONLABOR)})"
        )
        .selectExpr(
            "row_id",
            "task_id",
            "rsrc_id",
            "user_field_130",
            "rsrc_type AS assigned_type",
            "resource_type AS norm_type",
            "norm_row_id",
        )
    )


def progress_inconsistencies(assignments: DataFrame) -> DataFrame:
    """Return one row per material row and violated `rule`. These errors would propagate to derived units."""
    prepared = prepare_assignments(assignments)
    material = inherit_status(
        filter_type(prepared, MATERIAL),
        clean_columns(first_status(prepared), ["status"]),
    )
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in _PROGRESS_RULES.items()
    )
    rule_results = material.selectExpr(
        "row_id",
        f"explode(array({violation_exprs})) AS rule",
        "task_id",
        "status",
        *QUANTITY_COLUMNS,
    )
    return rule_results.filter("rule IS NOT NULL")


def mixed_material_units(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return material totals that mix units of measure, which invalidates any quantity derived from them."""
    material = get_material_rows(prepare_assignments(assignments))
    return aggregate_by(
        join_on(material, catalog.select("rsrc_id", "unit"), ["rsrc_id"], "left"),
        WORK_KEY,
        units="sort_array(collect_set(unit))",
        material_rows="count(*)",
        unknown_unit_rows="count_if(unit IS NULL)",
        target_qty=sum_or_zero("target_qty"),
    ).filter("size(units) > 1")


def near_miss_norm_keys(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Suggest the closest norm, by fuzzy matching, for labor and equipment keys that have no exact match.

    A spreadsheet may have appended `.0` to the item, and the resource ID may differ in case or by one character. Two
    such IDs always share a variant with at most one character deleted (symmetric delete), so joining on those
    variants finds every candidate without a pairwise comparison of an item's resources.
    """
    valid_norms = prepare_norms(norms).dropna(subset=list(NORM_KEY))
    derived = filter_types(prepare_assignments(assignments), DERIVED_TYPES)
    key_columns = ["user_field_130", "rsrc_id"]
    unmatched = anti_join(
        aggregate_by(derived, key_columns, assignment_rows="count(*)").dropna(),
        valid_norms,
        NORM_JOIN_KEYS,
    )
    item_variants_expr = r"explode(array_distinct(array(user_field_130, regexp_replace(user_field_130, r'\.0\z', ''))))"
    lookup_keys = materialize(
        with_columns(unmatched, boq_item=item_variants_expr, typed=fold_case("rsrc_id"))
    )

    item_norms = with_columns(
        semi_join(valid_norms, lookup_keys, ["boq_item"]),
        billed=fold_case("resource_id"),
    )
    latest_norms = get_latest_by_key(
        item_norms.select(*NORM_KEY, "billed", "norm_row_id"),
        ["boq_item", "billed"],
        ["norm_row_id"],
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast this side.
    norm_hashes = _explode_deletion_hashes(latest_norms, "billed").hint("merge")
    pairs = join_on(
        _explode_deletion_hashes(lookup_keys, "typed"),
        norm_hashes,
        ["spelling", "boq_item"],
    )
    candidates = pairs.selectExpr(
        *key_columns,
        "assignment_rows",
        "boq_item AS suggested_item",
        "resource_id AS suggested_resource",
        "norm_row_id",
        "levenshtein(typed, billed) AS distance",
    )
    return get_latest_by_key(
        candidates.filter("distance <= 1"), key_columns, ["-distance", "norm_row_id"]
    )


def _explode_deletion_hashes(df: DataFrame, text: str) -> DataFrame:
    """Explode each row into one row per distinct hash of column `text` and its single-character deletions."""
    deletion_hash_expr = f"xxhash64(overlay({text} PLACING '' FROM position FOR 1))"
    hash_array_expr = (
        f"transform(sequence(1, length({text}) + 1), position -> {deletion_hash_expr})"
    )
    return with_columns(df, spelling=f"explode(array_distinct({hash_array_expr}))")


def suggest_missing_items(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Suggest BOQ items for labor and equipment rows that have none.

    `candidates` lists the activity's material items that have a norm for the row's resource. `suggested_item` is
    set when there is exactly one candidate.
    """
    prepared = prepare_assignments(assignments)
    missing_item_rows = filter_types(prepared, DERIVED_TYPES).filter(
        "coalesce(user_field_130, '') = ''"
    )
    missing_item_keys = materialize(
        missing_item_rows.select("row_id", "task_id", "rsrc_id")
    )
    lookup_keys = missing_item_keys.dropna()
    # Avoid a broadcast when joining on activity: unlike resources, the number of activities grows with the schedule.
    task_keys = lookup_keys.hint("merge")

    task_items = semi_join(
        get_material_rows(prepared)
        .filter("boq_item != ''")
        .select(*WORK_KEY)
        .distinct(),
        task_keys,
        ["task_id"],
    )
    norm_keys = semi_join(
        prepare_norms(norms).select(*NORM_KEY),
        lookup_keys,
        [("resource_id", "rsrc_id")],
    )
    hot_items = sample_hot_values(get_material_rows(prepared), ["boq_item"])
    required_resources = join_salted(
        task_items,
        norm_keys.distinct(),
        ["boq_item"],
        hot=hot_items,
        spread_by=["task_id"],
    )
    matches = semi_join(
        required_resources, task_keys, ["task_id", ("resource_id", "rsrc_id")]
    )
    candidates = aggregate_by(
        matches,
        ["task_id", "resource_id"],
        candidates="sort_array(collect_list(boq_item))",
    )
    return with_columns(
        join_salted(
            missing_item_keys, candidates, ["task_id", RESOURCE_JOIN_KEY], "left"
        ),
        candidates="coalesce(candidates, array())",
        suggested_item="if(size(candidates) = 1, candidates[0], NULL)",
    )


def repair_assignment_keys(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Propose key corrections that match labor and equipment rows to a norm, with each row's resulting budget.

    `repair` is `near_miss` for a mistyped key and `missing_item` for a row with exactly one candidate item. Corrections
    are not applied, so a planner can compare the calculated and current budgets before accepting one.
    """
    prepared = prepare_assignments(assignments)
    original = filter_types(prepared, DERIVED_TYPES).selectExpr(
        "row_id",
        "task_id",
        "user_field_130 AS old_item",
        "rsrc_id AS old_rsrc_id",
        "target_qty",
    )
    suggested_items = (
        suggest_missing_items(assignments, norms)
        .selectExpr("row_id", "suggested_item AS found_item")
        .dropna()
    )
    near_misses = materialize(near_miss_norm_keys(assignments, norms))
    with_near_misses = join_salted(
        original,
        near_misses,
        [("old_item", "user_field_130"), ("old_rsrc_id", "rsrc_id")],
        "left",
    )
    repairable = with_near_misses.filter(
        "suggested_resource IS NOT NULL OR coalesce(old_item, '') = ''"
    )
    corrections = with_columns(
        join_salted(
            repairable,
            materialize(suggested_items),
            ["row_id"],
            "left",
            hot=NO_HOT_VALUES,
        ),
        repair="nvl2(found_item, 'missing_item', 'near_miss')",
        user_field_130="coalesce(found_item, suggested_item)",
        rsrc_id="nvl2(found_item, old_rsrc_id, suggested_resource)",
    )
    repaired = materialize(
        corrections.select(
            *original.columns, "repair", "user_field_130", "rsrc_id"
        ).dropna(subset="rsrc_id")
    )

    hot_keys = find_hot_keys(repaired)
    with_totals = attach_material_totals(
        repaired, aggregate_material_totals(prepared), hot=hot_keys
    )
    with_norms = lookup_norm(with_totals, prepare_norms(norms), hot=hot_keys)
    return with_norms.selectExpr(
        *repaired.columns, f"{nan_to_null('target_qty_mat * norm')} AS calc_target_qty"
    )


def boq_quantity_reconciliation(
    assignments: DataFrame, items: DataFrame, margin: float = 0.01
) -> DataFrame:
    """Reconcile each item's scheduled material total with its contract quantity, within relative tolerance `margin`."""
    combined = union_widening(
        clean_columns(items, ["boq_item"], ["contract_qty"]).selectExpr(
            "boq_item", "contract_qty", "true AS billed"
        ),
        get_material_rows(prepare_assignments(assignments, zero_fill=True)).select(
            "boq_item", "target_qty"
        ),
    )
    item_totals = aggregate_by(
        combined.filter("boq_item IS NOT NULL"),
        ["boq_item"],
        contract_qty=nan_to_null("sum(contract_qty)"),
        scheduled_qty=nan_to_null("sum(target_qty)"),
        lines="count(billed)",
        material_rows="count(target_qty)",
    )
    within_tolerance = f"abs(scheduled_qty - contract_qty) <= {TOLERANCE} + {margin} * abs(contract_qty)"
    verdict_expr = f"""CASE WHEN lines = 0 THEN 'not_billed' WHEN material_rows = 0 THEN 'not_scheduled'
                       WHEN contract_qty IS NULL THEN 'no_contract_qty'
                       WHEN {within_tolerance} THEN 'matched'
                       WHEN scheduled_qty > contract_qty THEN 'over' ELSE 'under' END"""
    return with_columns(item_totals, verdict=verdict_expr).drop(
        "lines", "material_rows"
    )
