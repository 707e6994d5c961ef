"""The four workflows that derive labor and equipment units from material quantities.

Each validates required columns, trims keys and types, and parses quantities and norms. Only types are matched
case-insensitively, and joins are null-safe. `scope` lists additional key columns, such as a site's folder; norms
without these columns are shared by all sites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    DERIVED_TYPES,
    MATERIAL,
    NONLABOR,
    NORM_COLUMNS,
    NORM_KEY,
    OPTIONAL_TEXT_COLUMNS,
    STATUS_COLUMN,
    NORM_JOIN_KEYS,
)
from normwright.errors import InputError
from normwright.operators.checks import require_inputs, validate_domain
from normwright.operators.cleaning import (
    filter_type,
    prepare_assignments,
    prepare_norms,
    split_by_norm_type,
)
from normwright.operators.derivation import (
    MATERIAL_TOTALS,
    attach_material_totals,
    attach_norms,
    get_latest_norms,
    derived_quantities,
    flag_calc_ok,
    find_hot_keys,
    aggregate_material_totals,
    recalculate_quantities,
    get_norm_scope,
)
from normwright.operators.frames import (
    append_rows,
    with_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.generation import (
    build_assignments,
    expand_by_boq,
    first_status,
    inherit_status,
    work_summary,
)
from normwright.operators.joins import join_on, join_salted
from normwright.sources.scratch import materialize


def require_workflow_columns(
    assignments: DataFrame,
    norms: DataFrame,
    extra_assignment_cols: Sequence[str] = (),
    extra_norm_cols: Sequence[str] = (),
) -> None:
    """Validate that both inputs have the required and extra columns, and that assignments use no reserved names."""
    require_inputs(
        assignments=(assignments, [*ASSIGNMENT_COLUMNS, *extra_assignment_cols]),
        boq_norms=(norms, [*NORM_COLUMNS, *extra_norm_cols]),
    )
    if conflicts := [
        name
        for name in assignments.columns
        if name.lower() in (*NORM_COLUMNS, *MATERIAL_TOTALS.values())
    ]:
        raise InputError(
            f"assignments has columns whose names the derivation needs; rename {', '.join(conflicts)}"
        )


def equipment_report(
    assignments: DataFrame, norms: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Report equipment units derived from material alongside the current units, without overwriting them.

    Material rows are returned with nulls in the added columns. Equipment rows are enriched with their material
    totals (`_mat`), all columns of each matching norm row, the derived `calc_` quantities and `calc_ok`. Other types
    are dropped. The norm's type does not affect matching and is returned as stored.
    """
    require_workflow_columns(assignments, norms, scope)
    cleaned = prepare_assignments(assignments)
    totals = aggregate_material_totals(cleaned, [*scope, "task_id"])
    hot_keys = find_hot_keys(cleaned, scope)
    with_totals = attach_material_totals(
        filter_type(cleaned, NONLABOR), totals, scope, hot_keys
    )
    equipment = attach_norms(
        with_totals, prepare_norms(norms, strip_type=False), scope, hot_keys
    )
    calculated = equipment.withColumns(
        {f"calc_{name}": units for name, units in derived_quantities().items()}
    )
    return union_widening(filter_type(cleaned, MATERIAL), flag_calc_ok(calculated))


def find_ambiguous_norms(
    assignments: DataFrame,
    norms: DataFrame,
    schedule: str = "proj_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return duplicate norm keys used by equipment per `schedule`, with `norm_rows` and `equipment_rows` counts."""
    require_workflow_columns(assignments, norms, [schedule, *scope])
    norm_key = [*get_norm_scope(norms, scope), *NORM_KEY]
    duplicate_keys = aggregate_by(
        prepare_norms(norms), norm_key, norm_rows="count(*)"
    ).filter("norm_rows > 1")
    equipment = filter_type(
        prepare_assignments(assignments), NONLABOR
    ).withColumnsRenamed(dict(NORM_JOIN_KEYS))
    usage_counts = aggregate_by(
        equipment,
        dict.fromkeys([schedule, *scope, *NORM_KEY]),
        equipment_rows="count(*)",
    )
    return join_on(usage_counts, duplicate_keys, norm_key)


def recalculate_equipment(
    assignments: DataFrame,
    norms: DataFrame,
    schedule: str = "proj_id",
    scope: Sequence[str] = (),
    ambiguous: DataFrame | None = None,
) -> DataFrame:
    """Overwrite equipment quantities with derived values, or with null where material or a norm is missing.

    To avoid overwriting data using an ambiguous rate, a `schedule` whose equipment uses a duplicate norm key is flagged
    `refused` on all rows and keeps its quantities. Pass `ambiguous` to reuse a `find_ambiguous_norms` result.
    """
    require_workflow_columns(assignments, norms, [schedule, *scope])
    if ambiguous is None:
        ambiguous = find_ambiguous_norms(assignments, norms, schedule, scope)
    refused_schedules = materialize(
        with_columns(ambiguous.select(schedule).distinct(), refused="true")
    )
    cleaned = prepare_assignments(assignments.drop("refused"))
    totals = aggregate_material_totals(cleaned, [*scope, "task_id"])
    hot_keys = find_hot_keys(cleaned, list(dict.fromkeys([schedule, *scope])))
    flagged = with_columns(
        join_salted(cleaned, refused_schedules, [schedule], "left", hot=hot_keys),
        refused="refused IS NOT NULL",
    )
    is_accepted = F.expr("NOT refused")
    return recalculate_quantities(
        flagged,
        prepare_norms(norms),
        [NONLABOR],
        where=is_accepted,
        scope=scope,
        hot=hot_keys,
        totals=totals,
    )


def generate_equipment(
    assignments: DataFrame, norms: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Append a Nonlabor row per assignment and norm row of its item, then derive all equipment quantities.

    Nothing is deduplicated: k rows of an item with m norms produce k * m new rows, each with the full derived quantity.
    `plans.generation.missing_resources` adds each resource once instead. Duplicate norm keys use the last rate;
    quantities are null where material or a norm is missing.
    """
    require_workflow_columns(assignments, norms, ["row_id", *scope], ["row_id"])
    cleaned = prepare_assignments(assignments)
    equipment_norms = with_columns(prepare_norms(norms), resource_type="'Nonlabor'")
    totals = aggregate_material_totals(cleaned, [*scope, "task_id"])
    return _generate_assignments(
        cleaned,
        equipment_norms,
        [NONLABOR],
        scope,
        totals,
        statuses=None,
        if_missing=None,
    )


def find_rejected_norms(norms: DataFrame) -> DataFrame:
    """Return norm rows whose type is neither labor nor nonlabor, with trimmed keys and a title-cased type."""
    return split_by_norm_type(prepare_norms(norms))[1].withColumnRenamed(
        "norm_row_id", "row_id"
    )


def generate_resources(
    assignments: DataFrame,
    norms: DataFrame,
    scope: Sequence[str] = (),
    *,
    strict: bool = False,
) -> DataFrame:
    """Like `generate_equipment`, but includes labor: new rows take the norm's type and their activity's first status.

    Null or unparseable numbers default to 0. Norms with an invalid type (see `find_rejected_norms`) are skipped, or
    raise an error if `strict` is set.
    """
    require_workflow_columns(
        assignments,
        norms,
        ["row_id", STATUS_COLUMN, *scope],
        ["row_id", "resource_type"],
    )
    cleaned = prepare_assignments(assignments, zero_fill=True)
    valid_norms, rejected_norms = split_by_norm_type(
        prepare_norms(norms, zero_fill=True)
    )
    if strict:
        validate_domain(
            rejected_norms.select(*NORM_KEY, "resource_type"),
            "resource_type",
            ["Labor", "Nonlabor"],
        )
    summary = materialize(work_summary(cleaned, scope))
    totals = summary.filter("material_rows > 0")
    statuses = first_status(summary, scope)
    return _generate_assignments(
        cleaned, valid_norms, DERIVED_TYPES, scope, totals, statuses, if_missing=0.0
    )


def _generate_assignments(
    assignments: DataFrame,
    norms: DataFrame,
    types: Sequence[str],
    scope: Sequence[str],
    totals: DataFrame,
    statuses: DataFrame | None,
    if_missing: float | None,
) -> DataFrame:
    """Recalculate existing assignments of the given types and append the rows generated from the norms.

    Totals are joined to the narrow source rows, and rates to the norm rows, before the fan-out join so that the
    expanded rows are never shuffled.
    """
    hot_keys = find_hot_keys(assignments, scope)
    norm_key = [*get_norm_scope(norms, scope), *NORM_KEY]
    sources = assignments.select(*scope, "row_id", "task_id", "user_field_130")
    sources = (
        with_columns(sources, status="''")
        if statuses is None
        else inherit_status(sources, statuses, scope, hot_keys)
    )
    sources = attach_material_totals(sources, totals, scope, hot_keys)
    norms_with_rates = join_on(
        norms.select(*norm_key, "norm_row_id", "resource_type"),
        get_latest_norms(norms, scope),
        norm_key,
    )

    expanded = expand_by_boq(sources, norms_with_rates, scope, hot_keys)
    generated = build_assignments(
        expanded,
        F.expr("resource_type"),
        F.expr("status"),
        derived_quantities(if_missing),
        scope,
    )
    existing = recalculate_quantities(
        assignments,
        norms,
        types,
        if_missing=if_missing,
        scope=scope,
        hot=hot_keys,
        totals=totals,
    )
    # Only string columns can hold an empty string; where the export uses another type, generated rows get null.
    non_string_cols = {
        name.lower() for name, dtype in assignments.dtypes if dtype != "string"
    }
    blank_cols = (
        OPTIONAL_TEXT_COLUMNS
        if statuses is not None
        else (*OPTIONAL_TEXT_COLUMNS, STATUS_COLUMN)
    )
    return append_rows(
        with_columns(existing, norm_row_id="bigint(NULL)"),
        generated.drop(*non_string_cols.intersection(blank_cols)),
    )
