"""Derive labor and equipment units from material quantities and norms.

All operators take prepared DataFrames (see `operators.cleaning`). `scope` lists additional key columns for data whose
activity IDs are only unique within a site or project; norms without these columns apply to every site. `hot` holds
the assignments' hot key values, if they have already been computed (see `join_salted`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from normwright.columns import (
    MATERIAL,
    NORM_KEY,
    QUANTITY_COLUMNS,
    ITEM_JOIN_KEY,
    NORM_JOIN_KEYS,
    WORK_JOIN_KEYS,
    QUANTITY_TO_UNITS_COLUMN,
    WORK_KEY,
)
from normwright.functions import derive_units
from normwright.functions.sql import has_type, nan_to_null, sum_or_zero
from normwright.operators.cleaning import filter_type, filter_types
from normwright.operators.frames import with_columns, rename_columns, aggregate_by
from normwright.operators.joins import join_salted
from normwright.operators.skew import NO_HOT_VALUES, HotValues, sample_hot_values
from normwright.operators.updates import update_where

MATERIAL_TOTALS = {quantity: f"{quantity}_mat" for quantity in QUANTITY_COLUMNS}


def get_material_rows(assignments: DataFrame) -> DataFrame:
    """Return the material assignments, with the item column renamed to `boq_item` to match the BOQ."""
    return filter_type(assignments, MATERIAL).withColumnRenamed(*ITEM_JOIN_KEY)


def aggregate_material_totals(
    assignments: DataFrame, by: Sequence[str] = ("task_id",), **aggregates: str
) -> DataFrame:
    """Count and sum material rows grouped by `by` and `boq_item`. A sum with no numeric values is 0."""
    sums = {quantity: sum_or_zero(quantity) for quantity in QUANTITY_COLUMNS}
    return aggregate_by(
        get_material_rows(assignments),
        [*by, "boq_item"],
        material_rows="count(*)",
        **sums,
        **aggregates,
    )


def get_norm_scope(norms: DataFrame, scope: Sequence[str]) -> list[str]:
    """Return the `scope` columns that are present in `norms`."""
    return [name for name in scope if name in norms.columns]


def get_latest_norms(
    norms: DataFrame, scope: Sequence[str] = (), keep: Sequence[str] = ("norm",)
) -> DataFrame:
    """Deduplicate norms by item and resource, taking the latest row's `keep` columns even if its rate is null."""
    latest_values = {name: f"max_by({name}, norm_row_id)" for name in keep}
    return aggregate_by(
        norms, [*get_norm_scope(norms, scope), *NORM_KEY], **latest_values
    )


def find_hot_keys(assignments: DataFrame, scope: Sequence[str] = ()) -> HotValues:
    """Sample the hot activity, item and resource keys once for reuse across all joins in a workflow."""
    return sample_hot_values(
        assignments, [*scope, "task_id", "user_field_130", "rsrc_id"]
    )


def attach_material_totals(
    df: DataFrame,
    totals: DataFrame,
    scope: Sequence[str] = (),
    hot: HotValues | None = None,
) -> DataFrame:
    """Left join material totals on activity and item as `<quantity>_mat`; null where there is no material."""
    renamed_totals = totals.selectExpr(
        *scope, *WORK_KEY, *(f"{old} AS {new}" for old, new in MATERIAL_TOTALS.items())
    )
    return join_salted(df, renamed_totals, [*scope, *WORK_JOIN_KEYS], "left", hot=hot)


def attach_norms(
    df: DataFrame,
    norms: DataFrame,
    scope: Sequence[str] = (),
    hot: HotValues | None = None,
) -> DataFrame:
    """Left join all norm columns on item and resource. Duplicate norms produce one output row per match.

    Norm columns whose names collide with columns in `df` get the suffix `_boq`.
    """
    existing_columns = {name.lower() for name in df.columns} - {*scope, *NORM_KEY}
    renamed_norms = rename_columns(
        norms,
        {
            name: f"{name}_boq"
            for name in norms.columns
            if name.lower() in existing_columns
        },
    )
    return join_salted(
        df,
        renamed_norms,
        [*get_norm_scope(norms, scope), *NORM_JOIN_KEYS],
        "left",
        hot=hot,
    )


def lookup_norm(
    df: DataFrame,
    norms: DataFrame,
    scope: Sequence[str] = (),
    hot: HotValues | None = None,
) -> DataFrame:
    """Add the latest `norm` for each row's item and resource, or null if there is none. Never duplicates rows."""
    return join_salted(
        df,
        get_latest_norms(norms, scope),
        [*get_norm_scope(norms, scope), *NORM_JOIN_KEYS],
        "left",
        hot=hot,
    )


def attach_derivation_inputs(
    assignments: DataFrame,
    norms: DataFrame,
    types: Sequence[str],
    scope: Sequence[str] = (),
    hot: HotValues | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Filter assignments to `types` and join the norm and material `totals` needed to derive their units."""
    hot = find_hot_keys(assignments, scope) if hot is None else hot
    totals = (
        aggregate_material_totals(assignments, [*scope, "task_id"])
        if totals is None
        else totals
    )
    return lookup_norm(
        attach_material_totals(filter_types(assignments, types), totals, scope, hot),
        norms,
        scope,
        hot,
    )


def flag_calc_ok(df: DataFrame) -> DataFrame:
    """Add `calc_ok`: whether the row has both a norm and a material budget to derive its units from."""
    return with_columns(df, calc_ok="norm IS NOT NULL AND target_qty_mat IS NOT NULL")


def derived_quantities(if_missing: float | None = None) -> dict[str, Column]:
    """Return column expressions that derive the three quantities from a row's material totals and norm."""
    return {
        quantity: derive_units(name, "norm", if_missing)
        for quantity, name in MATERIAL_TOTALS.items()
    }


def recalculate_quantities(
    assignments: DataFrame,
    norms: DataFrame,
    types: Sequence[str],
    *,
    if_missing: float | None = None,
    where: Column | None = None,
    scope: Sequence[str] = (),
    hot: HotValues | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return `assignments` with quantities recalculated for the rows of `types` that match `where`.

    Rows with no material or no norm get `if_missing`. Rows of other types bypass the joins and are never shuffled.
    Pass the material `totals` if they have already been computed.
    """
    enriched = attach_derivation_inputs(assignments, norms, types, scope, hot, totals)
    updates = derived_quantities(if_missing)
    derived = (
        enriched.withColumns(updates)
        if where is None
        else update_where(enriched, where, updates)
    )
    return assignments.filter(f"NOT {has_type(*types)}").union(
        derived.drop("norm", *MATERIAL_TOTALS.values())
    )


def compute_resource_demand(
    assignments: DataFrame, rates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute demand per `by` group and item for every resource in the item's rates, whether assigned or not.

    Material is aggregated before the join with the rates, so an item can only be a hot key when grouping by activity.
    """
    hot = (
        sample_hot_values(get_material_rows(assignments), ["boq_item"])
        if "task_id" in by
        else NO_HOT_VALUES
    )
    return apply_norms(aggregate_material_totals(assignments, by), rates, hot=hot)


def apply_norms(
    totals: DataFrame,
    rates: DataFrame,
    scope: Sequence[str] = (),
    hot: HotValues = NO_HOT_VALUES,
) -> DataFrame:
    """Join material totals to their item's rates and add `target_units`, `act_units` and `remain_units`."""
    joined = join_salted(
        totals, rates, [*scope, "boq_item"], hot=hot, spread_by=["task_id"]
    )
    return with_columns(
        joined,
        **{
            name: nan_to_null(f"{quantity} * norm")
            for quantity, name in QUANTITY_TO_UNITS_COLUMN.items()
        },
    )
