"""Estimate norms and forecast final units from BOQ rates and activity actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.columns import (
    DERIVED_TYPES,
    NORM_COLUMNS,
    NORM_KEY,
    STATUS_COLUMN,
    NORM_JOIN_KEYS,
    TOLERANCE,
)
from normwright.functions import clauses, words
from normwright.functions.sql import is_finite, nan_to_null, sum_or_zero
from normwright.models.effects import Factor, fit_effects, clamped_exp
from normwright.operators.cleaning import (
    clean_columns,
    filter_types,
    prepare_assignments,
    prepare_norms,
)
from normwright.operators.derivation import (
    attach_material_totals,
    get_latest_norms,
    aggregate_material_totals,
    attach_derivation_inputs,
)
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.plans.norms import get_first_boq_lines

# A description starts with the work type; its other words describe conditions, such as height or confined space.
_NORM_FACTORS = (
    Factor(("work",), prior=1),
    Factor(("resource_id",), prior=1),
    Factor(("resource_id", "unit"), prior=0.5),
    Factor(("resource_id", "work"), prior=0.25),
    Factor(("words",), prior=20, reach=0.7),
)

# Fit systematic resource and project overruns first. The residual for each norm is attributed to an error in its rate.
_OVERRUN_FACTORS = (
    Factor(("rsrc_id",), prior=3, reach=0.7),
    Factor(("proj_id",), prior=3, reach=0.7),
    Factor(("user_field_130", "rsrc_id"), prior=3),
)


def train_test_split_sql(id_column: str) -> str:
    """Return SQL that holds out every fifth ID as a test set, so that each run can report its own accuracy."""
    return f"if({id_column} % 5 = 0, 'test', 'train')"


def fit_norms(
    assignments: DataFrame, norms: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Estimate the norm for each item and resource from actual units, and return it alongside the BOQ norm.

    Each activity is one observation of installed material x and actual units y. `fitted_norm` is the least-squares
    slope through the origin, and `fit_quality` (uncentered R-squared) is 1 when all observations lie on that line.
    """
    prepared = prepare_assignments(assignments)
    actuals = aggregate_by(
        filter_types(prepared, DERIVED_TYPES),
        ["task_id", "user_field_130", "rsrc_id"],
        y=sum_or_zero("act_qty"),
    )
    observations = attach_material_totals(
        actuals, aggregate_material_totals(prepared)
    ).withColumnsRenamed(dict(NORM_JOIN_KEYS, act_qty_mat="x"))
    fitted = aggregate_by(
        observations.filter(f"x > {TOLERANCE} AND y > {TOLERANCE}"),
        NORM_KEY,
        observations="count(*)",
        fitted_norm=nan_to_null("sum(x * y) / sum(x * x)"),
        fit_quality=nan_to_null("sum(x * y) * sum(x * y) / (sum(x * x) * sum(y * y))"),
    ).filter(f"observations >= {min_observations}")
    return join_on(
        fitted, get_latest_norms(prepare_norms(norms)), NORM_KEY, "left"
    ).withColumnRenamed("norm", "boq_norm")


def predict_missing_norms(norms: DataFrame, items: DataFrame) -> DataFrame:
    """Predict a rate for every norm row from its resource and its item's description and unit.

    Rows without a positive rate are assigned to the `fill` split. The model is fitted on `train` rows only.
    """
    rates = prepare_norms(norms).selectExpr("norm_row_id AS row_id", *NORM_COLUMNS)
    boq_lines = get_first_boq_lines(items, ["description", "unit"])
    features = with_columns(
        boq_lines, work=F.get(clauses("description"), 0), words=words("description")
    ).drop("description")
    examples = with_columns(
        join_on(rates, features, ["boq_item"], "left"),
        split=f"if(norm > 0, {train_test_split_sql('row_id')}, 'fill')",
        label=f"if(split = 'train' AND {is_finite('norm')}, ln(norm), NULL)",
    )
    fitted = fit_effects(examples, _NORM_FACTORS)
    return fitted.selectExpr(
        "row_id", *NORM_COLUMNS, "split", f"{clamped_exp('fitted')} AS predicted_norm"
    )


def predict_final_units(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Forecast the units at completion for each derivable labor or equipment row.

    The model learns the ratio of actual to derived units from completed `train` rows and uses no other actual or
    remaining quantity. Unfinished rows are assigned to the `forecast` split.
    """
    enriched = attach_derivation_inputs(
        prepare_assignments(assignments), prepare_norms(norms), DERIVED_TYPES
    )
    examples = clean_columns(enriched, [STATUS_COLUMN]).selectExpr(
        "row_id",
        "proj_id",
        "user_field_130",
        "rsrc_id",
        f"{nan_to_null('target_qty_mat * norm')} AS derived_units",
        f"if({STATUS_COLUMN} = 'Completed' AND act_qty > 0, act_qty, NULL) AS actual_units",
    )
    log_overrun_sql = "ln(actual_units) - ln(derived_units)"
    labeled = with_columns(
        examples.filter(f"derived_units > {TOLERANCE}"),
        split=f"nvl2(actual_units, {train_test_split_sql('row_id')}, 'forecast')",
        label=f"if(split = 'train' AND {is_finite(log_overrun_sql)}, {log_overrun_sql}, NULL)",
    )
    prediction_sql = f"{clamped_exp('ln(derived_units) + fitted')} AS predicted_units"
    fitted = fit_effects(labeled, _OVERRUN_FACTORS)
    return fitted.selectExpr(
        "row_id", "derived_units", "actual_units", "split", prediction_sql
    )
