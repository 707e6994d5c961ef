"""An additive model of categorical effects, fitted with one aggregation per factor.

The cardinality of projects, items and words is too high for a coefficient vector on one machine. Coefficients are
stored as DataFrames instead, so the model scales with the data. The fit is deterministic.
"""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on, join_salted
from normwright.operators.skew import HotValues, sample_hot_values
from normwright.sources.scratch import materialize, materialize_with_metrics

# exp() of anything within this bound is positive and finite.
_MAX_EXPONENT = 700


class Factor(NamedTuple):
    """A categorical feature defined by `columns`. A single array column uses the element with the strongest effect.

    `prior` is a pseudo-count that shrinks the effects of rare values toward zero. `reach` caps the absolute residual
    that any one row contributes.
    """

    columns: tuple[str, ...]
    prior: float
    reach: float = inf


def fit_effects(df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Train on rows with a non-null `label` and add a `fitted` column to all rows. Rows are identified by `row_id`.

    Starting from the mean label, each factor is fitted to the residuals of the previous ones. Values unseen in
    training have no effect, so their predictions fall back on the coarser factors.
    """
    df, metrics = materialize_with_metrics(df, mean="coalesce(avg(label), 0D)")
    df = with_columns(df, fitted=f"{metrics['mean']!r}D")
    hot = sample_hot_values(
        df, list({column: None for factor in factors for column in factor.columns})
    )
    for factor in factors:
        df = with_columns(
            _attach_effect(df, factor, hot), fitted="fitted + coalesce(effect, 0D)"
        ).drop("effect")
    return df


def clamped_exp(expr: str) -> str:
    """Return SQL for `exp(expr)`, with the exponent clamped so that the result is positive and finite."""
    return f"exp({_clamp(expr, _MAX_EXPONENT)})"


def _attach_effect(df: DataFrame, factor: Factor, hot: HotValues) -> DataFrame:
    column = factor.columns[0]
    if not isinstance(df.schema[column].dataType, ArrayType):
        return join_salted(
            df, _estimate_effect(df, factor), factor.columns, "left", hot=hot
        )
    exploded = df.selectExpr(
        "row_id", "label", "fitted", f"explode({column}) AS {column}"
    )
    effects = join_salted(exploded, _estimate_effect(exploded, factor), factor.columns)
    strongest_effects = aggregate_by(
        effects,
        ["row_id"],
        effect="if(max(effect) > -min(effect), max(effect), min(effect))",
    )
    return join_on(df, strongest_effects, ["row_id"], "left")


def _estimate_effect(df: DataFrame, factor: Factor) -> DataFrame:
    effect_sql = (
        f"sum({_clamp('label - fitted', factor.reach)}) / (count(*) + {factor.prior}D)"
    )
    return materialize(
        aggregate_by(df.filter("label IS NOT NULL"), factor.columns, effect=effect_sql)
    )


def _clamp(expr: str, bound: float) -> str:
    return f"greatest(least({expr}, double('{bound}')), -double('{bound}'))"
