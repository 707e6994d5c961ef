"""Separate project productivity from norm bias using iterative proportional fitting."""

import numpy as np
from pyspark.sql import DataFrame

from normwright.columns import TOLERANCE
from normwright.functions.sql import is_finite
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.plans.demand import PROJECT_RESOURCE, compute_earned_and_spent_units
from normwright.sources.scratch import materialize, materialize_with_metrics

_HISTORY_SIZE = 10

# The factor that makes a project's fitted units sum to its spent units. A project has one row per resource.
_PROJECT_FACTOR_SQL = "try_divide(sum(spent) OVER (PARTITION BY proj_id), sum(earned * resource_factor) OVER (PARTITION BY proj_id))"
# Log ratio of a resource's spent units to its fitted units after project scaling; NaN if the factors have overflowed.
_LOG_RESIDUAL_SQL = """if(count(spent) = 0, 0D,
    coalesce(ln(try_divide(sum(spent), sum(earned * project_factor * resource_factor))), double('nan')))"""


def balance_productivity(
    assignments: DataFrame,
    norms: DataFrame,
    tolerance: float = 5e-6,
    max_steps: int = 500,
) -> DataFrame:
    """Fit spent units as the product of earned units, a `project_factor` and a `resource_factor`.

    The totals of `fitted_units` and `spent_units` match for every project and, within the relative `tolerance`, for
    every resource. Only ratios between factors are meaningful. Rows with infinite units are excluded from the fit but
    kept in the result.
    """
    pairs = compute_earned_and_spent_units(assignments, norms).filter(
        f"earned_units > {TOLERANCE} AND spent_units > {TOLERANCE}"
    )
    finite_sql = is_finite("earned_units + spent_units")
    cells = with_columns(
        pairs,
        earned=f"if({finite_sql}, earned_units, NULL)",
        spent=f"if({finite_sql}, spent_units, NULL)",
    )
    cells = (
        materialize(cells)
        .repartition("proj_id")
        .sortWithinPartitions("proj_id")
        .persist()
    )
    try:
        factors = _fit_resource_factors(cells, tolerance, max_steps)
    finally:
        cells.unpersist()
    return _with_factors(cells, factors).selectExpr(
        *PROJECT_RESOURCE,
        "earned_units",
        "spent_units",
        "project_factor",
        "resource_factor",
        "earned_units * project_factor * resource_factor AS fitted_units",
    )


def _with_factors(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `resource_factor` from its log-scale estimate in `guess`, and the corresponding `project_factor`."""
    joined = join_on(
        cells,
        factors.selectExpr("resource_id", "exp(guess) AS resource_factor"),
        ["resource_id"],
    )
    return with_columns(joined, project_factor=f"coalesce({_PROJECT_FACTOR_SQL}, 1D)")


def _fit_resource_factors(
    cells: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Alternate project and resource scaling until the resource totals converge.

    Plain scaling converges slowly when projects share few resources, so each estimate combines recent iterations to
    minimize the residual (Anderson acceleration). The history stays in a DataFrame; only the largest residual and the
    residuals' inner products are collected to the driver.
    """
    factors = materialize(
        with_columns(cells.select("resource_id").distinct(), guess="0D")
    )
    steps, gram_matrix, history = [], np.zeros((0, 0)), factors
    for step in range(max_steps):
        residual_column = f"miss_{step}"
        scaled = _with_factors(cells, factors)
        residuals = aggregate_by(
            scaled, ["resource_id"], **{residual_column: _LOG_RESIDUAL_SQL}
        )
        candidate, metrics = materialize_with_metrics(
            with_columns(
                join_on(residuals, factors, ["resource_id"]),
                **{f"aim_{step}": f"guess + {residual_column}"},
            ),
            worst=f"coalesce(max(abs({residual_column})), 0D)",
            **{
                f"with_{other_step}": f"sum({residual_column} * miss_{other_step})"
                for other_step in [*steps, step]
            },
        )
        if metrics["worst"] <= tolerance:
            return candidate

        inner_products = [
            metrics[f"with_{other_step}"] for other_step in [*steps, step]
        ]
        if len(steps) > 1 and not inner_products[-1] < 4 * gram_matrix[-1, -1]:
            # The accelerated step overshot. Restart from the last accepted estimate; a plain step never overshoots.
            history_size = 1
        else:
            gram_matrix = np.pad(gram_matrix, (0, 1))
            gram_matrix[-1, :] = gram_matrix[:, -1] = inner_products
            steps, history, history_size = [*steps, step], candidate, _HISTORY_SIZE
        steps, gram_matrix = (
            steps[-history_size:],
            gram_matrix[-history_size:, -history_size:],
        )
        factors = _apply_anderson_mixing(history, steps, gram_matrix)
    raise RuntimeError(
        f"the productivity factors did not settle within {max_steps} steps"
    )


def _apply_anderson_mixing(
    history: DataFrame, steps: list[int], gram_matrix: np.ndarray
) -> DataFrame:
    """Combine recent iterates into the next estimate, with weights that sum to 1 and minimize the expected residual."""
    weights = np.linalg.solve(
        gram_matrix + 1e-10 * np.diag(np.diag(gram_matrix)), np.ones(len(steps))
    )
    estimate_sql = " + ".join(
        f"{weight!r}D * aim_{step}"
        for step, weight in zip(steps, (weights / weights.sum()).tolist())
    )
    history_columns = (
        f"{prefix}_{step}" for step in steps for prefix in ("aim", "miss")
    )
    return history.selectExpr(
        "resource_id", f"{estimate_sql} AS guess", *history_columns
    )
