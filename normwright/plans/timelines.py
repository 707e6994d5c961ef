"""Time series of resource demand and progress.

Window functions here run over rows pre-aggregated by month, week or day, so partition size is bounded by the date
range regardless of the number of assignments. Unparseable numbers are treated as 0.
"""

from pyspark.sql import DataFrame

from normwright.columns import TOLERANCE
from normwright.functions.sql import nan_to_null, sum_or_zero
from normwright.operators.cleaning import (
    prepare_assignments,
    prepare_norms,
    prepare_reports,
)
from normwright.operators.derivation import (
    get_latest_norms,
    get_material_rows,
    aggregate_material_totals,
)
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on, join_salted
from normwright.plans.demand import PROJECT_RESOURCE

_DAYS_PER_BLOCK = 16


def monthly_resource_loading(assignments: DataFrame, norms: DataFrame) -> DataFrame:
    """Compute each resource's budgeted demand per month and its running total.

    A row's demand is spread evenly over its days. Rows with missing or reversed dates are assigned to a null month,
    so that a resource's monthly values always sum to its total demand.
    """
    months_sql = "if(days > 0, sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH), NULL)"
    days_in_month_sql = "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    monthly_rows = with_columns(
        _get_material_with_dates(assignments),
        month_start=f"explode_outer({months_sql})",
    )
    proration_sql = f"if(days > 0, ({days_in_month_sql}) / days, 1)"
    material = aggregate_by(
        monthly_rows,
        ["boq_item", "month_start"],
        material=sum_or_zero(f"target_qty * {proration_sql}"),
    )

    demand = join_on(material, _rates(norms), ["boq_item"])
    loading = aggregate_by(
        demand, ["resource_id", "month_start"], units=sum_or_zero("material * norm")
    )
    running_total_sql = "sum(nvl2(month_start, units, NULL)) OVER (PARTITION BY resource_id ORDER BY month_start NULLS FIRST)"
    return with_columns(loading, cumulative_units=nan_to_null(running_total_sql))


def resource_overload_periods(
    assignments: DataFrame, norms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find runs of consecutive days on which a project's budgeted demand exceeds a resource's daily limit."""
    limits = catalog.selectExpr("rsrc_id AS resource_id", "max_units_per_day").dropna()
    material = _get_material_with_dates(assignments).filter("days > 0")
    demand = join_salted(
        material, join_on(_rates(norms), limits, ["resource_id"]), ["boq_item"]
    )
    daily = _sum_by_day(
        demand,
        [*PROJECT_RESOURCE, "max_units_per_day"],
        nan_to_null("target_qty * norm / days"),
    )

    overloaded = daily.filter(
        f"{nan_to_null('units - max_units_per_day')} > {TOLERANCE}"
    )
    with_run_ids = with_columns(
        overloaded,
        run="day - row_number() OVER (PARTITION BY proj_id, resource_id ORDER BY day)",
    )
    return aggregate_by(
        with_run_ids,
        [*PROJECT_RESOURCE, "run"],
        first_day="date_from_unix_date(min(day))",
        last_day="date_from_unix_date(max(day))",
        peak_units="max(units)",
        total_units="sum(units)",
    ).drop("run")


def weekly_progress_curve(
    reports: DataFrame, assignments: DataFrame, norms: DataFrame
) -> DataFrame:
    """Compute each project's weekly earned units from site reports, as a share of the units remaining at export.

    Weeks start on Monday. Weeks with no reports between a project's first and last report are gap-filled.
    """
    rates = aggregate_by(_rates(norms), ["boq_item"], rate=sum_or_zero("norm"))
    columns = [
        "report_id",
        "proj_id",
        "boq_item",
        "qty",
        "trunc(date(worked_at), 'week') AS reported_week",
    ]
    deduplicated = prepare_reports(reports.selectExpr(*columns).distinct())
    per_item = aggregate_by(
        deduplicated,
        ["proj_id", "reported_week", "boq_item"],
        reports="count(*)",
        qty="sum(qty)",
    )
    weekly = aggregate_by(
        join_on(per_item, rates, ["boq_item"], "left"),
        ["proj_id", "reported_week"],
        reports="sum(reports)",
        earned_units=sum_or_zero("qty * rate"),
    )
    remaining = join_on(
        aggregate_material_totals(prepare_assignments(assignments), by=["proj_id"]),
        rates,
        ["boq_item"],
    )
    planned = aggregate_by(
        remaining,
        ["proj_id"],
        has_plan="true",
        planned=sum_or_zero("remain_qty * rate"),
    )

    window_sql = "OVER (PARTITION BY proj_id ORDER BY reported_week)"
    curve = with_columns(
        join_on(weekly, planned, ["proj_id"], "left"),
        cumulative_units=nan_to_null(f"sum(earned_units) {window_sql}"),
        planned_units="if(has_plan, planned, 0D)",
        last_silent_week=f"coalesce(lead(reported_week) {window_sql} - 7, reported_week)",
    )
    return with_columns(
        curve,
        week_start="explode(sequence(reported_week, last_silent_week, INTERVAL 7 DAYS))",
    ).selectExpr(
        "proj_id",
        "week_start",
        "if(week_start = reported_week, reports, 0) AS reports",
        "if(week_start = reported_week, earned_units, 0) AS earned_units",
        "cumulative_units",
        "planned_units",
        f"if(planned_units > {TOLERANCE}, {nan_to_null('cumulative_units / planned_units')}, NULL) AS share_done",
    )


def _sum_by_day(periods: DataFrame, keys: list[str], per_day_sql: str) -> DataFrame:
    """Sum `per_day_sql` as `units` over the periods covering each `day` (days since epoch); null on uncovered days.

    Periods are split into fixed-size blocks with one sum per day of the block, which shuffles far less than one row
    per day. Unlike a running sum of starts and ends, this never subtracts, so a very large value cannot cause
    precision loss on later days.
    """
    epoch_periods = periods.selectExpr(
        *keys,
        "unix_date(first_day) AS first",
        "unix_date(last_day) AS last",
        f"{per_day_sql} AS per_day",
    )
    block_starts_sql = (
        f"sequence(first - pmod(first, {_DAYS_PER_BLOCK}), last, {_DAYS_PER_BLOCK})"
    )
    sum_exprs = (
        f"sum(if(block + {offset} BETWEEN first AND last, per_day, NULL))"
        for offset in range(_DAYS_PER_BLOCK)
    )
    blocks = aggregate_by(
        with_columns(epoch_periods, block=f"explode({block_starts_sql})"),
        [*keys, "block"],
        sums=f"array({', '.join(sum_exprs)})",
    )
    days = blocks.selectExpr(*keys, "block", "posexplode(sums) AS (offset, units)")
    return days.selectExpr(*keys, "block + offset AS day", "units")


def _get_material_with_dates(assignments: DataFrame) -> DataFrame:
    """Return material rows with `first_day`, `last_day` and duration in `days` (0 or less for reversed dates)."""
    rows = get_material_rows(prepare_assignments(assignments, zero_fill=True))
    with_dates = with_columns(
        rows, first_day="date(start_date)", last_day="date(end_date)"
    )
    return with_columns(with_dates, days="datediff(last_day, first_day) + 1")


def _rates(norms: DataFrame) -> DataFrame:
    return get_latest_norms(prepare_norms(norms, zero_fill=True))
