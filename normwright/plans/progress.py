"""Compute earned units and overruns from site reports of installed material. Reports must be prepared and deduplicated."""

from pyspark.sql import DataFrame

from normwright.columns import NORM_KEY, TOLERANCE, WORK_KEY
from normwright.functions.sql import nan_to_null
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_salted
from normwright.operators.ordering import as_of_join, running_sum, scan_groups
from normwright.operators.skew import sample_hot_values
from normwright.plans.norms import REVISION_ORDER

DAY_KEY = ("proj_id", "work_day", "resource_id")


def join_by_item(
    reports: DataFrame, item_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join reports to a lookup table on `boq_item`. Salting handles the skew from standard items, which every site reports."""
    return join_salted(reports, item_lookup, ["boq_item"], how, spread_by=["report_id"])


def find_rejected_reports(reports: DataFrame, rates: DataFrame) -> DataFrame:
    """Return rejected reports with their `reason`: `unparseable_qty`, or else `no_norm` if the item has no norm."""
    items_with_norms = with_columns(rates.select("boq_item").distinct(), normed="true")
    reason = "CASE WHEN qty IS NULL THEN 'unparseable_qty' WHEN normed IS NULL THEN 'no_norm' END"
    return (
        with_columns(join_by_item(reports, items_with_norms, "left"), reason=reason)
        .drop("normed")
        .dropna(subset="reason")
    )


def daily_earned_units(reports: DataFrame, rates: DataFrame) -> DataFrame:
    """Count all reports and those over 24 hours late, and sum earned units, per project, work day and resource."""
    reports_with_rates = join_by_item(reports.filter("qty IS NOT NULL"), rates)
    return aggregate_by(
        with_columns(reports_with_rates, work_day="date(worked_at)"),
        DAY_KEY,
        reports="count(*)",
        late_reports="count_if(received_at > worked_at + INTERVAL 24 HOURS)",
        earned_units="sum(nanvl(qty * coalesce(norm, 0D), 0D))",
    )


def value_at_effective_norm(
    report_resources: DataFrame, norm_versions: DataFrame
) -> DataFrame:
    """Compute earned units for each report-resource pair, using the norm version in effect at `worked_at`.

    The original BOQ rate is the version with a null `effective_at`.
    """
    rates = norm_versions.select(*NORM_KEY, *REVISION_ORDER, "norm")
    reports_with_rates = as_of_join(
        report_resources, rates, NORM_KEY, "worked_at", REVISION_ORDER
    )
    return with_columns(
        reports_with_rates, earned_units=nan_to_null("qty * norm")
    ).drop("effective_at")


def material_overruns(reports: DataFrame, remaining: DataFrame) -> DataFrame:
    """Return one alert per activity and item whose cumulative reported quantity, by work time, ever exceeds `remaining_qty`.

    The alert identifies the first report to exceed it, and is kept even if later corrections lower the total.
    """
    order_by = ["worked_at", "report_id"]
    running_totals = scan_groups(
        reports.select(*WORK_KEY, *order_by, "qty"),
        WORK_KEY,
        order_by,
        so_far=running_sum("qty"),
    )
    is_overrun = f"{nan_to_null('so_far - remaining_qty')} > {TOLERANCE}"
    alerts = aggregate_by(
        join_salted(
            running_totals,
            remaining,
            WORK_KEY,
            hot=sample_hot_values(reports, WORK_KEY),
            spread_by=["report_id"],
        ),
        [*WORK_KEY, "remaining_qty"],
        alert=f"min(struct(worked_at, report_id, so_far AS qty_at_alert)) FILTER (WHERE {is_overrun})",
        reported_qty=nan_to_null("sum(qty)"),
    )
    return alerts.filter("alert IS NOT NULL").select("*", "alert.*").drop("alert")
