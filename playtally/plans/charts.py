"""Datasets for the standard charts, and the report job that writes them."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import GRAINS
from playtally.jobs.report_run import run_reports
from playtally.operators import daily, reports
from playtally.operators.cohorts import new_users
from playtally.operators.summary import add_retention_rates
from playtally.plans.kpis import summary_kpis
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import create_scratch_folder
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def kpi_report_run(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily table, summary, six reports and CSV export; return each output's row count and date range."""
    return run_reports(
        spark,
        data,
        output_dir or create_scratch_folder(spark, "reports"),
        window.start,
        window.end,
    )


def retention_series(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return customer and payer retention by day, week and month, in long format."""
    counts_df = daily.count_returning_accounts(
        Telemetry.read(spark, data, window).ledger, *GRAINS
    )
    return reports.retention_series(add_retention_rates(counts_df))


def monthly_rollup(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return new users, new customers, payers, active users, active customers and revenue per month."""
    return reports.compute_monthly_rollup(summary_kpis(spark, data, window))


def conversion_report(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the monthly first-time and payer conversion rates with their underlying counts."""
    telemetry = Telemetry.read(spark, data, window)
    return reports.conversion_report(
        reports.compute_monthly_funnel(telemetry.ledger, new_users(telemetry.members))
    )


def first_time_conversion(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the monthly ratio of new customers to new users."""
    return conversion_report(spark, data, window).select(
        "month", "period_first_time_conversion"
    )


def payer_conversion(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the monthly ratio of payers to active users."""
    return conversion_report(spark, data, window).select("month", "monthly_conversion")


def cohort_conversion(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the share of each daily cohort that paid in its first week."""
    telemetry = Telemetry.read(spark, data, window)
    cohorts_df = telemetry.cohorts.withColumnRenamed("cohort_date", "metric_date")
    return reports.cohort_conversion(
        cohorts_df.join(
            daily.build_reporting_calendar(telemetry.log_ledger), "metric_date"
        )
    )


def customer_share(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the share of each month's active players who have ever made a purchase."""
    return reports.customer_share(
        reports.count_monthly_actives(Telemetry.read(spark, data, window).ledger)
    )


def purchase_rate(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the monthly ratio of payers to active customers."""
    return reports.purchase_rate(
        reports.count_monthly_actives(Telemetry.read(spark, data, window).ledger)
    )


def latest_arpmac(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the average revenue per monthly active customer (ARPMAC) for the latest month."""
    return reports.latest_arpmac(
        _compute_latest_month_totals(Telemetry.read(spark, data, window))
    )


def run_rate_grid(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the annual revenue run rate for each scenario of active customer count and revenue per customer."""
    return reports.run_rate_grid(
        _compute_latest_month_totals(Telemetry.read(spark, data, window))
    )


def _compute_latest_month_totals(telemetry: Telemetry) -> DataFrame:
    return reports.compute_latest_month_totals(
        telemetry.sessions, telemetry.revenue_by_day, telemetry.lifetime_dates
    )
