"""The daily KPI table, its component metrics, and the summary table derived from it."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DAY, MONTH, WEEK
from playtally.jobs.report_run import register_temp_views
from playtally.operators import cohorts, daily, summary
from playtally.operators.daily import Basis
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources import exports
from playtally.sources.storage import publishing, create_scratch_folder
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def daily_table(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return a lazy DataFrame with one row per day and all 46 metrics, without publishing it."""
    return Telemetry.read(spark, data, window).daily_kpis()


def daily_kpis(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the main job: compute `daily_table`, register it as the SQL view df_daily, and log its row count."""
    daily_df = exports.publish_view(
        daily_table(spark, data, window), exports.DAILY_VIEW
    )
    exports.report_row_count(spark, exports.DAILY_VIEW)
    return daily_df


def daily_kpis_calendar(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return `daily_table` using the previous calendar day, full prior periods and calendar-day rolling windows."""
    return Telemetry.read(spark, data, window).daily_kpis(Basis.CALENDAR)


def daily_kpis_approx(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return `daily_table` for very large player bases, where approximate distinct counts would be acceptable.

    The counts are still exact. The input is already deduplicated to one row per account and day, so counting rows is
    cheaper than any sketch: a day's sketches are too large for hash aggregation and force a sort-based fallback.
    """
    return daily_table(spark, data, window)


def reporting_calendar(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the dates in the daily table, with their week and month start dates."""
    return daily.build_reporting_calendar(Telemetry.read(spark, data, window).ledger)


def new_users(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count players by first login date, including dates with no other activity."""
    return cohorts.new_users(Telemetry.read(spark, data, window).members)


def daily_totals(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return new customers, revenue, transactions, active users, active customers and payers per day."""
    return Telemetry.read(spark, data, window).daily_totals()


def new_customers(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily counts of players with an account-day row on their first purchase date."""
    return daily_totals(spark, data, window).select("metric_date", "new_customers")


def daily_revenue(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return revenue and transaction counts for each reporting date."""
    return daily_totals(spark, data, window).select(
        "metric_date", "daily_revenue", "daily_transactions"
    )


def daily_actives(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return active user, active customer and payer counts for each reporting date."""
    return daily_totals(spark, data, window).drop(
        "new_customers", "daily_revenue", "daily_transactions"
    )


def period_entrants(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily counts of accounts entering each segment for the first time that week and month."""
    return daily.count_period_entrants(Telemetry.read(spark, data, window).ledger)


def period_to_date_actives(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return week-to-date and month-to-date distinct users, customers and payers, with their daily increments."""
    return daily.count_period_to_date_actives(
        Telemetry.read(spark, data, window).ledger
    )


def returning_dod(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each day's accounts that were in a segment when last seen, and the subset in it again that day."""
    return daily.count_returning_accounts(
        Telemetry.read(spark, data, window).ledger, DAY
    )


def returning_wow(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each day's accounts that were in a segment the prior week, and the subset also in it week to date."""
    return daily.count_returning_accounts(
        Telemetry.read(spark, data, window).ledger, WEEK
    )


def returning_mom(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each day's accounts that were in a segment the prior month, and the subset also in it month to date."""
    return daily.count_returning_accounts(
        Telemetry.read(spark, data, window).ledger, MONTH
    )


def rolling_regulars(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily counts of regular players, based on each player's last 7 and 30 account-day rows."""
    return daily.count_rolling_regulars(Telemetry.read(spark, data, window).ledger)


def period_regulars(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily counts of regular players, based on activity over the full week or month."""
    return daily.count_period_regulars(Telemetry.read(spark, data, window).ledger)


def cohort_accounts(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each new player's conversion flags and revenue within 1, 7, 30, 60 and 90 days."""
    return Telemetry.read(spark, data, window).cohort_accounts


def cohort_rollup(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each daily cohort's size, with its conversions and revenue within 1, 7, 30, 60 and 90 days."""
    return Telemetry.read(spark, data, window).cohorts


def retention_rates(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return nine retention rates per day: three segments at day, week and month grain."""
    return summary.add_retention_rates(daily_table(spark, data, window)).select(
        "metric_date", *summary.RETENTION_RATE_EXPRS
    )


def month_to_date_totals(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return month-to-date new users, new customers and revenue for each day."""
    totals_df = summary.add_month_to_date_totals(daily_table(spark, data, window))
    return totals_df.select("metric_date", *summary.MONTH_TO_DATE_COLUMNS)


def summary_kpis(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the 62-column dashboard table: `daily_table` with period keys, rates and month-to-date totals."""
    return summary.summary_kpis(daily_table(spark, data, window))


def publish_views(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Register the temp views df_daily and summary_kpis, cached on first read, and return their row counts."""
    register_temp_views(daily_table(spark, data, window))
    return exports.build_row_counts(
        spark.table(exports.DAILY_VIEW), spark.table(exports.SUMMARY_VIEW)
    )


def row_counts(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the same row counts as `publish_views`, without computing any metrics."""
    daily_df = daily_table(spark, data, window)
    return exports.build_row_counts(daily_df, summary.summary_kpis(daily_df))


def export_csv(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the summary as `latest/summary_kpis.csv` for spreadsheets and BI tools, and return it as read back."""
    summary_df = summary_kpis(spark, data, window)
    output_dir = output_dir or create_scratch_folder(spark, "export")
    with publishing(spark, output_dir) as path:
        exports.write_csv(summary_df, path)
    exports.update_latest(spark, path, output_dir, exports.EXPORT_FILE)
    return exports.read_csv(spark, path, summary_df.schema)
