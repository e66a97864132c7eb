"""Entry points for the streaming jobs. Each runs until it has processed all available input.

When called again with the same `output_dir`, a job resumes and reads only the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import create_scratch_folder
from playtally.streaming.activity import AccountDays, PeriodActives, RegularStatus
from playtally.streaming.base import Feed
from playtally.streaming.payments import CheckoutIngest, CohortRollup, DailyRevenue
from playtally.streaming.provisional import ProvisionalKpis


def stream_checkout_ingest(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the payment stream into a validated, priced and deduplicated table."""
    return CheckoutIngest(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "payments"),
    ).catch_up()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update daily revenue and transaction counts from the payment stream."""
    return DailyRevenue(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "revenue"),
    ).catch_up()


def stream_cohort_rollup(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each cohort's converted players and revenue from the payment stream."""
    return CohortRollup(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "cohorts"),
    ).catch_up()


def stream_period_actives(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update daily, weekly and monthly active users and customers from the session stream."""
    return PeriodActives(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "actives"),
    ).catch_up()


def stream_regular_status(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Track when each player first became a regular and whether they still are one, from the session stream."""
    return RegularStatus(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "regulars"),
    ).catch_up()


def stream_account_days(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the account-day panel from the session and payment streams."""
    return AccountDays(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "panel"),
    ).catch_up()


def stream_provisional_kpis(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute provisional daily users and revenue, finalized after two days, with late rows reported as corrections."""
    return ProvisionalKpis(
        Feed(spark, data_dir, window),
        output_dir or create_scratch_folder(spark, "closing"),
    ).catch_up()
