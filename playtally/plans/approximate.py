"""Approximate active user counts, spend quantiles and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import estimates, retention
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import publishing, create_scratch_folder, stored
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def actives_rollup_approx(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one small sketch per day and segment, then merge them to estimate each period's active accounts."""
    with publishing(
        spark, output_dir or create_scratch_folder(spark, "sketches")
    ) as path:
        sketches = stored(
            estimates.build_daily_sketches(Telemetry.read(spark, data, window).ledger),
            path,
        )
    return estimates.estimate_period_actives(sketches)


def trailing_actives_approx(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count active players over the trailing 7, 30, 60 and 90 days. Exact counts are used as they are cheaper here."""
    return retention.count_trailing_users(
        Telemetry.read(spark, data, window).active_months, window
    )


def month_overlap_approx(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate how many of each month's players are also active in each later month."""
    return estimates.estimate_month_overlap(
        Telemetry.read(spark, data, window).active_months, window
    )


def spend_quantiles_approx(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate quantiles of monthly spend per payer, to show the distribution rather than just the mean."""
    return estimates.estimate_spend_quantiles(
        Telemetry.read(spark, data, window).monthly_spend
    )


def heavy_accounts_approx(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate each month's top ten accounts by session count, to detect shared clients or reconnect loops."""
    return estimates.find_top_accounts_by_sessions(
        Telemetry.read(spark, data, window).sessions
    )
