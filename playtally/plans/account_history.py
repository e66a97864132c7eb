"""Per-account flags and counts underlying the daily KPIs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import history
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def period_flags(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag whether each player was a user, payer or customer in each week and month."""
    return history.compute_period_flags(Telemetry.read(spark, data, window).ledger)


def previous_day_flags(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, return the segment flags from the account's previous appearance and the gap in days."""
    return history.compute_previous_day_flags(
        Telemetry.read(spark, data, window).ledger
    )


def period_to_date_flags(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, return week-to-date and month-to-date segment flags and first-seen dates."""
    return history.compute_period_to_date_flags(
        Telemetry.read(spark, data, window).ledger
    )


def first_seen_in_period(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, return the account's first date in each segment for that week and month."""
    return history.compute_first_seen_in_period(
        Telemetry.read(spark, data, window).ledger
    )


def rolling_active_days(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, count active days over the last 7 and 30 appearances and calendar days."""
    return history.count_rolling_active_days(Telemetry.read(spark, data, window).ledger)


def period_active_days(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, count the account's active days in the full week and month."""
    return history.count_period_active_days(Telemetry.read(spark, data, window).ledger)


def prior_period_flags(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """For each account-day, return the account's segment flags for the previous week and month."""
    return history.compute_prior_period_flags(
        Telemetry.read(spark, data, window).ledger
    )
