"""Data preparation steps that clean and aggregate the raw inputs into the account-day panel."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import accounts, calendars, ledger, sessions
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def date_window(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the raw sessions that start within the window, including all of its first and last day."""
    return calendars.filter_to_window(
        Telemetry.read(spark, data, window).tables["sessions"], "session_start", window
    )


def eligible_accounts(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the IDs of all accounts that are not flagged as staff or test."""
    return Telemetry.read(spark, data, window).players.select("account_id")


def first_logins(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each player's lifetime first login date, regardless of the window."""
    return Telemetry.read(spark, data, window).players


def first_purchases(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the stored lifetime first purchase date of each paying player."""
    telemetry = Telemetry.read(spark, data, window)
    return accounts.filter_to_players(
        accounts.get_first_purchases(telemetry.tables["lifetime_revenue"]),
        telemetry.players,
    )


def player_lifetime_dates(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each player's first login and first purchase dates as stored, even if they are implausible."""
    return Telemetry.read(spark, data, window).lifetime_dates


def active_days(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the distinct days on which each player started a session."""
    return sessions.active_days(Telemetry.read(spark, data, window).active_months)


def valid_checkouts(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the successful checkouts sent by a player client in production."""
    return Telemetry.read(spark, data, window).valid_checkouts


def priced_checkouts(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each valid checkout with its payment date and dollar amount."""
    return Telemetry.read(spark, data, window).priced_checkouts.drop(
        "event_date", "request_state", "provider"
    )


def daily_payments(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return revenue and transaction counts per player and day."""
    return Telemetry.read(spark, data, window).daily_payments


def activity_spine(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days on which each player had a session or a counted checkout."""
    return account_day_state(spark, data, window).select("metric_date", "account_id")


def account_day_state(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return `activity_spine` enriched with daily revenue, the player's lifetime dates and the three segment flags."""
    return ledger.build_account_day_state(Telemetry.read(spark, data, window).ledger)
