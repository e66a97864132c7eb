"""Engagement metrics: calendar retention, cohort curves and segment transitions."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import lifecycle, releases, retention, visits
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def calendar_retention(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return calendar day, week and month retention per segment, including churned players in the denominator."""
    return retention.compute_calendar_retention(
        Telemetry.read(spark, data, window).ledger
    )


def trailing_actives(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each segment's distinct account counts over the trailing 1, 7 and 30 days, and its stickiness."""
    return retention.count_trailing_actives(
        Telemetry.read(spark, data, window).ledger, window
    )


def cohort_day_retention(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return day-N and rolling (day N or later) retention per daily cohort for days 1, 7, 30, 60 and 90."""
    telemetry = Telemetry.read(spark, data, window)
    return retention.compute_cohort_day_retention(
        telemetry.members, telemetry.played_months, window
    )


def cohort_retention_matrix(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return active users, payers and revenue by weekly cohort and week offset."""
    telemetry = Telemetry.read(spark, data, window)
    return retention.compute_cohort_retention_matrix(
        telemetry.members, telemetry.ledger, window
    )


def growth_accounting(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return weekly and monthly counts of first-seen, retained, resurrected and churned accounts per segment."""
    return lifecycle.growth_accounting(
        Telemetry.read(spark, data, window).ledger, window
    )


def segment_transitions(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return month-over-month player transitions between the payer, active customer, free and lapsed states."""
    return lifecycle.compute_segment_transitions(
        Telemetry.read(spark, data, window).ledger, window
    )


def activity_streaks(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each player's streaks of consecutive active days and longest inactivity gap."""
    return lifecycle.compute_activity_streaks(
        Telemetry.read(spark, data, window).active_months, window
    )


def player_survival(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return Kaplan-Meier survival curves per monthly cohort, right-censoring players who have not churned."""
    telemetry = Telemetry.read(spark, data, window)
    return lifecycle.compute_survival_curves(
        lifecycle.compute_lifetime_counts(telemetry.members, telemetry.sessions, window)
    )


def player_comebacks(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count weekly reactivations after 30+ inactive days, and how many stay or pay, to assess updates and offers."""
    return lifecycle.comebacks(Telemetry.read(spark, data, window).log_ledger, window)


def daily_visits(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily visit metrics, sessionizing logins so that reconnects count as part of the same visit."""
    telemetry = Telemetry.read(spark, data, window)
    return visits.daily_visits(telemetry.sessions, telemetry.players)


def release_impact(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare audience and revenue for the two weeks before and after each release date inferred from payment logs."""
    telemetry = Telemetry.read(spark, data, window)
    release_dates_df = releases.infer_release_dates(
        telemetry.tables["checkouts"], telemetry.players, window, telemetry.rules
    )
    return releases.release_impact(
        release_dates_df,
        telemetry.ledger,
        telemetry.revenue_by_day,
        telemetry.players,
        window,
    )
