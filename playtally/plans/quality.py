"""Data quality checks on the raw tables and the metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import quarantine
from playtally.operators import audits, monitoring, sessions
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import create_scratch_folder
from playtally.sources.tables import Source, Tables
from playtally.telemetry import Telemetry


def input_validation(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Count and quarantine the rows that violate each validation rule, scanning all five input tables in full."""
    return quarantine.validate_inputs(
        spark, data, output_dir or create_scratch_folder(spark, "validation")
    )


def checkout_exclusion_audit(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine the payment messages excluded from reports and return their count and value by reason."""
    telemetry = Telemetry.read(spark, data, window)
    return quarantine.audit_checkouts(
        telemetry, output_dir or create_scratch_folder(spark, "checkout-audit")
    )


def duplicate_checkout_impact(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how much each day's revenue is overstated by double-counting redelivered messages."""
    telemetry = Telemetry.read(spark, data, window)
    return audits.duplicate_checkout_impact(telemetry.purchases, telemetry.players)


def first_date_reconciliation(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the players whose stored first login or first purchase date does not match the logs."""
    telemetry = Telemetry.read(spark, data, window)
    return audits.reconcile_first_dates(
        telemetry.lifetime_dates, telemetry.sessions, telemetry.payment_days, window
    )


def late_arrival_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Profile arrival lag across the full session and checkout logs, to decide how long to wait for late data."""
    tables = Tables.open(spark, data)
    return audits.profile_late_arrivals(tables["sessions"], tables["checkouts"])


def kpi_restatement(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    days_ago: int = 28,
) -> DataFrame:
    """Return the KPIs published `days_ago` days ago that have since changed due to late data or incomplete periods."""
    current_telemetry = Telemetry.read(spark, data, window)
    prior_telemetry = current_telemetry.as_of(window.days_before_end(days_ago))
    snapshots = sessions.build_played_months_snapshots(
        current_telemetry.sessions, prior_telemetry.window.end
    )
    prior_kpis_df, current_kpis_df = (
        telemetry.with_digests(snapshot).daily_kpis()
        for telemetry, snapshot in zip((prior_telemetry, current_telemetry), snapshots)
    )
    return monitoring.kpi_restatement(
        prior_kpis_df, current_kpis_df, prior_telemetry.window.end
    )


def kpi_anomalies(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare daily users, payers and revenue with a baseline from recent weeks to flag spikes and missing logs."""
    return monitoring.detect_kpi_anomalies(
        Telemetry.read(spark, data, window).daily_totals(), window
    )
