"""Model predictions and forecasts, returned alongside held-out actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions import dates
from playtally.models import (
    churn,
    clusters,
    first_week,
    forecasts,
    intervals,
    lifetime_curves,
    staff,
)
from playtally.operators import lifecycle
from playtally.operators.summary import summary_kpis
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import create_scratch_folder, stored
from playtally.sources.tables import Source, Tables
from playtally.telemetry import Telemetry

# Per-account models train on accounts that joined before this date; the rest form the test set.
TRAIN_CUTOFF_DATE = date(2024, 6, 1)


def churn_prediction(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict churn probability for players at risk 30 days before the window ends, with the actual outcome."""
    telemetry = Telemetry.read(spark, data, window)
    cutoff_date = window.days_before_end(churn.HORIZON_DAYS)
    snapshot_dates = [cutoff_date, *churn.training_dates(window.start, cutoff_date)]
    snapshots_df = _materialize_features(
        churn.build_churn_snapshots(telemetry.log_ledger, snapshot_dates), output_dir
    )
    model_dir = output_dir or create_scratch_folder(spark, "churn-model")
    churn.CHURN_MODEL.fit(
        snapshots_df.filter(f"as_of < {dates.literal(cutoff_date)}"), model_dir
    )
    scored_df = churn.CHURN_MODEL.score(
        snapshots_df.filter(f"as_of = {dates.literal(cutoff_date)}"),
        model_dir,
        "churn_probability",
    )
    return scored_df.select("account_id", "idle_days", "churned", "churn_probability")


def conversion_prediction(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict 90-day conversion probability for new players with no first-week payment, with the actual outcome."""
    train_df, test_df = _split_first_week_features(
        Telemetry.read(spark, data, window), train_before, output_dir
    )
    model_dir = output_dir or create_scratch_folder(spark, "conversion-model")
    first_week.CONVERSION_MODEL.fit(train_df.filter("d7_paid = 0"), model_dir)
    scored_df = first_week.CONVERSION_MODEL.score(
        test_df.filter("d7_paid = 0"), model_dir, "pay_probability"
    )
    return scored_df.select(
        "account_id", "cohort_date", "first_week_days", "d90_paid", "pay_probability"
    )


def cohort_value_prediction(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict each new player's 90-day revenue from first-week features, with the actual revenue."""
    train_df, test_df = _split_first_week_features(
        Telemetry.read(spark, data, window), train_before, output_dir
    )
    model_dir = output_dir or create_scratch_folder(spark, "value-model")
    first_week.LATER_REVENUE_MODEL.fit(train_df, model_dir)
    return first_week.LATER_REVENUE_MODEL.score(
        test_df, model_dir, "later_revenue"
    ).selectExpr(
        "account_id",
        "cohort_date",
        "d7_rev",
        "d90_rev",
        "d7_rev + greatest(later_revenue, 0) AS predicted_d90_rev",
    )


def non_player_detection(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the probability that each account outside the training set is a staff or test account."""
    tables = Tables.open(spark, data)
    features_df = _materialize_features(
        staff.build_behaviour_features(
            tables["accounts"], tables["sessions"], tables["checkouts"]
        ),
        output_dir,
    )
    train_filter = (
        f"(is_player IS NOT NULL AND firstplay_date < {dates.literal(train_before)})"
    )
    model_dir = output_dir or create_scratch_folder(spark, "staff-model")
    staff.NON_PLAYER_MODEL.fit(features_df.filter(train_filter), model_dir)
    scored_df = staff.NON_PLAYER_MODEL.score(
        features_df.filter(f"{train_filter} IS NOT TRUE"),
        model_dir,
        "non_player_probability",
    )
    return scored_df.select(
        "account_id", "is_player", "session_count", "non_player_probability"
    )


def player_clusters(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster active players into five segments by recency, frequency and spend, and save the centroids."""
    telemetry = Telemetry.read(spark, data, window)
    profiles_df = _materialize_features(
        clusters.build_player_profiles(telemetry.log_ledger, window), output_dir
    )
    return clusters.cluster_players(
        profiles_df, output_dir or create_scratch_folder(spark, "clusters")
    )


def retention_curve_fit(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Fit a lifetime curve to each monthly cohort and extrapolate it to one year."""
    telemetry = Telemetry.read(spark, data, window)
    return lifetime_curves.fit_lifetime_curves(
        lifecycle.compute_lifetime_counts(telemetry.members, telemetry.sessions, window)
    )


def arpmac_interval(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly revenue per active customer with a 95% interval, to separate real changes from outlier spend."""
    return intervals.arpmac_interval(Telemetry.read(spark, data, window).ledger)


def segment_forecast(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Forecast segment sizes twelve months ahead of the last complete month, using observed transition rates."""
    transitions_df = lifecycle.compute_segment_transitions(
        Telemetry.read(spark, data, window).ledger, window
    )
    return forecasts.forecast_segments(
        transitions_df, forecasts.last_complete_month(window)
    )


def kpi_forecast(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Forecast users, customers and revenue for the window's last four weeks from the preceding days."""
    daily_totals_df = Telemetry.read(spark, data, window).daily_totals()
    return forecasts.forecast_kpis(
        daily_totals_df, window, origin=window.days_before_end(forecasts.FORECAST_DAYS)
    )


def month_end_projection(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Project month-end audience and revenue as of each day, since a partial month understates the run rate."""
    return forecasts.project_month_end(
        summary_kpis(Telemetry.read(spark, data, window).daily_kpis()), window
    )


def _materialize_features(features_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Materialize features so that fitting and scoring do not rescan the logs."""
    return stored(
        features_df,
        create_scratch_folder(features_df.sparkSession, "features", output_dir),
    )


def _split_first_week_features(
    telemetry: Telemetry, train_before: date, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Build first-week features for accounts with a full 90 days of history and split into train and test sets."""
    mature_accounts_df = telemetry.cohort_accounts.filter(
        f"cohort_date <= {dates.literal(first_week.last_mature_cohort(telemetry.window))}"
    )
    features_df = _materialize_features(
        first_week.build_first_week_features(
            mature_accounts_df, telemetry.played_months, telemetry.tables["checkouts"]
        ),
        output_dir,
    )
    train_filter = f"cohort_date < {dates.literal(train_before)}"
    return features_df.filter(train_filter), features_df.filter(f"NOT {train_filter}")
