"""Tests that the models beat simple baselines on held-out data and handle edge cases and missing data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from playtally.models import churn, clusters, first_week, forecasts
from playtally.models.regression import Regression
from playtally.operators.ledger import build_ledger
from playtally.plans import engagement_sql, kpis_sql, predictions, preparation_sql
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.telemetry import Telemetry
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    query_duckdb,
)
from tests.datasets import make_date_range

ACTIVE_DAYS = preparation_sql.ACTIVE_DAYS
HELD_OUT_COHORTS = f"FROM ({kpis_sql.COHORT_ACCOUNTS}) c WHERE cohort_date BETWEEN '2024-06-01' AND '2024-10-18'"

# Maps each query to (prediction column, bounds predicate, reference SQL for all other columns).
OBSERVED_COLUMNS = {
    predictions.churn_prediction: (
        "churn_probability",
        "churn_probability BETWEEN 0 AND 1",
        f"""
        SELECT account_id, min(DATE '2024-12-16' - metric_date) FILTER (metric_date <= '2024-12-16')::INT AS idle_days,
            (max(metric_date) <= '2024-12-16')::INT AS churned
        FROM ({ACTIVE_DAYS}) GROUP BY account_id HAVING idle_days < 30
        """,
    ),
    predictions.conversion_prediction: (
        "pay_probability",
        "pay_probability BETWEEN 0 AND 1",
        f"""
        SELECT account_id, cohort_date, (
            SELECT count(*) FROM ({ACTIVE_DAYS}) a
            WHERE a.account_id = c.account_id AND metric_date - cohort_date BETWEEN 0 AND 6
        ) AS first_week_days, d90_paid {HELD_OUT_COHORTS} AND d7_paid = 0
        """,
    ),
    predictions.cohort_value_prediction: (
        "predicted_d90_rev",
        "predicted_d90_rev BETWEEN d7_rev AND 1e9",
        f"SELECT account_id, cohort_date, d7_rev, d90_rev {HELD_OUT_COHORTS}",
    ),
    predictions.non_player_detection: (
        "non_player_probability",
        "non_player_probability BETWEEN 0 AND 1",
        """
        SELECT account_id, is_player,
            (SELECT count(*) FROM sessions s WHERE s.account_id = a.account_id) AS session_count
        FROM accounts a WHERE is_player IS NULL OR firstplay_date IS NULL OR firstplay_date >= '2024-06-01'
        """,
    ),
    predictions.player_clusters: (
        "cluster_id",
        "cluster_id BETWEEN 0 AND 4",
        f"""
        SELECT account_id, count(*) AS active_days, (DATE '2025-01-15' - max(metric_date))::INT AS idle_days, (
            SELECT coalesce(sum(revenue), 0) FROM ({preparation_sql.DAILY_PAYMENTS}) p WHERE p.account_id = a.account_id
        )::DECIMAL(18, 2) AS revenue
        FROM ({ACTIVE_DAYS}) a GROUP BY account_id
        """,
    ),
    predictions.kpi_forecast: (
        "forecast",
        "forecast BETWEEN 0 AND 1e12",
        f"""
        WITH series AS (
            SELECT metric_date, unnest(['daily_active_users', 'daily_active_customers', 'daily_revenue']) AS measure,
                coalesce(unnest([daily_active_users, daily_active_customers, daily_revenue]), 0)::DOUBLE AS actual
            FROM ({preparation_sql.WINDOW_DAYS}) LEFT JOIN ({kpis_sql.DAILY_TOTALS}) USING (metric_date)
        )
        SELECT s.*, o.actual AS naive FROM series s JOIN series o
            ON o.measure = s.measure AND isodow(o.metric_date) = isodow(s.metric_date)
        WHERE s.metric_date > '2024-12-18' AND o.metric_date BETWEEN '2024-12-12' AND '2024-12-18'
        """,
    ),
}


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (labels == 0).sum()
    )


def mean_squared_error(predicted, actual: pd.Series) -> float:
    return ((predicted - actual) ** 2).mean()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", OBSERVED_COLUMNS, ids=lambda query: query.__name__)
def test_observed_columns_match_sql_and_predictions_are_in_bounds(
    spark, medium_dir, awkward_dir, empty_dir, overlapped, query, tables
):
    def check(query, tables):
        data_dir = {"sample": medium_dir, "awkward": awkward_dir, "empty": empty_dir}[
            tables
        ]
        prediction_column, bounds_predicate, sql = OBSERVED_COLUMNS[query]
        result = query(spark, data_dir)
        assert_matches_sql(result.drop(prediction_column), data_dir, sql)
        assert result.where(f"({bounds_predicate}) IS NOT TRUE").isEmpty()

    overlapped(check)


def test_churn_model_beats_idle_days_baseline(spark, large_dir):
    pdf = predictions.churn_prediction(spark, large_dir).toPandas()
    assert auc(pdf.churn_probability, pdf.churned) > auc(pdf.idle_days, pdf.churned)
    assert mean_squared_error(pdf.churn_probability, pdf.churned) < pdf.churned.var(
        ddof=0
    )


def test_conversion_model_is_on_par_with_days_played_baseline(spark, large_dir):
    pdf = predictions.conversion_prediction(spark, large_dir).toPandas()
    assert (
        auc(pdf.pay_probability, pdf.d90_paid)
        >= auc(pdf.first_week_days, pdf.d90_paid) - 0.02
    )
    assert mean_squared_error(pdf.pay_probability, pdf.d90_paid) < pdf.d90_paid.var(
        ddof=0
    )


def test_value_model_approximates_total_revenue_and_beats_constant_uplift(
    spark, large_dir
):
    pdf = (
        predictions.cohort_value_prediction(spark, large_dir)
        .toPandas()
        .astype({"d7_rev": float, "d90_rev": float})
    )
    uplift_sql = f"SELECT avg(d90_rev - d7_rev) FROM ({kpis_sql.COHORT_ACCOUNTS}) WHERE cohort_date < '2024-06-01'"
    ((uplift,),) = query_duckdb(large_dir, uplift_sql)[1]
    assert pdf.predicted_d90_rev.sum() == pytest.approx(pdf.d90_rev.sum(), rel=0.25)
    assert mean_squared_error(pdf.predicted_d90_rev, pdf.d90_rev) < mean_squared_error(
        pdf.d7_rev + uplift, pdf.d90_rev
    )


def test_non_player_model_separates_staff_from_players(spark, large_dir):
    pdf = (
        predictions.non_player_detection(spark, large_dir)
        .where("is_player IS NOT NULL")
        .toPandas()
    )
    assert auc(pdf.non_player_probability, ~pdf.is_player) > 0.9


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_clusters_converge_with_lower_inertia_than_quantile_bins(
    spark, request, tables, tmp_path
):
    result = predictions.player_clusters(
        spark, request.getfixturevalue(tables), output_dir=str(tmp_path)
    )
    pdf = result.toPandas().sort_values(["active_days", "account_id"])
    points = np.log1p(
        pdf[["active_days", "idle_days", "revenue"]].to_numpy(float).clip(0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(labels):
        means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
        squared_distances = ((points[:, None] - means) ** 2).sum(axis=2)
        return (
            means,
            squared_distances,
            squared_distances[np.arange(len(points)), labels],
        )

    labels = pdf.cluster_id.to_numpy()
    means, all_distances, assigned_distances = compute_centroid_distances(labels)
    assert set(labels) == set(range(5))
    assert (assigned_distances <= all_distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (
        assigned_distances.sum()
        < compute_centroid_distances(np.arange(len(points)) * 5 // len(points))[2].sum()
    )

    centroids = clusters.read_centroids(spark, str(tmp_path)).toPandas()
    assert list(centroids.players) == list(np.bincount(labels))
    assert np.allclose(centroids[["frequency", "recency", "spend"]], means)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    pdf = predictions.kpi_forecast(spark, request.getfixturevalue(tables)).toPandas()
    errors = (
        pdf[["forecast", "naive"]]
        .sub(pdf.actual, axis=0)
        .abs()
        .groupby(pdf.measure)
        .mean()
    )
    assert (errors.forecast / errors.naive).mean() < 1


def test_forecast_ignores_data_after_origin_and_can_extend_past_window(spark):
    days = make_date_range(date(2024, 1, 1), 140)
    window = ReportingWindow(days[0], days[-1])
    origin = days[125]

    def run_forecast(future_scale):
        values = [
            (
                day,
                (150 if day.weekday() > 4 else 100)
                * (future_scale if day > origin else 1),
            )
            for day in days
        ]
        daily = spark.createDataFrame(values, "metric_date DATE, users BIGINT")
        return (
            forecasts.forecast_kpis(daily, window, origin, measures=["users"])
            .orderBy("metric_date")
            .toPandas()
        )

    baseline = run_forecast(1)
    scaled = run_forecast(9)
    assert (
        list(baseline.forecast)
        == list(scaled.forecast)
        == pytest.approx(list(baseline.naive))
    )
    assert list(baseline.actual.isna()) == [False] * 14 + [True] * 14


@pytest.mark.parametrize(
    "end, month",
    [(date(2025, 1, 15), date(2024, 12, 1)), (date(2024, 2, 29), date(2024, 2, 1))],
)
def test_last_complete_month(end, month):
    assert forecasts.last_complete_month(ReportingWindow(end=end)) == month


def test_churn_features_do_not_leak_future_data(spark, awkward_dir):
    as_of = date(2024, 3, 10)
    game = Telemetry.read(spark, awkward_dir, DEFAULT_WINDOW)
    played_months_as_of = Telemetry.read(
        spark, awkward_dir, DEFAULT_WINDOW.ending(as_of)
    ).played_months
    ledger_as_of = build_ledger(
        played_months_as_of,
        game.payment_days.where(f"metric_date <= '{as_of}'"),
        game.players,
    )
    assert_same_rows(
        *(
            churn.build_churn_snapshots(ledger, [as_of]).drop("churned")
            for ledger in (game.ledger, ledger_as_of)
        )
    )


def test_first_week_features_count_only_the_first_seven_days(spark, awkward_dir):
    game = Telemetry.read(spark, awkward_dir, DEFAULT_WINDOW)
    features = first_week.build_first_week_features(
        game.cohort_accounts, game.played_months, game.tables["checkouts"]
    )
    in_first_week = (
        "o.account_id = m.account_id AND metric_date - cohort_date BETWEEN 0 AND 6"
    )
    sql = f"""
    SELECT account_id,
        (SELECT coalesce(sum(2 ** (metric_date - cohort_date)), 0) FROM ({ACTIVE_DAYS}) o WHERE {in_first_week})::BIGINT
            AS first_week,
        (SELECT count(*) FROM ({preparation_sql.CLASSIFIED_CHECKOUTS}) o WHERE {in_first_week}) AS first_week_messages
    FROM ({preparation_sql.COHORT_MEMBERS}) m
    """
    assert_matches_sql(
        features.select("account_id", "first_week", "first_week_messages"),
        awkward_dir,
        sql,
    )


def test_scoring_uses_the_latest_saved_model(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id / 100 AS x", "int(id >= 100) AS high", "int(id < 100) AS low"
    )
    model = Regression("high", ("x",))

    def score_at_max_x():
        return model.score(df, str(tmp_path), "score").orderBy("x").tail(1)[0].score

    with pytest.raises(FileNotFoundError):
        score_at_max_x()
    model.fit(df, str(tmp_path))
    assert score_at_max_x() > 0.9
    Regression("low", ("x",)).fit(df, str(tmp_path))
    assert score_at_max_x() < 0.1


def _log_likelihood(alpha, beta, lifetimes: list[tuple[int, bool]]):
    survival = [np.ones_like(alpha * beta)]
    for week in range(1, 80):
        survival.append(survival[-1] * (beta + week - 1) / (alpha + beta + week - 1))
    return survival[52], sum(
        np.log(
            survival[math.ceil(days / 7) - 1] - survival[math.ceil(days / 7)]
            if churned
            else survival[days // 7]
        )
        for days, churned in lifetimes
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_retention_curve_fit_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cohorts = defaultdict(list)
    for month, days, churned in query_duckdb(data_dir, engagement_sql.LIFETIME_COUNTS)[
        1
    ]:
        cohorts[month].append((days, churned))
    fits = predictions.retention_curve_fit(spark, data_dir).collect()
    assert sorted(fit.cohort_month for fit in fits) == sorted(cohorts)
    grid = np.geomspace(0.01, 100, 200)
    for fit in fits:
        lifetimes = cohorts[fit.cohort_month]
        assert (fit.players, fit.churned) == (
            len(lifetimes),
            sum(churned for _, churned in lifetimes),
        )
        assert 0.01 <= fit.alpha <= 100 and 0.01 <= fit.beta <= 100
        assert (fit.survival_52, fit.log_likelihood) == pytest.approx(
            _log_likelihood(fit.alpha, fit.beta, lifetimes)
        )
        assert (
            fit.log_likelihood
            >= _log_likelihood(grid[:, None], grid, lifetimes)[1].max() - 1e-4
        )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_bootstrap_intervals_agree_with_the_normal_approximation(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    WITH months AS (
        SELECT date_trunc('month', metric_date)::DATE AS month, sum(daily_revenue)::DOUBLE AS r,
            bool_or(is_active_customer_today)::INT AS c
        FROM ({preparation_sql.ACCOUNT_DAY_STATE}) GROUP BY account_id, month
    )
    SELECT month, sum(c), any_value(mean), sqrt(sum((r - mean * c) ** 2)) / sum(c), count(*) FILTER (r > 0)
    FROM (SELECT *, sum(r) OVER w / sum(c) OVER w AS mean FROM months WINDOW w AS (PARTITION BY month))
    GROUP BY month HAVING sum(c) > 0
    """
    expected = index_by_key(query_duckdb(data_dir, sql)[1], 1)
    intervals = index_by_key(predictions.arpmac_interval(spark, data_dir), 1)
    assert intervals.keys() == expected.keys()
    for month, (mac, arpmac, low, high) in intervals.items():
        expected_mac, mean, std_error, payers = expected[month]
        assert (mac, arpmac) == (expected_mac, pytest.approx(mean)) and low <= high
        if min(mac, payers) >= 200:
            assert (low, high) == pytest.approx(
                (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.75 * std_error
            )
    assert index_by_key(predictions.arpmac_interval(spark, data_dir), 1) == intervals
