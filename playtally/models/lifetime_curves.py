"""Lifetime curves that extrapolate a cohort's observed survival.

The model is the shifted beta-geometric of Fader and Hardie, "How to Project Customer Retention" (2007): each
player has a constant weekly churn probability, and these probabilities follow a beta distribution. A player still
active in week t churns that week with probability alpha / (alpha + beta + t - 1).
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from playtally.functions.expressions import exprs, explode_rows

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST, HIGHEST = 0.01, 100.0

_FIT_SCHEMA = (
    "cohort_month DATE, players BIGINT, churned BIGINT, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE,"
    " survival_52 DOUBLE"
)


def fit_lifetime_curves(lifetime_counts: DataFrame) -> DataFrame:
    """Estimate alpha, beta and one-year survival for each monthly cohort from `lifecycle.compute_lifetime_counts`.

    Spark aggregates each cohort to one row per week of lifetime, then fits each cohort in a single task.
    """
    # Round up for churned players, who left during their last started week. Round down for censored players,
    # who are only known to have survived complete weeks.
    weekly_rows_expr = explode_rows(
        [
            {
                "weeks": "(lifetime_days + 6) DIV 7",
                "churned": "churned",
                "censored": "0L",
            },
            {"weeks": "lifetime_days DIV 7", "churned": "0L", "censored": "censored"},
        ]
    )
    return (
        lifetime_counts.selectExpr("cohort_month", weekly_rows_expr)
        .repartition("cohort_month")
        .groupBy("cohort_month", "weeks")
        .agg(*exprs("sum(churned) AS churned", "sum(censored) AS censored"))
        .groupBy("cohort_month")
        .applyInPandas(_fit_cohort, _FIT_SCHEMA)
    )


def _fit_cohort(weeks: pd.DataFrame) -> pd.DataFrame:
    churn_counts = np.bincount(weeks.weeks, weeks.churned)[1:]
    at_risk = np.bincount(weeks.weeks, weeks.churned + weeks.censored)[:0:-1].cumsum()[
        ::-1
    ]
    alpha, beta, log_likelihood = _maximise_likelihood(churn_counts, at_risk)
    first_year_weeks = np.arange(52)
    survival = np.prod((beta + first_year_weeks) / (alpha + beta + first_year_weeks))
    num_players = weeks.churned.sum() + weeks.censored.sum()
    return pd.DataFrame(
        [
            (
                weeks.cohort_month[0],
                num_players,
                weeks.churned.sum(),
                alpha,
                beta,
                log_likelihood,
                survival,
            )
        ]
    )


def _maximise_likelihood(
    churn_counts: np.ndarray, at_risk: np.ndarray
) -> tuple[float, float, float]:
    """Maximise the likelihood by refining a grid search over beta, solving for the best alpha at each grid point.

    The best alpha is the one at which expected churn equals observed churn. Expected churn increases with alpha, so
    bisection finds it, and the search cannot stall on the ridge of the two-dimensional likelihood surface.
    """
    elapsed_weeks = np.arange(len(churn_counts))
    beta_low, beta_high = LOWEST, HIGHEST
    for _ in range(4):
        beta = np.geomspace(beta_low, beta_high, 33)[:, None]
        alpha_low = np.full_like(beta, LOWEST)
        alpha_high = np.full_like(beta, HIGHEST)
        for _ in range(32):
            alpha = np.sqrt(alpha_low * alpha_high)
            hazard = alpha / (alpha + beta + elapsed_weeks)
            alpha_too_high = (hazard @ at_risk > churn_counts.sum())[:, None]
            alpha_low = np.where(alpha_too_high, alpha_low, alpha)
            alpha_high = np.where(alpha_too_high, alpha, alpha_high)
        log_likelihood = np.log(hazard) @ churn_counts + np.log1p(-hazard) @ (
            at_risk - churn_counts
        )
        best_index = int(log_likelihood.argmax())
        beta_low = beta[max(best_index - 1, 0), 0]
        beta_high = beta[min(best_index + 1, 32), 0]
    return alpha[best_index, 0], beta[best_index, 0], log_likelihood[best_index]
