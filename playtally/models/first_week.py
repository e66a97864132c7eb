"""Predict a new player's 90-day conversion and revenue from their first week."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import masks
from playtally.functions.expressions import sum_counts
from playtally.models.regression import Regression
from playtally.operators.checkouts import PAYMENT_DATE_EXPR
from playtally.settings import ReportingWindow

_ENGAGEMENT_FEATURES = (
    "first_week_days / 7",
    "ln(1 + first_week_days)",
    f"coalesce({masks.last('first_week')} + 1, 0) / 7",
    f"{masks.size(masks.bits_from('first_week', 4))} / 3",
    "ln(1 + first_week_messages)",
)

# Predicts whether a player who has not paid in the first week converts within 90 days.
CONVERSION_MODEL = Regression(label="d90_paid", features=_ENGAGEMENT_FEATURES)

# Predicts spend after the first week. Spend is heavy-tailed, which makes a log link diverge; least squares
# preserves the total. Polynomial and interaction terms let revenue grow faster than linearly with engagement.
LATER_REVENUE_MODEL = Regression(
    label="d90_rev - d7_rev",
    features=(
        "pow(first_week_days / 7, 2)",
        "pow(first_week_days / 7, 4)",
        "d7_paid * pow(first_week_days / 7, 2)",
        "d7_rev * first_week_days / 7",
        "ln(1 + first_week_messages) * first_week_days / 7",
    ),
    family="gaussian",
)


def last_mature_cohort(window: ReportingWindow) -> date:
    """Return the latest cohort date with a full 90 days of data in the window."""
    return window.days_before_end(89)


def build_first_week_features(
    cohort_accounts: DataFrame, activity: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return the outcomes in `cohort_accounts` with each account's first-week active days and payment message count.

    `first_week` is the bitmask of those active days. Failed messages are included, since a purchase attempt is the
    strongest signal of intent.
    """
    cohort_offset = "datediff(cohort_date, month)"
    first_week_mask = f"CASE WHEN {cohort_offset} BETWEEN -6 AND 30 THEN {masks.bit_slice('user_days << 6', f'{cohort_offset} + 6', 7)} ELSE 0L END"
    message_counts = checkouts.groupBy(
        "account_id", F.expr(f"{PAYMENT_DATE_EXPR} AS sent_on")
    ).agg(F.expr("count(*) AS messages"))
    outcomes = cohort_accounts.select(
        "account_id", "cohort_date", "d7_paid", "d7_rev", "d90_paid", "d90_rev"
    )
    return (
        outcomes.join(
            activity.unionByName(message_counts, allowMissingColumns=True),
            "account_id",
            "left",
        )
        .groupBy(*outcomes.columns)
        .agg(
            F.expr(f"bit_or({first_week_mask}) AS first_week"),
            F.expr(
                f"{sum_counts('messages', 'datediff(sent_on, cohort_date) BETWEEN 0 AND 6')} AS first_week_messages"
            ),
        )
        .selectExpr("*", f"bigint({masks.size('first_week')}) AS first_week_days")
    )
