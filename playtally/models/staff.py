"""Detect staff and test accounts from behavioural features."""

from pyspark.sql import DataFrame

from playtally.functions.expressions import count_where, exprs
from playtally.models.regression import Regression
from playtally.operators.checkouts import build_validation_checks
from playtally.settings import CHECKOUT_RULES, CheckoutRules

# Sessions are counted in four-hour UTC buckets, so the model learns office hours from the training data.
_SESSION_CONDITIONS = {
    "weekend_sessions": "weekday(session_start) >= 5",
    **{
        f"sessions_from_{hour}": f"hour BETWEEN {hour} AND {hour + 3}"
        for hour in range(0, 24, 4)
    },
}

NON_PLAYER_MODEL = Regression(
    label="int(NOT is_player)",
    features=(
        "ln(1 + session_count)",
        "ln(1 + messages)",
        # Smooth the denominators to avoid extreme ratios for accounts with only one or two rows.
        *(f"{column} / (session_count + 3)" for column in _SESSION_CONDITIONS),
        *(f"{column} / (messages + 1)" for column in build_validation_checks()),
    ),
)


def build_behaviour_features(
    accounts: DataFrame,
    sessions: DataFrame,
    checkouts: DataFrame,
    rules: CheckoutRules = CHECKOUT_RULES,
) -> DataFrame:
    """Add session counts by time bucket and payment message counts by failed validation check to every account."""
    session_counts = _count_by_account(
        sessions.selectExpr("*", "hour(session_start) AS hour"),
        "session_count",
        _SESSION_CONDITIONS,
    )
    failure_conditions = {
        name: f"({check}) IS NOT TRUE"
        for name, check in build_validation_checks(rules).items()
    }
    message_counts = _count_by_account(checkouts, "messages", failure_conditions)
    count_cols = [*session_counts.columns[1:], *message_counts.columns[1:]]
    return (
        accounts.join(session_counts, "account_id", "left")
        .join(message_counts, "account_id", "left")
        .fillna(0, count_cols)
    )


def _count_by_account(
    events: DataFrame, total_col: str, conditions: dict[str, str]
) -> DataFrame:
    count_exprs = (
        f"{count_where(condition)} AS {name}" for name, condition in conditions.items()
    )
    return events.groupBy("account_id").agg(
        *exprs(f"count(*) AS {total_col}", *count_exprs)
    )
