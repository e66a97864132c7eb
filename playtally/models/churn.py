"""Churn prediction for recently active players."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.functions import dates, masks
from playtally.functions.expressions import explode_values, exprs
from playtally.models.regression import Regression

# A player is at risk if active within this many days, and has churned after this many days of inactivity.
HORIZON_DAYS = 30

CHURN_MODEL = Regression(
    label="churned",
    features=(
        "ln(1 + idle_days)",
        f"idle_days / {HORIZON_DAYS}",
        "ln(1 + days_last_7)",
        "ln(days_last_30)",
        "ln(days_last_90)",
        "ln(days_ever)",
        "ln(1 + days_known)",
        "days_ever / (1 + days_known)",
        # Expected number of active days in the current idle period, given the player's recent activity rate.
        "ln(1 + idle_days * days_last_30 / (least(days_known, 29) - idle_days + 3))",
        "int(paid_last_30 > 0)",
        "ln(1 + paid_ever)",
    ),
)


def training_dates(start: date, cutoff: date) -> list[date]:
    """Return snapshot dates one horizon apart, going back from `cutoff` to `start`, so label windows are contiguous."""
    return [
        cutoff - timedelta(days=days_back)
        for days_back in range(HORIZON_DAYS, (cutoff - start).days + 1, HORIZON_DAYS)
    ]


def build_churn_snapshots(ledger: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """Build point-in-time features and a churn label for each date in `as_of` and each player at risk on that date.

    Only `churned` uses data after the snapshot date. The ledger is partitioned by account, so the exploded rows are
    never shuffled.
    """

    def count_recent_days(mask: str, days: int) -> str:
        return f"sum({masks.size(masks.bits_since_date(mask, f'date_sub(as_of, {days - 1})'))})"

    def bits_after_snapshot(mask: str) -> str:
        return masks.bits_since_date(mask, "date_add(as_of, 1)")

    next_active_date = f"min({masks.first_date('user_days ^ played')})"
    return (
        ledger.selectExpr("*", f"{explode_values(map(dates.literal, as_of))} AS as_of")
        .filter(f"month <= date_add(as_of, {HORIZON_DAYS})")
        .selectExpr(
            "*",
            f"user_days ^ {bits_after_snapshot('user_days')} AS played",
            f"payer_days ^ {bits_after_snapshot('payer_days')} AS paid",
        )
        .groupBy("account_id", "as_of")
        .agg(
            *exprs(
                f"datediff(as_of, max({masks.last_date('played')})) AS idle_days",
                f"datediff(as_of, min({masks.first_date('played')})) AS days_known",
                *(
                    f"{count_recent_days('played', days)} AS days_last_{days}"
                    for days in (7, 30, 90)
                ),
                f"sum({masks.size('played')}) AS days_ever",
                f"{count_recent_days('paid', 30)} AS paid_last_30",
                f"sum({masks.size('paid')}) AS paid_ever",
                f"IF(datediff({next_active_date}, as_of) <= {HORIZON_DAYS}, 0, 1) AS churned",
            )
        )
        .filter(f"idle_days < {HORIZON_DAYS}")
    )
