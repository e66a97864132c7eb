"""Conversion and revenue of new players at fixed account ages.

A horizon of N covers days 0 to N-1 after the first login. Earlier payments are ignored, and
accounts younger than N days report their spend to date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.functions.expressions import count_where, exprs, from_cents, to_cents
from playtally.settings import HORIZONS


def new_users(members: DataFrame) -> DataFrame:
    """Return each daily cohort's size as (metric_date, new_users), including members with no sessions."""
    return members.groupBy(*exprs("cohort_date AS metric_date")).agg(
        *exprs("count(*) AS new_users")
    )


def cohort_accounts(
    members: DataFrame, payments: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return dN_paid (1 or 0) and dN_rev per cohort member for each horizon N. Non-payers are included with zeros."""
    return _aggregate_spend_by_horizon(members, payments, horizons).selectExpr(
        "cohort_date",
        "account_id",
        *(f"IF(first_paying_age < {n}, 1, 0) AS d{n}_paid" for n in horizons),
        *(f"{from_cents(f'cents_{n}')} AS d{n}_rev" for n in horizons),
    )


def cohort_rollup(
    members: DataFrame, payments: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return each daily cohort's size, with its converted accounts and revenue at each horizon."""
    agg_exprs = exprs(
        "count(*) AS cohort_size",
        *(
            f"{count_where(f'first_paying_age < {n}')} AS cohort_d{n}_converted"
            for n in horizons
        ),
        *(f"{from_cents(f'sum(cents_{n})')} AS cohort_d{n}_revenue" for n in horizons),
    )
    return (
        _aggregate_spend_by_horizon(members, payments, horizons)
        .groupBy("cohort_date")
        .agg(*agg_exprs)
    )


def _aggregate_spend_by_horizon(
    members: DataFrame, payments: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    agg_exprs = exprs(
        "min(IF(age >= 0 AND cents > 0, age, NULL)) AS first_paying_age",
        *(
            f"sum(IF(age BETWEEN 0 AND {n - 1}, cents, NULL)) AS cents_{n}"
            for n in horizons
        ),
    )
    age_expr = "datediff(metric_date, cohort_date) AS age"
    cents_expr = f"{to_cents('revenue')} AS cents"
    member_payments = members.join(payments, "account_id", "left").selectExpr(
        "cohort_date", "account_id", age_expr, cents_expr
    )
    return member_payments.groupBy("cohort_date", "account_id").agg(*agg_exprs)
