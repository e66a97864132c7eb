"""Monthly revenue mix, month-over-month bridge, concentration and top spenders.

`monthly_spend` is `Telemetry.monthly_spend`: one row per player and month with positive revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates
from playtally.functions.dates import MONTH
from playtally.functions.expressions import (
    count_where,
    exprs,
    money_sum,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators.accounts import filter_to_players
from playtally.operators.calendars import pad_missing_periods
from playtally.operators.checkouts import BUNDLE_EXPR, PROVIDER_EXPR
from playtally.settings import ReportingWindow

# The top spenders are broadcast. This monthly limit bounds the broadcast size regardless of the number of players.
MAX_TOP_N = 100


def compute_revenue_mix(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate monthly transactions, revenue and payers in total, by payment provider and by credit bundle."""
    account_purchases = purchases.groupBy(
        *exprs(
            "account_id",
            f"{MONTH.start('metric_date')} AS month",
            f"coalesce({PROVIDER_EXPR}, 'unknown') AS provider",
            f"{BUNDLE_EXPR} AS bundle",
        )
    ).agg(
        *exprs(
            "count(*) AS transactions",
            f"{count_where('NOT is_priced')} AS unpriced",
            "sum(amount) AS revenue",
            "bool_or(amount > 0) AS paid",
        )
    )
    unpivot_expr = explode_rows(
        {"dimension": quoted(dimension), "member": member_expr}
        for dimension, member_expr in (
            ("total", "'all'"),
            ("provider", "provider"),
            ("bundle", "string(bundle)"),
        )
    )
    sum_exprs = (
        "sum(transactions) AS transactions",
        "sum(unpriced) AS unpriced",
        f"{money_sum('revenue')} AS revenue",
    )
    return (
        filter_to_players(account_purchases, players)
        .selectExpr("*", unpivot_expr)
        .groupBy("account_id", "month", "dimension", "member")
        .agg(*exprs(*sum_exprs, "bool_or(paid) AS paid"))
        .groupBy("month", "dimension", "member")
        .agg(*exprs(*sum_exprs, f"{count_where('paid')} AS payers"))
        .selectExpr(
            "*",
            f"{safe_divide('revenue', 'sum(revenue) OVER (PARTITION BY month, dimension)')} AS revenue_share",
        )
    )


def compute_revenue_bridge(
    monthly_spend: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Break down the month-over-month revenue change into new, reactivated, expansion, contraction and lost revenue."""
    account_window_spec = "PARTITION BY account_id ORDER BY month"
    spend_changes = monthly_spend.selectExpr(
        "month",
        "revenue",
        f"lag(month) OVER ({account_window_spec}) IS NULL AS is_new",
        f"IF(lag(month) OVER ({account_window_spec}) = add_months(month, -1), lag(revenue) OVER ({account_window_spec}), NULL) AS before",
        f"lead(month) OVER ({account_window_spec}) <=> add_months(month, 1) AS stays",
    )
    # Emit each row twice: once for its own month and once as the next month's opening balance.
    bridge_entries = spend_changes.selectExpr(
        "*", "explode(array(false, true)) AS opening"
    ).withColumn("month", F.expr("add_months(month, int(opening))"))
    month_filter = f"month BETWEEN {MONTH.start(dates.literal(window.start))} AND {dates.literal(window.end)}"
    return (
        pad_missing_periods(bridge_entries.filter(month_filter), window, MONTH, "month")
        .groupBy("month")
        .agg(
            *exprs(
                f"{money_sum('revenue', 'opening')} AS prior_revenue",
                f"{money_sum('revenue', 'NOT opening AND is_new')} AS new_revenue",
                f"{money_sum('revenue', 'NOT opening AND NOT is_new AND before IS NULL')} AS reactivated_revenue",
                f"{money_sum('revenue - before', 'NOT opening AND revenue > before')} AS expansion",
                f"{money_sum('before - revenue', 'NOT opening AND revenue < before')} AS contraction",
                f"{money_sum('revenue', 'opening AND NOT stays')} AS lost_revenue",
                f"{money_sum('revenue', 'NOT opening')} AS revenue",
            )
        )
    )


def compute_revenue_concentration(monthly_spend: DataFrame) -> DataFrame:
    """Compute each month's exact Gini coefficient and the revenue shares of its top 1% and 10% of payers.

    Ranking distinct amounts instead of payers keeps the window partitions small: k distinct amounts in cents sum
    to at least k * k / 2, so even a billion-dollar month has fewer than half a million of them.
    """
    spend_histogram = (
        monthly_spend.groupBy("month", F.expr("revenue AS amount"))
        .agg(F.expr("count(*) AS tied"))
        .selectExpr(
            "*",
            "sum(tied) OVER (PARTITION BY month) AS payers",
            "sum(tied) OVER (PARTITION BY month ORDER BY amount DESC ROWS UNBOUNDED PRECEDING) - tied AS above",
        )
    )
    revenue_expr = "sum(amount * tied)"

    def top_share_expr(num_quantiles: int) -> str:
        top_n_expr = f"(payers + {num_quantiles - 1}) DIV {num_quantiles}"
        return safe_divide(
            f"sum(amount * least(tied, greatest({top_n_expr} - above, 0)))",
            revenue_expr,
        )

    below_minus_above = "(payers - tied - 2 * above)"
    return spend_histogram.groupBy("month", "payers").agg(
        *exprs(
            f"{money_sum('amount * tied')} AS revenue",
            f"{safe_divide(revenue_expr, 'payers')} AS revenue_per_payer",
            f"{top_share_expr(100)} AS top_1pct_share",
            f"{top_share_expr(10)} AS top_10pct_share",
            f"{safe_divide(f'sum(amount * tied * {below_minus_above})', f'payers * {revenue_expr}')} AS gini",
        )
    )


def top_spenders(monthly_spend: DataFrame, places: int = 25) -> DataFrame:
    """Return each month's top `places` spenders, with their rank among all spenders in the previous month.

    Ties are broken by ascending account_id. No month is fully ranked: each task emits only its local top N,
    and the previous rank is a distributed count of the spenders ranked at or above the account.
    """
    if not 1 <= places <= MAX_TOP_N:
        raise ValueError(f"places must be from 1 to {MAX_TOP_N}, not {places}")
    account_window_spec = "PARTITION BY account_id ORDER BY month"
    top_accounts = (
        monthly_spend.selectExpr(
            "*",
            f"lag(month) OVER ({account_window_spec}) <=> add_months(month, -1) AS spent_before",
            f"lag(revenue) OVER ({account_window_spec}) AS revenue_before",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY month ORDER BY revenue DESC, account_id) AS place",
        )
        .filter(f"place <= {places}")
    )
    all_spenders = monthly_spend.selectExpr(
        "month AS rival_month", "account_id AS rival_id", "revenue AS rival_revenue"
    )
    # A top spender with no spend in the previous month matches its own row, so the inner join keeps it.
    ranked_at_or_above = F.expr(
        "rival_month = add_months(month, -int(spent_before)) AND (rival_id = account_id OR spent_before"
        " AND (rival_revenue > revenue_before OR rival_revenue = revenue_before AND rival_id < account_id))"
    )
    return (
        all_spenders.join(F.broadcast(top_accounts), ranked_at_or_above)
        .groupBy(
            "month",
            F.expr("bigint(place) AS place"),
            "account_id",
            "revenue",
            "transactions",
        )
        .agg(F.expr(f"nullif({count_where('spent_before')}, 0) AS previous_place"))
    )
