"""Data quality checks in DuckDB SQL."""

from playtally.plans.kpis_sql import DAILY_KPIS, DAILY_TOTALS
from playtally.plans.preparation_sql import (
    ACTIVE_DAYS,
    COUNTED_CHECKOUTS,
    DAILY_PAYMENTS,
    END,
    IN_WINDOW,
    IS_PLAYER,
    CLASSIFIED_CHECKOUTS,
    WINDOW_DAYS,
    with_tables,
)

_IS_UNKNOWN_ACCOUNT = (
    "account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)"
)
_ROW_RULES = [
    ("sessions", "null_account", "account_id IS NULL"),
    ("checkouts", "null_account", "account_id IS NULL"),
    ("sessions", "unknown_account", _IS_UNKNOWN_ACCOUNT),
    ("checkouts", "unknown_account", _IS_UNKNOWN_ACCOUNT),
    ("lifetime_revenue", "unknown_account", _IS_UNKNOWN_ACCOUNT),
    ("accounts", "undated", "firstplay_date IS NULL"),
    ("sessions", "undated", "session_start IS NULL"),
    ("checkouts", "undated", "event_timestamp IS NULL OR event_date IS NULL"),
    ("lifetime_revenue", "undated", "first_spend_dt IS NULL"),
    ("accounts", "null_flag", "is_player IS NULL"),
    ("checkouts", "no_headers", "coalesce(len(headers), 0) = 0"),
    ("credit_prices", "bad_price", "(dollar_amount >= 0) IS NOT TRUE"),
]
_UNIQUENESS_RULES = [
    ("accounts", "repeated_key", "account_id"),
    ("credit_prices", "repeated_key", "premium_credit"),
    ("lifetime_revenue", "repeated_key", "account_id"),
    ("sessions", "repeated_row", "*"),
    ("checkouts", "repeated_row", "*"),
]

INPUT_VALIDATION = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS total_rows, {bad_rows_expr} AS bad_rows FROM {table}"
    for table, rule, bad_rows_expr in (
        *(
            (table, rule, f"count(*) FILTER ({condition})")
            for table, rule, condition in _ROW_RULES
        ),
        *(
            (
                table,
                rule,
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))",
            )
            for table, rule, columns in _UNIQUENESS_RULES
        ),
    )
)

CHECKOUT_EXCLUSIONS = with_tables(
    """
    SELECT outcome, count(amount) AS messages, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS list_value
    FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
    """,
    outcomes="""
    SELECT unnest(['outside_window', 'not_successful', 'wrong_producer', 'test_environment', 'test_provider',
        'not_a_player', 'undated', 'counted']) AS outcome
    """,
    judged=f"""
    SELECT amount, CASE WHEN failed_test IS NOT NULL THEN failed_test WHEN ({IS_PLAYER}) IS NOT TRUE THEN 'not_a_player'
        WHEN metric_date IS NULL THEN 'undated' ELSE 'counted' END AS outcome
    FROM ({CLASSIFIED_CHECKOUTS})
    """,
)

DUPLICATE_CHECKOUT_IMPACT = f"""
SELECT metric_date, count(*) AS transactions, count(*) FILTER (copy = 1) AS unique_transactions,
    sum(amount)::DECIMAL(18, 2) AS revenue, (sum(amount) FILTER (copy = 1))::DECIMAL(18, 2) AS unique_revenue,
    (revenue - unique_revenue)::DECIMAL(18, 2) AS overstated_revenue,
    count(DISTINCT account_id) FILTER (copy > 1) AS accounts_affected
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, event_timestamp, coalesce(premium_credit, 0)) AS copy
    FROM ({COUNTED_CHECKOUTS})
)
GROUP BY metric_date
"""


def _reconciliation_status_expr(stored_col: str, logged_col: str) -> str:
    return f"""
    CASE WHEN {stored_col} IS NULL AND {logged_col} IS NOT NULL THEN 'missing' WHEN {logged_col} < {stored_col} THEN 'too_late'
        WHEN {stored_col} {IN_WINDOW} AND ({logged_col} IS NULL OR {logged_col} > {stored_col}) THEN 'unconfirmed' ELSE 'ok' END
    """


FIRST_DATE_RECONCILIATION = with_tables(
    f"""
    SELECT account_id, firstplay_date, logged_play, {_reconciliation_status_expr('firstplay_date', 'logged_play')} AS play_status,
        first_spend_dt, logged_spend, {_reconciliation_status_expr('first_spend_dt', 'logged_spend')} AS spend_status
    FROM accounts LEFT JOIN lifetime_revenue USING (account_id)
        LEFT JOIN plays USING (account_id) LEFT JOIN spends USING (account_id)
    WHERE is_player IS NOT FALSE AND (play_status, spend_status) != ('ok', 'ok')
    """,
    plays=f"SELECT account_id, min(metric_date) AS logged_play FROM ({ACTIVE_DAYS}) GROUP BY ALL",
    spends=f"SELECT account_id, min(metric_date) AS logged_spend FROM ({DAILY_PAYMENTS}) WHERE revenue > 0 GROUP BY 1",
)

LATE_ARRIVAL_PROFILE = with_tables(
    """
    SELECT source, lag_days::INT AS lag_days, count(*) AS row_count, max(share) AS cumulative_share
    FROM (SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY lag_days) AS share FROM lags WHERE lag_days NOTNULL)
    GROUP BY ALL
    """,
    lags=f"""
    SELECT 'sessions' AS source, load_date - session_start::DATE AS lag_days FROM sessions
    UNION ALL SELECT 'checkouts', event_date - metric_date FROM ({CLASSIFIED_CHECKOUTS})
    """,
)


def build_daily_kpis_as_of_query(days_ago: int) -> str:
    """Build the daily KPI query as of `days_ago` days before the window ends, using only data loaded by then."""
    as_of_expr = f"({END} - {days_ago})"
    return DAILY_KPIS.replace(END, as_of_expr).replace(
        "FROM sessions", f"FROM (FROM sessions WHERE load_date <= {as_of_expr})"
    )


def _build_unpivot_query(daily_query: str, *measures: str) -> str:
    value_exprs = ", ".join(
        f"coalesce({measure}, 0)::DECIMAL(18, 2)" for measure in measures
    )
    return f"SELECT metric_date, unnest({list(measures)}) AS measure, unnest([{value_exprs}]) AS value FROM ({daily_query})"


_MONITORED_MEASURES = ("daily_active_users", "daily_payers", "daily_revenue")
_RESTATED_MEASURES = (
    *_MONITORED_MEASURES,
    "monthly_active_users",
    "weekly_regulars",
    "monthly_regulars",
    "cohort_d30_revenue",
)

KPI_RESTATEMENT = with_tables(
    f"""
    SELECT metric_date, measure, coalesce(early.value, 0) AS early_value, coalesce(final.value, 0) AS final_value,
        (final_value - early_value)::DECIMAL(18, 2) AS difference
    FROM early FULL JOIN final USING (metric_date, measure) WHERE metric_date <= {END} - 28 AND difference != 0
    """,
    early=_build_unpivot_query(build_daily_kpis_as_of_query(28), *_RESTATED_MEASURES),
    final=_build_unpivot_query(DAILY_KPIS, *_RESTATED_MEASURES),
)

KPI_ANOMALIES = with_tables(
    """
    SELECT metric_date, measure, observed, baseline, median(abs(earlier - baseline))::DECIMAL(20, 4) AS deviation,
        abs(observed - baseline) > 5 * deviation AND 2 * abs(observed - baseline) > abs(baseline) AS is_anomaly
    FROM pairs GROUP BY metric_date, measure, observed, baseline HAVING count(*) = 8
    """,
    series=_build_unpivot_query(
        f"FROM ({WINDOW_DAYS}) LEFT JOIN ({DAILY_TOTALS}) USING (metric_date)",
        *_MONITORED_MEASURES,
    ),
    pairs="""
    SELECT d.metric_date, d.measure, d.value::DECIMAL(20, 4) AS observed, o.value::DECIMAL(20, 4) AS earlier,
        median(earlier) OVER (PARTITION BY d.metric_date, d.measure) AS baseline
    FROM series d JOIN series o
        ON o.measure = d.measure AND d.metric_date - o.metric_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    """,
)
