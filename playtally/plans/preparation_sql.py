"""Data preparation queries in DuckDB SQL, for the default window. The other `_sql` modules build on these.

These queries express each definition as directly as possible and are not optimized for performance.
"""

from playtally.settings import DEFAULT_WINDOW

START = f"DATE '{DEFAULT_WINDOW.start}'"
END = f"DATE '{DEFAULT_WINDOW.end}'"
IN_WINDOW = f"BETWEEN {START} AND {END}"


def with_tables(query: str, **ctes: str) -> str:
    """Prefix `query` with a WITH clause that defines the given CTEs."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )


WINDOW_DAYS = f"SELECT unnest(generate_series({START}, {END}, INTERVAL 1 DAY))::DATE AS metric_date"

DATE_WINDOW = f"SELECT * FROM sessions WHERE session_start::DATE {IN_WINDOW}"

ELIGIBLE_ACCOUNTS = "SELECT account_id FROM accounts WHERE is_player IS NOT FALSE"
IS_PLAYER = f"account_id IN ({ELIGIBLE_ACCOUNTS})"

FIRST_LOGINS = "SELECT account_id, firstplay_date AS first_login_dt FROM accounts WHERE is_player IS NOT FALSE"

FIRST_PURCHASES = f"SELECT account_id, first_spend_dt AS first_purchase_date FROM lifetime_revenue WHERE {IS_PLAYER}"

PLAYER_LIFETIME_DATES = (
    f"SELECT * FROM ({FIRST_LOGINS}) LEFT JOIN ({FIRST_PURCHASES}) USING (account_id)"
)

COHORT_MEMBERS = f"""
SELECT account_id, first_login_dt AS cohort_date, date_trunc('month', first_login_dt)::DATE AS cohort_month
FROM ({FIRST_LOGINS}) WHERE first_login_dt {IN_WINDOW}
"""

ACTIVE_DAYS = f"SELECT DISTINCT session_start::DATE AS metric_date, account_id FROM ({DATE_WINDOW}) WHERE {IS_PLAYER}"

# Every checkout message with its payment date, its price and the first validation rule it fails, if any.
CLASSIFIED_CHECKOUTS = f"""
SELECT c.*,
    CASE WHEN event_timestamp BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(event_timestamp)::DATE END AS metric_date,
    coalesce(dollar_amount, 0)::DECIMAL(18, 2) AS amount,
    dollar_amount IS NOT NULL AS is_priced,
    CASE
        WHEN list_contains(headers, {{'key': 'producer_type', 'value': 'Player'}}) IS NOT TRUE THEN 'wrong_producer'
        WHEN len([h FOR h IN headers IF coalesce(h.key, 'producer_env') = 'producer_env'
            AND lower(coalesce(h.value, 'test')) IN ('dev', 'staging', 'test')]) > 0 THEN 'test_environment'
        WHEN lower(provider) IN ('dev', 'staging', 'test') THEN 'test_provider'
    END AS failed_origin,
    CASE
        WHEN (event_date {IN_WINDOW}) IS NOT TRUE THEN 'outside_window'
        WHEN (request_state IN ('SUCCESS', 'succeeded')) IS NOT TRUE THEN 'not_successful'
        ELSE failed_origin
    END AS failed_test
FROM checkouts c LEFT JOIN credit_prices p ON p.premium_credit = coalesce(c.premium_credit, 0)
"""

VALID_CHECKOUTS = f"""
SELECT account_id, event_timestamp, event_date, premium_credit, request_state, provider
FROM ({CLASSIFIED_CHECKOUTS}) WHERE failed_test IS NULL
"""

PRICED_CHECKOUTS = f"""
SELECT account_id, event_timestamp, premium_credit, metric_date, amount, is_priced
FROM ({CLASSIFIED_CHECKOUTS}) WHERE failed_test IS NULL
"""

COUNTED_CHECKOUTS = f"""
SELECT * FROM ({CLASSIFIED_CHECKOUTS}) WHERE failed_test IS NULL AND metric_date IS NOT NULL AND {IS_PLAYER}
"""

DAILY_PAYMENTS = f"""
SELECT metric_date, account_id, sum(amount)::DECIMAL(18, 2) AS revenue, count(*) AS transactions
FROM ({COUNTED_CHECKOUTS}) GROUP BY ALL
"""

ACCOUNT_DAY_STATE = f"""
SELECT metric_date, account_id, first_login_dt, first_purchase_date,
    coalesce(revenue, 0)::DECIMAL(18, 2) AS daily_revenue,
    coalesce(transactions, 0) AS daily_transactions,
    played IS TRUE AS is_active_today,
    (revenue > 0) IS TRUE AS paid_today,
    (played AND metric_date >= first_purchase_date) IS TRUE AS is_active_customer_today
FROM (SELECT *, true AS played FROM ({ACTIVE_DAYS}))
FULL JOIN ({DAILY_PAYMENTS}) USING (metric_date, account_id)
JOIN ({PLAYER_LIFETIME_DATES}) USING (account_id)
"""

ACTIVITY_SPINE = f"SELECT metric_date, account_id FROM ({ACCOUNT_DAY_STATE})"

# One row per account, day and segment that the account belongs to.
SEGMENT_MEMBERSHIPS = f"""
SELECT account_id, metric_date, segment
FROM ({ACCOUNT_DAY_STATE}), LATERAL (
    VALUES ('user', is_active_today), ('customer', is_active_customer_today), ('payer', paid_today)
) AS flags(segment, is_in)
WHERE is_in
"""
