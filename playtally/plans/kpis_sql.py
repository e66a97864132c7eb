"""DuckDB SQL queries for the daily KPI table and its component metrics."""

from playtally.plans import account_history_sql as history
from playtally.plans.preparation_sql import (
    ACCOUNT_DAY_STATE,
    DAILY_PAYMENTS,
    COHORT_MEMBERS,
    with_tables,
)
from playtally.segments import CUSTOMER, PAYER, SEGMENTS, USER, Segment

_HORIZONS = (1, 7, 30, 60, 90)
_GRAINS = {"day": "daily", "week": "weekly", "month": "monthly"}


def _build_daily_aggregate_query(columns: list[str], *flag_queries: str) -> str:
    joins = " ".join(
        f"JOIN ({query}) USING (metric_date, account_id)" for query in flag_queries
    )
    return f"SELECT metric_date, {', '.join(columns)} FROM ({ACCOUNT_DAY_STATE}) {joins} GROUP BY metric_date"


def _prior_column(segment: Segment, grain: str) -> str:
    return f"prior_{grain}_{segment.counted}"


def _returning_column(segment: Segment, grain: str) -> str:
    return f"{grain[0]}_over_{grain[0]}_returning_{segment.name}s"


def _build_prior_and_returning_columns(
    grain: str, prior_suffix: str, current_suffix: str
) -> list[str]:
    return [
        f"sum({s.was_in}_{prior_suffix})::BIGINT AS {_prior_column(s, grain)},"
        f" sum({s.was_in}_{prior_suffix} * {s.is_in}_{current_suffix}::INT)::BIGINT AS {_returning_column(s, grain)}"
        for s in SEGMENTS
    ]


def _build_rolling_regulars_query(column_prefix: str) -> str:
    return _build_daily_aggregate_query(
        [
            f"count(*) FILTER ({column_prefix}_7 > 5 AND first_login_dt + 6 <= metric_date) AS d7_regulars",
            f"count(*) FILTER ({column_prefix}_30 > 22 AND first_login_dt + 29 <= metric_date) AS d30_regulars",
        ],
        history.ROLLING_ACTIVE_DAYS,
    )


REPORTING_CALENDAR = _build_daily_aggregate_query(
    [f"date_trunc('{p}', metric_date)::DATE AS {p}_start" for p in ("week", "month")]
)

NEW_USERS = f"SELECT cohort_date AS metric_date, count(*) AS new_users FROM ({COHORT_MEMBERS}) GROUP BY ALL"

DAILY_TOTALS = _build_daily_aggregate_query(
    [
        "count(*) FILTER (metric_date = first_purchase_date) AS new_customers",
        "sum(daily_revenue)::DECIMAL(18, 2) AS daily_revenue",
        "sum(daily_transactions)::BIGINT AS daily_transactions",
        *(f"count(*) FILTER ({s.today}) AS daily_{s.counted}" for s in SEGMENTS),
    ]
)
NEW_CUSTOMERS = f"SELECT metric_date, new_customers FROM ({DAILY_TOTALS})"
DAILY_REVENUE = (
    f"SELECT metric_date, daily_revenue, daily_transactions FROM ({DAILY_TOTALS})"
)
DAILY_ACTIVES = f"SELECT metric_date, daily_active_users, daily_active_customers, daily_payers FROM ({DAILY_TOTALS})"


def _distinct_to_date_expr(segment: Segment, period: str, comparison: str) -> str:
    date_filter = (
        f"o.metric_date >= {period}_start AND o.metric_date {comparison} d.metric_date"
    )
    return f"count(DISTINCT account_id) FILTER ({segment.today} AND {date_filter})"


_PERIOD_SEGMENTS = [
    (period, segment) for period in ("week", "month") for segment in SEGMENTS
]
_ENTRANT_COLUMNS = [
    f"{_distinct_to_date_expr(s, period, '<=')} - {_distinct_to_date_expr(s, period, '<')} AS {period[0]}{s.initials}_incr"
    for period, s in _PERIOD_SEGMENTS
]
_PERIOD_TO_DATE_COLUMNS = [
    f"{_distinct_to_date_expr(s, period, '<=')} AS {period}ly_{s.counted}"
    for period, s in _PERIOD_SEGMENTS
]

PERIOD_TO_DATE_ACTIVES = f"""
SELECT d.metric_date, week_start, month_start, {', '.join(_ENTRANT_COLUMNS + _PERIOD_TO_DATE_COLUMNS)}
FROM ({REPORTING_CALENDAR}) d JOIN ({ACCOUNT_DAY_STATE}) o ON o.metric_date BETWEEN d.metric_date - 31 AND d.metric_date
GROUP BY d.metric_date, week_start, month_start
"""
PERIOD_ENTRANTS = f"SELECT metric_date, week_start, month_start, COLUMNS('_incr') FROM ({PERIOD_TO_DATE_ACTIVES})"

RETURNING_DOD = _build_daily_aggregate_query(
    _build_prior_and_returning_columns("day", "yesterday", "today"),
    history.PREVIOUS_DAY_FLAGS,
)
RETURNING_WOW = _build_daily_aggregate_query(
    _build_prior_and_returning_columns("week", "last_week", "this_week"),
    history.PRIOR_PERIOD_FLAGS,
    history.PERIOD_TO_DATE_FLAGS,
)
RETURNING_MOM = _build_daily_aggregate_query(
    _build_prior_and_returning_columns("month", "last_month", "this_month"),
    history.PRIOR_PERIOD_FLAGS,
    history.PERIOD_TO_DATE_FLAGS,
)

ROLLING_REGULARS = _build_rolling_regulars_query("active_days_last")

PERIOD_REGULARS = _build_daily_aggregate_query(
    [
        "count(*) FILTER (active_days_in_week > 5 AND metric_date - first_login_dt >= isodow(metric_date))"
        " AS weekly_regulars",
        "count(*) FILTER (4 * active_days_in_month >= 3 * days_in_month"
        " AND metric_date - first_login_dt >= day(metric_date)) AS monthly_regulars",
    ],
    history.PERIOD_ACTIVE_DAYS,
)

_HORIZON_PAYMENTS_CLAUSE = "FROM payments p WHERE p.account_id = m.account_id AND metric_date - cohort_date + 1 BETWEEN 1 AND"
COHORT_ACCOUNTS = with_tables(
    f"""
    SELECT cohort_date, account_id,
        {', '.join(f'EXISTS ({_HORIZON_PAYMENTS_CLAUSE} {n} AND revenue > 0)::INT AS d{n}_paid' for n in _HORIZONS)},
        {', '.join(f'(SELECT coalesce(sum(revenue), 0) {_HORIZON_PAYMENTS_CLAUSE} {n})::DECIMAL(18, 2) AS d{n}_rev' for n in _HORIZONS)}
    FROM members m
    """,
    members=COHORT_MEMBERS,
    payments=DAILY_PAYMENTS,
)

COHORT_ROLLUP = f"""
SELECT cohort_date, count(*) AS cohort_size,
    {', '.join(f'count(*) FILTER (d{n}_paid = 1) AS cohort_d{n}_converted' for n in _HORIZONS)},
    {', '.join(f'sum(d{n}_rev)::DECIMAL(18, 2) AS cohort_d{n}_revenue' for n in _HORIZONS)}
FROM ({COHORT_ACCOUNTS}) GROUP BY ALL
"""


def _build_daily_table_query(*metric_queries: str) -> str:
    segment_columns = (
        f"{grain_prefix}_{s.counted}, {_prior_column(s, grain)}, {_returning_column(s, grain)}"
        for grain, grain_prefix in _GRAINS.items()
        for s in SEGMENTS
    )
    joins = " ".join(
        f"JOIN ({query}) USING (metric_date)"
        for query in (PERIOD_TO_DATE_ACTIVES, PERIOD_REGULARS, *metric_queries)
    )
    return f"""
    SELECT metric_date, cohort_size AS new_users, new_customers, daily_revenue, daily_transactions,
        {', '.join(segment_columns)}, d7_regulars, d30_regulars, weekly_regulars, monthly_regulars, c.* EXCLUDE (cohort_date)
    FROM ({DAILY_TOTALS}) {joins} LEFT JOIN ({COHORT_ROLLUP}) c ON cohort_date = metric_date
    """


def build_calendar_returning_query(segment: Segment, grain: str) -> str:
    """Build a query counting the segment's prior-period accounts, and those that returned by each reporting date."""
    return with_tables(
        f"""
        SELECT metric_date, count(earlier.account_id) AS {_prior_column(segment, grain)},
            count(*) FILTER (later.entered <= metric_date) AS {_returning_column(segment, grain)}
        FROM ({REPORTING_CALENDAR})
        LEFT JOIN visits earlier ON earlier.period + INTERVAL 1 {grain} = date_trunc('{grain}', metric_date)
        LEFT JOIN visits later ON later.account_id = earlier.account_id
            AND later.period = date_trunc('{grain}', metric_date)
        GROUP BY metric_date
        """,
        visits=f"""
        SELECT account_id, date_trunc('{grain}', metric_date) AS period, min(metric_date) AS entered
        FROM ({ACCOUNT_DAY_STATE}) WHERE {segment.today} GROUP BY ALL
        """,
    )


def with_materialized_panel(sql: str) -> str:
    """Rewrite the query to read the account-day panel from a shared CTE, so it is computed only once."""
    return with_tables(
        f"SELECT * FROM ({sql.replace(ACCOUNT_DAY_STATE, 'FROM panel')})",
        panel=ACCOUNT_DAY_STATE,
    )


DAILY_KPIS = with_materialized_panel(
    _build_daily_table_query(
        RETURNING_DOD, RETURNING_WOW, RETURNING_MOM, ROLLING_REGULARS
    )
)

DAILY_KPIS_CALENDAR = with_materialized_panel(
    _build_daily_table_query(
        *(
            build_calendar_returning_query(s, grain)
            for s in SEGMENTS
            for grain in _GRAINS
        ),
        _build_rolling_regulars_query("calendar_days_last"),
    )
)

_RETENTION_RATE_COLUMNS = [
    f"{_returning_column(s, grain)} / nullif({_prior_column(s, grain)}, 0) AS {grain[0]}o{grain[0]}_{segment_prefix}retention"
    for s, segment_prefix in ((USER, ""), (PAYER, "payer_"), (CUSTOMER, "customer_"))
    for grain in _GRAINS
]
_MONTH_TO_DATE_CLAUSE = "FROM days o WHERE o.metric_date BETWEEN date_trunc('month', d.metric_date) AND d.metric_date"

SUMMARY_KPIS = with_tables(
    f"""
    SELECT metric_date, metric_date AS metric_date_dt,
        date_trunc('week', metric_date)::DATE AS week_start, date_trunc('month', metric_date)::DATE AS month_start,
        COLUMNS('^(new|daily)_'),
        {', '.join(f"{_prior_column(s, 'day')}, {_returning_column(s, 'day')}" for s in (USER, PAYER, CUSTOMER))},
        COLUMNS('week|month|^[wm]_over|regulars|cohort'),
        {', '.join(_RETENTION_RATE_COLUMNS)},
        (SELECT sum(new_users)::BIGINT {_MONTH_TO_DATE_CLAUSE}) AS monthly_new_users,
        (SELECT sum(new_customers)::BIGINT {_MONTH_TO_DATE_CLAUSE}) AS monthly_new_customers,
        (SELECT sum(daily_revenue)::DECIMAL(18, 2) {_MONTH_TO_DATE_CLAUSE}) AS monthly_revenue
    FROM days d
    """,
    days=DAILY_KPIS,
)
RETENTION_RATES = f"SELECT metric_date, COLUMNS('_retention') FROM ({SUMMARY_KPIS})"
MONTH_TO_DATE_TOTALS = (
    f"SELECT metric_date, COLUMNS('^monthly_(new|revenue)') FROM ({SUMMARY_KPIS})"
)

ROW_COUNTS = f"SELECT count(*) AS df_daily_rows, count(*) AS summary_rows FROM ({REPORTING_CALENDAR})"
