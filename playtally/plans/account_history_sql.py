"""DuckDB reference SQL for account history. Each account-day `d` is self-joined to the same account's days `o`."""

from playtally.plans.preparation_sql import ACCOUNT_DAY_STATE, with_tables
from playtally.segments import CUSTOMER, PAYER, SEGMENTS, USER

_FLAG_SEGMENT_ORDER = (USER, PAYER, CUSTOMER)
_PERIODS = ("week", "month")
_NUMBERED_ACCOUNT_DAYS = f"""
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY metric_date) AS n FROM ({ACCOUNT_DAY_STATE})
"""


def _build_self_join_query(*columns: str) -> str:
    return with_tables(
        f"""
        SELECT d.metric_date, d.account_id, {', '.join(columns)}
        FROM numbered d JOIN numbered o ON o.account_id = d.account_id AND o.n BETWEEN d.n - 62 AND d.n + 31
        GROUP BY d.metric_date, d.account_id
        """,
        numbered=_NUMBERED_ACCOUNT_DAYS,
    )


def _in_period_expr(period: str, back: int = 0) -> str:
    return f"date_trunc('{period}', o.metric_date) + INTERVAL {back} {period} = date_trunc('{period}', d.metric_date)"


_FIRST_SEEN_COLUMNS = [
    f"min(o.metric_date) FILTER (o.{s.today} AND {_in_period_expr(period)}) AS {s.first_in}_in_{period}"
    for period in _PERIODS
    for s in SEGMENTS
]

PERIOD_FLAGS = f"""
SELECT account_id, grain, date_trunc(grain, metric_date)::DATE AS period_start,
    {', '.join(f'bool_or({s.today})::INT AS {s.was_in}' for s in _FLAG_SEGMENT_ORDER)}
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({ACCOUNT_DAY_STATE})) GROUP BY ALL
"""

PREVIOUS_DAY_FLAGS = _build_self_join_query(
    *(
        f"bool_or(o.{s.today} AND o.n = d.n - 1)::INT AS {s.was_in}_yesterday"
        for s in _FLAG_SEGMENT_ORDER
    ),
    "(d.metric_date - max(o.metric_date) FILTER (o.n < d.n))::INT AS gap_days",
)

FIRST_SEEN_IN_PERIOD = _build_self_join_query(*_FIRST_SEEN_COLUMNS)

PERIOD_TO_DATE_FLAGS = _build_self_join_query(
    *(
        f"bool_or(o.{s.today} AND o.n <= d.n AND {_in_period_expr(period)})::INT AS {s.is_in}_this_{period}"
        for period in _PERIODS
        for s in _FLAG_SEGMENT_ORDER
    ),
    *_FIRST_SEEN_COLUMNS,
)

ROLLING_ACTIVE_DAYS = _build_self_join_query(
    *(
        f"count(*) FILTER (o.is_active_today AND d.n - o.n BETWEEN 0 AND {n - 1}) AS active_days_last_{n}"
        for n in (7, 30)
    ),
    *(
        f"count(*) FILTER (o.is_active_today AND d.metric_date - o.metric_date BETWEEN 0 AND {n - 1})"
        f" AS calendar_days_last_{n}"
        for n in (7, 30)
    ),
)

PERIOD_ACTIVE_DAYS = _build_self_join_query(
    *(
        f"count(*) FILTER (o.is_active_today AND {_in_period_expr(p)}) AS active_days_in_{p}"
        for p in _PERIODS
    ),
    "day(last_day(d.metric_date))::INT AS days_in_month",
)

PRIOR_PERIOD_FLAGS = _build_self_join_query(
    *(
        f"bool_or(o.{s.today} AND {_in_period_expr(period, back=1)})::INT AS {s.was_in}_last_{period}"
        for period in _PERIODS
        for s in _FLAG_SEGMENT_ORDER
    )
)
