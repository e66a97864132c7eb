"""DuckDB SQL queries for calendar retention, cohort curves and segment transitions."""

from playtally.plans.kpis_sql import (
    build_calendar_returning_query,
    with_materialized_panel,
)
from playtally.plans.preparation_sql import (
    ACCOUNT_DAY_STATE,
    ACTIVE_DAYS,
    COUNTED_CHECKOUTS,
    DATE_WINDOW,
    END,
    FIRST_LOGINS,
    IN_WINDOW,
    IS_PLAYER,
    COHORT_MEMBERS,
    SEGMENT_MEMBERSHIPS,
    START,
    WINDOW_DAYS,
    with_tables,
)
from playtally.segments import SEGMENTS

_SEGMENT_DAYS = f"SELECT metric_date, unnest(['user', 'customer', 'payer']) AS segment FROM ({WINDOW_DAYS})"

CALENDAR_RETENTION = with_materialized_panel(" UNION ALL ".join(f"""
        SELECT metric_date, '{segment.name}' AS segment, '{grain}' AS grain, prior_accounts, returning_accounts,
            returning_accounts / nullif(prior_accounts, 0) AS retention
        FROM ({build_calendar_returning_query(segment, grain)}) AS counts(metric_date, prior_accounts, returning_accounts)
        """ for segment in SEGMENTS for grain in ("day", "week", "month")))

TRAILING_ACTIVES = f"""
SELECT d.metric_date, d.segment,
    count(DISTINCT account_id) FILTER (o.metric_date = d.metric_date) AS actives_1d,
    count(DISTINCT account_id) FILTER (o.metric_date > d.metric_date - 7) AS actives_7d,
    count(DISTINCT account_id) AS actives_30d,
    actives_1d / nullif(actives_30d, 0) AS stickiness
FROM ({_SEGMENT_DAYS}) d LEFT JOIN ({SEGMENT_MEMBERSHIPS}) o
    ON o.segment = d.segment AND o.metric_date BETWEEN d.metric_date - 29 AND d.metric_date
GROUP BY d.metric_date, d.segment
"""

COHORT_DAY_RETENTION = f"""
SELECT cohort_date, day_offset, count(DISTINCT account_id) AS cohort_size,
    count(DISTINCT account_id) FILTER (metric_date = cohort_date + day_offset) AS retained,
    count(DISTINCT account_id) FILTER (metric_date >= cohort_date + day_offset) AS still_playing,
    retained / cohort_size AS retention, still_playing / cohort_size AS rolling_retention
FROM (SELECT *, unnest([1, 7, 30, 60, 90]) AS day_offset FROM ({COHORT_MEMBERS})) LEFT JOIN ({ACTIVE_DAYS}) USING (account_id)
WHERE cohort_date + day_offset <= {END}
GROUP BY cohort_date, day_offset
"""

COHORT_RETENTION_MATRIX = with_tables(
    f"""
    SELECT cohort_week, week_offset, count(DISTINCT w.account_id) AS cohort_size,
        count(DISTINCT w.account_id) FILTER (is_active_today) AS active_users,
        count(DISTINCT w.account_id) FILTER (paid_today) AS payers,
        coalesce(sum(daily_revenue), 0)::DECIMAL(18, 2) AS revenue, active_users / cohort_size AS retention
    FROM member_weeks w LEFT JOIN ({ACCOUNT_DAY_STATE}) d ON d.account_id = w.account_id
        AND metric_date >= cohort_date AND date_trunc('week', metric_date) = cohort_week + 7 * week_offset
    GROUP BY cohort_week, week_offset
    """,
    member_weeks=f"""
    SELECT *, unnest(generate_series(0, ({END} - cohort_week) // 7))::INT AS week_offset
    FROM (SELECT *, date_trunc('week', cohort_date)::DATE AS cohort_week FROM ({COHORT_MEMBERS}))
    """,
)

GROWTH_ACCOUNTING = with_tables(
    """
    SELECT segment, grain, period_start, count(*) FILTER (now) AS actives,
        count(*) FILTER (now AND NOT ever_before) AS first_seen,
        count(*) FILTER (now AND just_before) AS retained,
        count(*) FILTER (now AND ever_before AND NOT just_before) AS resurrected,
        count(*) FILTER (just_before AND NOT now) AS churned
    FROM standings GROUP BY ALL
    """,
    periods=f"""
    SELECT DISTINCT segment, grain, date_trunc(grain, metric_date)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({_SEGMENT_DAYS}))
    """,
    visits=f"""
    SELECT DISTINCT segment, grain, account_id, date_trunc(grain, metric_date) AS visited
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({SEGMENT_MEMBERSHIPS}))
    """,
    standings="""
    SELECT segment, grain, period_start, account_id, bool_or(visited = period_start) AS now,
        bool_or(visited = date_trunc(grain, period_start - 1)) AS just_before,
        bool_or(visited < period_start) AS ever_before
    FROM periods LEFT JOIN visits USING (segment, grain) GROUP BY ALL
    """,
)

SEGMENT_TRANSITIONS = with_tables(
    """
    SELECT month, from_state, to_state, count(*) AS players,
        count(*) / sum(count(*)) OVER (PARTITION BY month, from_state) AS share
    FROM steps WHERE from_state IS NOT NULL GROUP BY month, from_state, to_state
    """,
    live=f"""
    SELECT account_id, date_trunc('month', metric_date)::DATE AS month,
        arg_min(segment, list_position(['payer', 'customer', 'user'], segment)) AS state
    FROM ({SEGMENT_MEMBERSHIPS}) WHERE metric_date BETWEEN date_trunc('month', {START}) AND last_day({END}) GROUP BY ALL
    """,
    tracked=f"""
    SELECT account_id, unnest(generate_series(min(month), {END}, INTERVAL 1 MONTH))::DATE AS month
    FROM live GROUP BY account_id
    """,
    steps="""
    SELECT month, coalesce(state, 'lapsed') AS to_state,
        lag(coalesce(state, 'lapsed')) OVER (PARTITION BY account_id ORDER BY month) AS from_state
    FROM tracked LEFT JOIN live USING (account_id, month)
    """,
)

ACTIVITY_STREAKS = with_tables(
    f"""
    SELECT account_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
        first(began ORDER BY days DESC, began) AS longest_start,
        coalesce(max(days) FILTER (ended = {END}), 0) AS current_streak, coalesce(max(pause), 0) AS longest_break
    FROM (SELECT *, began - lag(ended) OVER (PARTITION BY account_id ORDER BY began) - 1 AS pause FROM runs)
    GROUP BY account_id
    """,
    islands=f"""
    SELECT *, metric_date - (row_number() OVER (PARTITION BY account_id ORDER BY metric_date))::INT AS island
    FROM ({ACTIVE_DAYS})
    """,
    runs="""
    SELECT account_id, min(metric_date) AS began, max(metric_date) AS ended, count(*) AS days
    FROM islands GROUP BY account_id, island
    """,
)

LIFETIME_COUNTS = f"""
SELECT cohort_month, (least(max(metric_date), {END} - 30) - cohort_date + 1)::INT AS lifetime_days,
    max(metric_date) <= {END} - 30 AS has_quit
FROM ({COHORT_MEMBERS}) JOIN ({ACTIVE_DAYS}) USING (account_id)
WHERE cohort_date <= {END} - 30 AND metric_date >= cohort_date
GROUP BY account_id, cohort_date, cohort_month
"""

PLAYER_SURVIVAL = with_tables(
    """
    SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY cohort_month ORDER BY lifetime_days) AS survival
    FROM ends
    """,
    ends=f"""
    SELECT cohort_month, lifetime_days,
        (sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_quit) AS churned, count(*) FILTER (NOT has_quit) AS censored
    FROM ({LIFETIME_COUNTS}) GROUP BY cohort_month, lifetime_days
    """,
)

PLAYER_COMEBACKS = with_tables(
    f"""
    SELECT date_trunc('week', metric_date)::DATE AS week_start, count(*) AS comebacks,
        median(days_away) AS median_days_away, count(*) FILTER (days_played > 1) AS stayed,
        count(*) FILTER (has_paid) AS paid, stayed / comebacks AS stay_rate
    FROM around WHERE is_active_today AND days_away >= 30 AND metric_date + 6 <= {END} GROUP BY week_start
    """,
    around=f"""
    SELECT *, metric_date - lag(IF(is_active_today, metric_date, NULL) IGNORE NULLS) OVER week_ahead - 1 AS days_away,
        sum(is_active_today::INT) OVER week_ahead AS days_played, bool_or(paid_today) OVER week_ahead AS has_paid
    FROM ({ACCOUNT_DAY_STATE})
    WINDOW week_ahead AS (
        PARTITION BY account_id ORDER BY metric_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING
    )
    """,
)

DAILY_VISITS = with_tables(
    """
    SELECT metric_date, active_users, starts, count(size) AS visits, count(*) FILTER (size > 1) AS reconnected_visits,
        coalesce(max(size), 0) AS most_starts, count(size) / active_users AS visits_per_user
    FROM days LEFT JOIN runs USING (metric_date) GROUP BY metric_date, active_users, starts
    """,
    ticks=f"""
    SELECT *, (session_start <= lag(session_start) OVER in_order + INTERVAL 30 MINUTES) IS NOT TRUE AS is_first
    FROM (SELECT DISTINCT account_id, session_start FROM ({DATE_WINDOW}) WHERE {IS_PLAYER})
    WINDOW in_order AS (PARTITION BY account_id ORDER BY session_start)
    """,
    days="""
    SELECT session_start::DATE AS metric_date, count(DISTINCT account_id) AS active_users, count(*) AS starts
    FROM ticks GROUP BY ALL
    """,
    runs="""
    SELECT min(session_start)::DATE AS metric_date, count(*) AS size
    FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY account_id ORDER BY session_start) AS visit FROM ticks)
    GROUP BY account_id, visit
    """,
)

RELEASE_IMPACT = with_tables(
    f"""
    SELECT release, measure, release_date,
        coalesce(sum(value) FILTER (NOT is_after), 0)::DECIMAL(18, 2) AS before_value,
        coalesce(sum(value) FILTER (is_after), 0)::DECIMAL(18, 2) AS after_value,
        after_value::DOUBLE / nullif(before_value, 0) AS ratio,
        release_date - 14 {IN_WINDOW} AND release_date + 13 {IN_WINDOW} AS is_complete
    FROM (SELECT *, unnest(['users', 'customers', 'payers', 'revenue', 'new_users']) AS measure FROM releases)
    LEFT JOIN figures USING (release, measure) GROUP BY release, measure, release_date
    """,
    releases=f"""
    SELECT split_part(h.value, '.', 1) || '.' || split_part(h.value, '.', 2) AS release,
        min(metric_date) AS release_date
    FROM (SELECT metric_date, unnest(headers) AS h FROM ({COUNTED_CHECKOUTS}) WHERE metric_date {IN_WINDOW})
    WHERE h.key = 'client_version' AND regexp_full_match(h.value, '[0-9]+[.][0-9]+[.][0-9]+') GROUP BY ALL
    """,
    figures=f"""
    SELECT release, metric_date >= release_date AS is_after,
        unnest(['users', 'customers', 'payers', 'revenue']) AS measure,
        unnest([
            count(DISTINCT account_id) FILTER (is_active_today),
            count(DISTINCT account_id) FILTER (is_active_customer_today),
            count(DISTINCT account_id) FILTER (paid_today),
            sum(daily_revenue)
        ]) AS value
    FROM releases JOIN ({ACCOUNT_DAY_STATE}) ON metric_date - release_date BETWEEN -14 AND 13 GROUP BY release, is_after
    UNION ALL SELECT release, first_login_dt >= release_date, 'new_users', count(*)
    FROM releases JOIN ({FIRST_LOGINS}) ON first_login_dt - release_date BETWEEN -14 AND 13 GROUP BY ALL
    """,
)
