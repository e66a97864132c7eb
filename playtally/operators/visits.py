"""Gap-based sessionization: group an account's closely spaced session starts, such as reconnects, into visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import count_where, exprs, safe_divide
from playtally.functions.joins import HOT_KEYS
from playtally.operators.accounts import filter_to_players

# An account with more sessions than this is treated as skewed and salted into buckets of about this size.
SESSIONS_PER_PART = 10_000


def daily_visits(
    dated_sessions: DataFrame, players: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Count active players, distinct session starts and visits per day. A visit counts on the day it begins.

    Sessions are shuffled once, by account and salt (`part`). Non-skewed accounts have salt 0, so their visits
    aggregate directly into daily totals. Skewed accounts are salted by time slots of `gap_minutes`. All starts in a
    slot belong to the same visit, so only one row per slot reaches the merge stage: by default, 48 a day for an
    account in a reconnect loop.

    `dated_sessions` is the output of `filter_sessions_in_window`. It is scanned twice, the first time eagerly during
    this call to detect skewed accounts.
    """
    skewed_accounts = _find_skewed_accounts(dated_sessions)
    slot = f"(hour(last_start) * 60 + minute(last_start)) DIV {gap_minutes}"
    salt_expr = f"IF(parts IS NULL, 0, 1 + pmod(hash(metric_date, {slot}), parts))"
    salted_starts = (
        dated_sessions.selectExpr(
            "account_id", "session_start AS last_start", "metric_date"
        )
        .join(F.broadcast(skewed_accounts), "account_id", "left")
        .selectExpr("*", f"{salt_expr} AS part")
    )
    # Apply the window functions first so that the join can reuse their sort order.
    flagged_starts = _flag_visit_starts(
        salted_starts, "account_id, part", "last_start", "dense_rank()", gap_minutes
    )
    subtotals = _subtotals(
        flagged_starts.join(
            _build_salted_player_keys(players, skewed_accounts), ["account_id", "part"]
        ),
        slot,
    )
    return (
        _flag_visit_starts(
            subtotals, "busy_account", "first_start", "sum(starts)", gap_minutes
        )
        .groupBy("metric_date")
        .agg(
            *exprs(
                "sum(IF(busy_account IS NULL, active_users, int(opens_day))) AS active_users",
                "sum(starts) AS starts",
                "sum(IF(busy_account IS NULL, visits, int(opens_visit))) AS visits",
                "sum(IF(busy_account IS NULL, reconnected_visits, int(visit_starts > 1))) AS reconnected_visits",
                "max(IF(busy_account IS NULL, most_starts, visit_starts)) AS most_starts",
            )
        )
        .selectExpr("*", f"{safe_divide('visits', 'active_users')} AS visits_per_user")
    )


def _find_skewed_accounts(dated_sessions: DataFrame) -> DataFrame:
    """Return (account_id, parts) for up to `HOT_KEYS` skewed accounts. This affects partitioning only, never results.

    Detection uses a fixed-size top-k sketch, and any account it misses has less than 0.1% of the log's rows.
    The estimates are non-deterministic, so they are collected to ensure both sides of a join see the same values.
    """
    top_accounts = dated_sessions.agg(
        F.expr(f"approx_top_k(account_id, {HOT_KEYS}, {HOT_KEYS}) AS accounts")
    )
    skewed_accounts = (
        top_accounts.selectExpr("inline(accounts) AS (account_id, sessions)")
        .filter(f"sessions > {SESSIONS_PER_PART}")
        .selectExpr("account_id", f"int(ceil(sessions / {SESSIONS_PER_PART})) AS parts")
    )
    return dated_sessions.sparkSession.createDataFrame(
        skewed_accounts.toArrow(), skewed_accounts.schema
    )


def _build_salted_player_keys(
    players: DataFrame, skewed_accounts: DataFrame
) -> DataFrame:
    """Return the distinct (account_id, part) join keys that a player's sessions can have."""
    salted_keys = filter_to_players(skewed_accounts, players).selectExpr(
        "account_id", "explode(sequence(1, parts)) AS part"
    )
    return (
        players.selectExpr("account_id", "0 AS part")
        .unionByName(salted_keys)
        .distinct()
    )


def _flag_visit_starts(
    intervals: DataFrame,
    partition_keys: str,
    first_start_col: str,
    start_count_expr: str,
    gap_minutes: int,
) -> DataFrame:
    """Flag the intervals, from `first_start_col` to last_start, that begin a day or a visit per `partition_keys`.

    `start_count_expr` is a window function that counts distinct starts. The first interval of each visit gets
    visit_starts: the number of starts from that interval onward, minus those from the next visit onward.
    """
    desc_window_spec = f"PARTITION BY {partition_keys} ORDER BY last_start DESC"
    later_rows_spec = (
        f"{desc_window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    later_visit_starts_expr = (
        f"coalesce(max(IF(opens_visit, starts_onward, 0)) OVER ({later_rows_spec}), 0)"
    )
    return (
        intervals.selectExpr(
            "*",
            f"lead(last_start) OVER ({desc_window_spec}) AS start_before",
            f"{start_count_expr} OVER ({desc_window_spec} ROWS UNBOUNDED PRECEDING) AS starts_onward",
        )
        .selectExpr(
            "*",
            f"({first_start_col} <= start_before + INTERVAL {gap_minutes} MINUTES) IS NOT TRUE AS opens_visit",
            "(start_before >= metric_date) IS NOT TRUE AS opens_day",
        )
        .selectExpr(
            "*",
            f"IF(opens_visit, starts_onward - {later_visit_starts_expr}, 0) AS visit_starts",
        )
    )


def _subtotals(marked: DataFrame, slot: str) -> DataFrame:
    """Aggregate to one row per day for all non-skewed accounts (null busy_account), and one per skewed account and slot.

    For slot rows, `starts` is the only final count, because adjacent slots can be in other salt buckets.
    """
    group_keys = (
        "metric_date",
        "IF(part > 0, account_id, NULL) AS busy_account",
        f"IF(part > 0, {slot}, NULL) AS slot",
    )
    return marked.groupBy(*exprs(*group_keys)).agg(
        *exprs(
            f"{count_where('opens_day')} AS active_users",
            f"{count_where('NOT last_start <=> start_before')} AS starts",
            f"{count_where('opens_visit')} AS visits",
            f"{count_where('visit_starts > 1')} AS reconnected_visits",
            "max(visit_starts) AS most_starts",
            "min(last_start) AS first_start",
            "max(last_start) AS last_start",
        )
    )
