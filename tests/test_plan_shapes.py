"""Tests for the physical plan properties that determine whether a query scales on a large cluster.

Automatic broadcast joins are disabled to mimic production-sized account tables, and one account is a hot key in
both the session and checkout logs.
"""

import re
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import DataFrame

from playtally import Tables, Telemetry
from playtally.functions import joins
from playtally.operators import visits
from playtally.plans import preparation, quality, quality_sql, streams, streams_sql
from playtally.queries import get_builtin_queries
from playtally.session import tune_shuffle_partitions
from playtally.settings import DEFAULT_WINDOW
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_plan_text,
    get_max_partition_size,
)
from tests.datasets import (
    generate_edge_case_rows,
    make_checkout,
    make_date_range,
    to_epoch_millis,
    write_tables,
)

SKEWED_ROW_COUNT = 60_000
MAX_COMPILED_METHOD_BYTES = 8000
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* NULLS (FIRST|LAST))"
)

# These queries shuffle individual payments or sessions, using a key that spreads one account's rows across all tasks.
ROW_LEVEL_QUERIES = {
    "duplicate_checkout_impact",
    "purchase_attempt_outcomes",
    "net_revenue",
    "daily_visits",
}
PYTHON_UDF_QUERIES = {"retention_curve_fit", "arpmac_interval"}
# kpi_restatement compares runs with different checkout windows; release_impact finds release dates in a first pass.
CHECKOUT_SCANS = {"kpi_restatement": 2, "release_impact": 2}

LAZY_QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if "output_dir" not in query.__annotations__
    and name not in ("daily_kpis", "publish_views")
}


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    rows = generate_edge_case_rows(seed=3, accounts=20)
    day = date(2024, 3, 4)
    rows["accounts"].append((99, True, day))
    rows["sessions"] += [
        (99, datetime(2024, 3, 4) + timedelta(seconds=offset), day)
        for offset in range(SKEWED_ROW_COUNT)
    ]
    rows["checkouts"] += [
        make_checkout(99, day, event_timestamp=to_epoch_millis(day) + offset)
        for offset in range(SKEWED_ROW_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("flooded"), **rows)


def get_shuffle_row_counts(executed_df: DataFrame) -> list[float]:
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
        get_plan_text(executed_df, "formatted"),
    )
    return list(map(float, row_counts))


def get_max_shuffle_rows(executed_df: DataFrame) -> float:
    return max(get_shuffle_row_counts(executed_df), default=0)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan(cluster, flooded_dir, overlapped, name):
    def execute_query(name):
        result = LAZY_QUERIES[name](cluster, flooded_dir)
        result.collect()
        return result

    result = overlapped(execute_query)
    plan = get_plan_text(result, "simple")

    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert ("Pandas" in plan) == (name in PYTHON_UDF_QUERIES)
    assert len(re.findall(r"FileScan.*sessions\.parquet", plan)) <= 1
    assert len(re.findall(r"FileScan.*checkouts\.parquet", plan)) <= CHECKOUT_SCANS.get(
        name, 1
    )
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan)

    assert (get_max_shuffle_rows(result) >= SKEWED_ROW_COUNT / 4) == (
        name in ROW_LEVEL_QUERIES
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_plan_text(result, "codegen")
    )
    assert max(map(int, method_sizes), default=0) < MAX_COMPILED_METHOD_BYTES


def test_visits_shuffle_and_sort_unskewed_session_starts_once(cluster, tmp_path):
    days = make_date_range(date(2024, 3, 4), 10)
    sessions = [
        (account, datetime.combine(day, time(12)), day)
        for account in range(100)
        for day in days
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[(account, True, days[0]) for account in range(100)],
        sessions=sessions,
    )
    result = LAZY_QUERIES["daily_visits"](cluster, data_dir)
    assert_same_rows(result, [(day, 100, 100, 100, 0, 1, 1.0) for day in days])
    assert get_shuffle_row_counts(result).count(len(sessions)) == 1
    # One sort for the session starts, shared by the window functions and the join, and one for the players.
    assert get_plan_text(result, "simple").count(" Sort [") == 2


def test_visits_split_and_preaggregate_skewed_day_before_account_shuffle(
    spark, flooded_dir, monkeypatch
):
    session = spark.newSession()
    max_partition_sizes = []
    original_subtotals = visits._subtotals
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def subtotals_spy(starts, slot):
        max_partition_sizes.append(get_max_partition_size(starts))
        return original_subtotals(starts, slot)

    monkeypatch.setattr(visits, "_subtotals", subtotals_spy)
    result = LAZY_QUERIES["daily_visits"](session, flooded_dir)
    result.collect()
    assert (
        sum(
            row_count >= SKEWED_ROW_COUNT / 4
            for row_count in get_shuffle_row_counts(result)
        )
        == 1
    )
    assert re.search(
        r"Exchange hashpartitioning\(account_id#\w+, part#",
        get_plan_text(result, "simple"),
    )
    assert max(max_partition_sizes) < SKEWED_ROW_COUNT / 2


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, flooded_dir):
    plan = get_plan_text(
        Telemetry.read(cluster, flooded_dir, DEFAULT_WINDOW).daily_kpis(), "simple"
    )
    assert "GreaterThanOrEqual(session_start,2023-08-10" in plan
    assert "LessThanOrEqual(session_start,2025-01-15T23:59:59.999999)" in plan
    assert (
        "LessThanOrEqual(event_date,2025-01-15)" in plan and "In(request_state" in plan
    )
    assert "load_date" not in plan


@pytest.mark.parametrize("name", ["latest_arpmac", "run_rate_grid"])
def test_sessions_before_last_payment_month_are_filtered_at_scan(
    cluster, flooded_dir, name
):
    plan = get_plan_text(LAZY_QUERIES[name](cluster, flooded_dir), "simple")
    assert re.search(
        r"FileScan.*DataFilters: .*session_start#\d+ >= \w*Subquery.*sessions\.parquet",
        plan,
    )


@pytest.mark.parametrize(
    "bytes_per_partition, given, expected",
    [(2**30, None, None), (1, None, "500"), (1, "9", "9")],
)
def test_initial_shuffle_partitions_scale_with_log_size(
    spark, flooded_dir, monkeypatch, bytes_per_partition, given, expected
):
    monkeypatch.setattr(
        "playtally.session.LOG_BYTES_PER_PARTITION", bytes_per_partition
    )
    monkeypatch.setattr("playtally.session.MOST_PARTITIONS", 500)
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if given:
        session.conf.set(conf_key, given)
    tune_shuffle_partitions(session, Tables.from_files(session, flooded_dir))
    assert session.conf.get(conf_key, None) == expected


@pytest.mark.parametrize("name", ["top_spenders", "heavy_accounts_approx"])
def test_top_n_queries_apply_partial_limit_before_shuffle(cluster, flooded_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_plan_text(LAZY_QUERIES[name](cluster, flooded_dir), "simple"),
    )


@pytest.mark.parametrize(
    "limit_bytes", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["by size", "by count"]
)
def test_small_lookup_is_broadcast(cluster, flooded_dir, monkeypatch, limit_bytes):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    plan = get_plan_text(preparation.priced_checkouts(cluster, flooded_dir), "simple")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


class TestLookupsTooLargeToBroadcast:
    @pytest.fixture(autouse=True)
    def _nothing_is_small(self, monkeypatch):
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", -1)
        monkeypatch.setattr(joins, "HOT_KEYS", 3)

    @pytest.mark.parametrize("flooding_key", ["7", "NULL"])
    def test_hot_key_rows_are_not_shuffled(self, cluster, flooding_key):
        skewed_df = cluster.range(SKEWED_ROW_COUNT).selectExpr(
            f"IF(id < 1000, id, {flooding_key}) AS key"
        )
        lookup_df = cluster.range(0, 1000, 7).selectExpr("id AS key", "-id AS value")
        joined_df = joins.join_lookup(skewed_df, lookup_df, "key")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        assert get_max_shuffle_rows(joined_df) < 2000

    @pytest.mark.parametrize(
        "query, sql",
        [
            (quality.checkout_exclusion_audit, quality_sql.CHECKOUT_EXCLUSIONS),
            (quality.input_validation, quality_sql.INPUT_VALIDATION),
            (streams.stream_checkout_ingest, streams_sql.DISTINCT_PAYMENTS),
            (streams.stream_daily_revenue, streams_sql.REVENUE_BY_PAYMENT_DAY),
        ],
        ids=lambda value: getattr(value, "__name__", ""),
    )
    def test_results_match_reference_sql(self, cluster, flooded_dir, query, sql):
        assert_matches_sql(query(cluster, flooded_dir), flooded_dir, sql)
