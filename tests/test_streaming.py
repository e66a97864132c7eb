"""Tests that streaming output is independent of batch size, arrival order and failures between commits."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from playtally.jobs import account_days
from playtally.plans import kpis_sql, preparation_sql, quality_sql, streams_sql
from playtally.settings import DEFAULT_WINDOW
from playtally.sources.schemas import INGESTION_DATE_COLUMNS, SCHEMAS
from playtally.sources.stored_table import StoredTable
from playtally.sources.tables import Tables, get_table_path
from playtally.streaming.activity import AccountDays, PeriodActives, RegularStatus
from playtally.streaming.base import Feed
from playtally.streaming.payments import CheckoutIngest, CohortRollup, DailyRevenue
from playtally.streaming.provisional import ProvisionalKpis
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_max_partition_size,
    count_rows_per_write_task,
)
from tests.datasets import (
    PRICES,
    append_parquet_file,
    generate_edge_case_rows,
    make_checkout,
    make_date_range,
    session,
    write_tables,
)

DAYS = make_date_range(date(2024, 1, 29), 12)
PRICE = Decimal("4.99")
NUM_FILES = 5


@pytest.fixture
def run_in_pieces(spark, tmp_path, stop_before_commit):
    """Run a job on the edge-case logs one file at a time, injecting one failure before each of a batch's commits."""
    # Each input file spans about 500 days, and a single task would be slow to write the output files for all of them.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def run(job_type, commits_per_batch):
        rows_by_table = generate_edge_case_rows(seed=2)
        logs = {log: rows_by_table.pop(log) for log in ("sessions", "checkouts")}
        data_dir = write_tables(tmp_path / "in", **rows_by_table)

        def append_log_files(file_index):
            for log, log_rows in logs.items():
                append_parquet_file(data_dir, log, log_rows[file_index::NUM_FILES])

        def create_job(files_per_batch):
            return job_type(
                Feed(spark, data_dir, DEFAULT_WINDOW, files_per_batch=files_per_batch),
                f"{tmp_path}/out",
            )

        append_log_files(0)
        create_job(2).catch_up()
        for commit_number in range(1, commits_per_batch + 1):
            append_log_files(commit_number)
            stop_before_commit(commit_number)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                create_job(1).catch_up()
            create_job(1).catch_up()

        # Delete the last batch from Spark's commit log to simulate a crash just after the job's final commit.
        for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob(
            f"*{commits_per_batch}*"
        ):
            commit_file.unlink()
        for file_index in range(commits_per_batch + 1, NUM_FILES):
            append_log_files(file_index)
        job = create_job(1)
        job.catch_up()
        return job, data_dir

    return run


@pytest.mark.parametrize(
    "job_type, commits_per_batch, sql",
    [
        (DailyRevenue, 1, streams_sql.REVENUE_BY_PAYMENT_DAY),
        (CohortRollup, 2, kpis_sql.COHORT_ROLLUP),
        (AccountDays, 1, preparation_sql.ACCOUNT_DAY_STATE),
        (PeriodActives, 2, streams_sql.PERIOD_ACTIVES),
        (RegularStatus, 2, streams_sql.REGULAR_STATUS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_streaming_result_matches_batch_result(
    run_in_pieces, job_type, commits_per_batch, sql
):
    job, data_dir = run_in_pieces(job_type, commits_per_batch)
    assert_matches_sql(job.read(), data_dir, sql)


def test_ingest_writes_payments_and_rejections_exactly_once(run_in_pieces):
    job, data_dir = run_in_pieces(CheckoutIngest, 2)
    assert_matches_sql(job.read(), data_dir, streams_sql.DISTINCT_PAYMENTS)
    rejections_sql = f"""
    SELECT outcome AS reason, messages AS count FROM ({quality_sql.CHECKOUT_EXCLUSIONS})
    WHERE outcome != 'counted' AND messages > 0
    """
    assert_matches_sql(
        job.quarantine.read().groupBy("reason").count(), data_dir, rejections_sql
    )
    assert (
        job.quarantine.read()
        .filter("reason = 'test_provider' AND headers IS NULL")
        .isEmpty()
    )


def test_published_kpis_plus_corrections_match_final_totals(run_in_pieces):
    job, data_dir = run_in_pieces(ProvisionalKpis, 3)
    final_df = job.read().selectExpr(
        "metric_date",
        "CAST(revenue + late_revenue AS DECIMAL(18, 2)) AS daily_revenue",
        "transactions + late_transactions AS daily_transactions",
        "active_users + late_users AS daily_active_users",
    )
    assert_matches_sql(
        final_df,
        data_dir,
        f"SELECT {', '.join(final_df.columns)} FROM ({kpis_sql.DAILY_TOTALS})",
    )
    assert_same_rows(
        job.corrections.read().selectExpr("sum(revenue)"),
        job.read().selectExpr("sum(late_revenue)"),
    )


@pytest.mark.parametrize(
    "files, limits", [(3, {"files_per_batch": 1}), (5, {"bytes_per_batch": 1})]
)
def test_days_stay_open_until_backlog_is_processed(spark, tmp_path, files, limits):
    rows_by_table = generate_edge_case_rows(seed=files, first=DAYS[0], days=45)
    logs = {log: rows_by_table.pop(log) for log in INGESTION_DATE_COLUMNS}
    data_dir = write_tables(tmp_path / "in", **rows_by_table)
    for log, shuffled_rows in logs.items():
        for file_index in range(files):
            append_parquet_file(data_dir, log, shuffled_rows[file_index::files])
    job = ProvisionalKpis(
        Feed(spark, data_dir, DEFAULT_WINDOW, **limits), f"{tmp_path}/out"
    )
    assert_matches_sql(job.catch_up(), data_dir, streams_sql.PROVISIONAL_KPIS)


@pytest.fixture
def after_landing(spark, tmp_path):
    """Append one file to each given log, run a job on all available input, and return the job."""
    accounts = [(1, True, date(2024, 1, 1)), (2, True, DAYS[0])]
    data_dir = write_tables(tmp_path / "in", accounts=accounts, credit_prices=PRICES)

    def append_and_run(job_type, **logs):
        for log, rows in logs.items():
            append_parquet_file(data_dir, log, rows)
        job = job_type(Feed(spark, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out")
        job.catch_up()
        return job

    return append_and_run


def test_day_closes_after_both_logs_advance_and_tracks_late_data_separately(
    after_landing,
):
    def run_and_get_first_day(**logs):
        return (
            after_landing(ProvisionalKpis, **logs)
            .read()
            .orderBy("metric_date")
            .first()[1:]
        )

    day, later_day = DAYS[0], DAYS[3]
    assert run_and_get_first_day(
        sessions=[session(1, day)], checkouts=[make_checkout(1, day)]
    ) == ("provisional", 1, PRICE, 1, 0, 0, 0)
    assert run_and_get_first_day(sessions=[session(1, later_day)]) == (
        "provisional",
        1,
        PRICE,
        1,
        0,
        0,
        0,
    )
    on_time_checkout = make_checkout(2, day, event_date=DAYS[2])
    assert run_and_get_first_day(
        checkouts=[on_time_checkout, make_checkout(1, later_day)]
    ) == ("closed", 1, 2 * PRICE, 2, 0, 0, 0)
    late_events = {
        "sessions": [session(1, day), session(2, day)],
        "checkouts": [make_checkout(2, day)],
    }
    assert run_and_get_first_day(**late_events) == (
        "closed",
        1,
        2 * PRICE,
        2,
        1,
        PRICE,
        1,
    )


def test_late_session_can_backdate_first_regular_date(after_landing):
    sessions_with_gaps = [session(1, day) for day in DAYS if day not in DAYS[2:4]]
    assert (
        after_landing(RegularStatus, sessions=sessions_with_gaps)
        .read()
        .first()
        .first_regular
        == DAYS[9]
    )
    assert (
        after_landing(RegularStatus, sessions=[session(1, DAYS[2])])
        .read()
        .first()
        .first_regular
        == DAYS[6]
    )


def test_regular_status_expires_without_new_input(spark, tmp_path, monkeypatch):
    rows_by_table = {
        "accounts": [(1, True, DAYS[0])],
        "sessions": [session(1, day) for day in DAYS[:7]],
    }
    open_ended_source = Feed(
        spark,
        write_tables(tmp_path / "in", **rows_by_table),
        DEFAULT_WINDOW.ending(date.max),
    )
    job = RegularStatus(open_ended_source, f"{tmp_path}/out")
    job.catch_up()
    for today, is_regular in ((DAYS[6], True), (DAYS[7], False)):
        monkeypatch.setattr(
            "playtally.streaming.activity.utc_today", lambda today=today: today
        )
        assert_same_rows(job.read(), [(1, 7, DAYS[6], DAYS[6], is_regular)])


def test_batch_recomputes_week_spanning_month_boundary(after_landing):
    after_landing(
        PeriodActives, sessions=[session(1, DAYS[0]), session(1, date(2023, 12, 31))]
    )
    job = after_landing(PeriodActives, sessions=[session(2, DAYS[3])])
    expected_changes = [
        ("day", DAYS[3], 1, 0),
        ("week", DAYS[0], 2, 0),
        ("month", DAYS[3], 1, 0),
    ]
    assert_same_rows(job.periods.last_written(), expected_changes)


def test_running_stream_picks_up_new_accounts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", credit_prices=PRICES)
    job = CheckoutIngest(Feed(spark, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out")
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(data_dir, "accounts", [(1, True, DAYS[0])])
        append_parquet_file(data_dir, "checkouts", [make_checkout(1, DAYS[0])])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("account_id", "amount"), [(1, PRICE)])


@pytest.mark.parametrize(
    "job_type, column",
    [
        (DailyRevenue, "daily_revenue"),
        (CohortRollup, "cohort_d7_revenue"),
        (ProvisionalKpis, "revenue"),
    ],
)
def test_running_stream_picks_up_new_credit_prices(spark, tmp_path, job_type, column):
    data_dir = write_tables(
        tmp_path / "in", accounts=[(1, True, DAYS[0])], credit_prices=PRICES
    )
    job = job_type(Feed(spark, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out")
    query = job.start(every="200 milliseconds")
    try:
        append_parquet_file(data_dir, "credit_prices", [(2000, Decimal("19.99"))])
        append_parquet_file(data_dir, "checkouts", [make_checkout(1, DAYS[0], 2000)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select(column), [(Decimal("19.99"),)])


@pytest.mark.parametrize(
    "job_type, periods",
    [
        (AccountDays, {"day=2024-03-10"}),
        (CheckoutIngest, {"day=2024-03-10"}),
        (
            RegularStatus,
            {
                "month=2024-02-01",
                "month=2024-03-01",
                "month=2024-04-01",
                "month=1970-01-01",
            },
        ),
    ],
)
def test_single_day_batch_scans_only_relevant_partitions(
    after_landing, monkeypatch, job_type, periods
):
    days = [date(2024, month, day) for month in range(1, 7) for day in (10, 11)]
    job = after_landing(
        job_type,
        sessions=[session(1, d) for d in days],
        checkouts=[make_checkout(1, d) for d in days],
    )
    append_parquet_file(job.feed.data_dir, "sessions", [session(2, days[4])])
    append_parquet_file(job.feed.data_dir, "checkouts", [make_checkout(2, days[4])])
    original_scan = StoredTable._scan
    scanned_paths = []
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    job.start().awaitTermination()
    assert {path.rpartition("stored_")[2] for path in scanned_paths} == periods


def test_backlog_write_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(account_days, "DAYS_PER_TASK", 600)
    accounts = [(account_id, True, DAYS[0]) for account_id in range(1000)]
    sessions = [
        session(account_id, day) for account_id in range(1000) for day in DAYS[:3]
    ]
    data_dir = write_tables(tmp_path / "in", accounts=accounts, sessions=sessions)
    account_days_df = AccountDays(
        Feed(spark, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out"
    ).catch_up()
    assert max(count_rows_per_write_task(account_days_df)) <= 750
    assert_matches_sql(account_days_df, data_dir, preparation_sql.ACCOUNT_DAY_STATE)


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return a SparkSession with two shuffle partitions, where a few thousand log rows count as a backlog."""
    monkeypatch.setattr("playtally.session.BATCH_BYTES_PER_PARTITION", 1024)
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return spark


def test_partition_size_stays_bounded_as_backlog_grows(
    narrow_session, tmp_path, monkeypatch
):
    add_partition_sizes = []
    original_add = account_days.AccountDayTable.add
    write_partition_sizes = []
    original_write_layer = StoredTable._write_layer

    def track_max_partition_size(method, sizes):
        return lambda table, df, *args: sizes.append(
            get_max_partition_size(df)
        ) or method(table, df, *args)

    monkeypatch.setattr(account_days, "DAYS_PER_TASK", 600)
    monkeypatch.setattr(
        account_days.AccountDayTable,
        "add",
        track_max_partition_size(original_add, add_partition_sizes),
    )
    monkeypatch.setattr(
        StoredTable,
        "_write_layer",
        track_max_partition_size(original_write_layer, write_partition_sizes),
    )
    data_dir = write_tables(
        tmp_path / "in",
        accounts=[(account_id, True, DAYS[0]) for account_id in range(4000)],
    )
    for num_accounts in (1000, 4000):
        append_parquet_file(
            data_dir,
            "sessions",
            [
                session(account_id, day)
                for account_id in range(num_accounts)
                for day in DAYS[:3]
            ],
        )
        job = AccountDays(
            Feed(narrow_session, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out"
        )
        assert_matches_sql(job.catch_up(), data_dir, preparation_sql.ACCOUNT_DAY_STATE)
    assert len(add_partition_sizes) == len(write_partition_sizes) == 2
    assert max(add_partition_sizes) <= 300 and max(write_partition_sizes) <= 750


def test_shuffle_partitions_are_set_per_batch_without_changing_session_conf(
    narrow_session, tmp_path
):
    partition_counts = []

    class PartitionRecordingJob(AccountDays):
        def apply(self, batch_df, batch_id):
            partition_counts.append(
                int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )

    data_dir = write_tables(tmp_path / "in")
    original_conf = narrow_session.conf.getAll
    query = PartitionRecordingJob(
        Feed(narrow_session, data_dir, DEFAULT_WINDOW), f"{tmp_path}/out"
    ).start(every="200 milliseconds")
    try:
        for num_accounts in (4000, 1):
            append_parquet_file(
                data_dir,
                "sessions",
                [session(account_id, DAYS[0]) for account_id in range(num_accounts)],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert partition_counts[-2] > 10 and partition_counts[-1] == 2
    assert narrow_session.conf.getAll == original_conf


def test_supports_logs_partitioned_by_ingestion_date(spark, tmp_path):
    unpartitioned_dir = write_tables(
        tmp_path / "plain", **generate_edge_case_rows(seed=4, first=DAYS[0], days=45)
    )
    tables = Tables.from_files(spark, unpartitioned_dir)
    for table in SCHEMAS:
        tables[table].write.parquet(
            get_table_path(f"{tmp_path}/in", table),
            partitionBy=INGESTION_DATE_COLUMNS.get(table),
        )
    source = Feed(spark, f"{tmp_path}/in", DEFAULT_WINDOW)
    assert_matches_sql(
        ProvisionalKpis(source, f"{tmp_path}/out").catch_up(),
        unpartitioned_dir,
        streams_sql.PROVISIONAL_KPIS,
    )
    assert_matches_sql(
        source.snapshot().daily_totals(), unpartitioned_dir, kpis_sql.DAILY_TOTALS
    )
