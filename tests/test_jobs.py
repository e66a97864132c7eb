"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

from playtally import ReportingWindow, Tables, Telemetry, cli
from playtally.jobs import account_days, quarantine, report_run
from playtally.jobs.account_days import AccountDayTable
from playtally.jobs.backfill import KpiBackfill
from playtally.jobs.refresh import DailyKpiTable
from playtally.operators import validation
from playtally.plans import (
    charts_sql,
    incremental,
    kpis_sql,
    preparation_sql,
    quality_sql,
)
from playtally.settings import DEFAULT_WINDOW, utc_today
from playtally.sources.schemas import SCHEMAS, SchemaError
from playtally.sources.storage import SettingsChangedError, stored
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    get_parquet_mtimes,
    get_plan_text,
    count_rows_per_write_task,
)
from tests.datasets import (
    PRICES,
    append_parquet_file,
    make_checkout,
    make_date_range,
    session,
    write_tables,
)

MON, TUE, WED = make_date_range(date(2024, 1, 1), 3)
REFERENCE_SQL_BY_OUTPUT = {
    "daily_kpis": kpis_sql.DAILY_KPIS,
    "summary_kpis": kpis_sql.SUMMARY_KPIS,
    "retention_series": charts_sql.RETENTION_SERIES,
    "conversion_report": charts_sql.CONVERSION_REPORT,
    "cohort_conversion": charts_sql.COHORT_CONVERSION,
    "customer_share": charts_sql.CUSTOMER_SHARE,
    "purchase_rate": charts_sql.PURCHASE_RATE,
    "run_rate_grid": charts_sql.RUN_RATE_GRID,
    "export_csv": kpis_sql.SUMMARY_KPIS,
}


@pytest.fixture
def game(spark, awkward_dir):
    return Telemetry.read(spark, awkward_dir, DEFAULT_WINDOW)


def test_report_run_replaces_previous_output_only_on_success(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    today, output_dir = utc_today(), f"{tmp_path}/out"
    sessions_from_today = [session(1, day) for day in make_date_range(today, 9)[::4]]
    recent_dir = write_tables(
        tmp_path, accounts=[(1, True, MON)], sessions=sessions_from_today
    )
    assert index_by_key(report_run.run_reports(spark, recent_dir, output_dir), 1)[
        "daily_kpis",
    ] == (1, today, today)

    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        report_run.run_reports(spark, awkward_dir, output_dir, end=DEFAULT_WINDOW.end)
    assert report_run.read_output(spark, output_dir, "export_csv").count() == 1

    report_run.run_reports(spark, awkward_dir, output_dir, end=DEFAULT_WINDOW.end)
    for name, sql in REFERENCE_SQL_BY_OUTPUT.items():
        output_df = report_run.read_output(spark, output_dir, name)
        assert_matches_sql(output_df, awkward_dir, sql)
        if name == "export_csv":
            assert (
                spark.read.csv(
                    f"{output_dir}/latest/summary_kpis.csv", header=True
                ).count()
                == output_df.count()
            )
        else:
            assert_same_rows(
                spark.read.parquet(f"{output_dir}/latest/{name}.parquet"), output_df
            )


def test_report_run_fails_on_missing_column(spark, game, tmp_path):
    for table in SCHEMAS:
        game.tables[table].drop("provider").write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(SchemaError, match="provider is missing"):
        report_run.run_reports(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_duplicate_keys_fail_validation_after_violations_are_written(spark, tmp_path):
    accounts = [(1, True, MON), (1, True, MON), (1, True, TUE), (2, True, MON)]
    data_dir = write_tables(
        tmp_path / "in",
        accounts=accounts,
        sessions=[session(9, MON)] * 3,
        credit_prices=PRICES,
    )
    input_mtimes = get_parquet_mtimes(data_dir)
    with pytest.raises(quarantine.RepeatedKeyError, match="accounts") as exc_info:
        quarantine.validate_inputs(spark, data_dir, f"{tmp_path}/out")

    assert_same_rows(
        exc_info.value.report.filter("bad_rows > 0"),
        [
            ("accounts", "repeated_key", 4, 2),
            ("sessions", "repeated_row", 3, 2),
            ("sessions", "unknown_account", 3, 3),
        ],
    )
    (orphan_row,) = (
        quarantine.read_quarantine(spark, f"{tmp_path}/out")
        .filter("rule = 'unknown_account'")
        .collect()
    )
    assert json.loads(orphan_row.record) == {
        "account_id": 9,
        "session_start": "2024-01-01T12:00:00.000000",
        "load_date": "2024-01-01",
    }
    assert get_parquet_mtimes(data_dir) == input_mtimes


def test_audit_quarantines_excluded_messages_with_all_columns(spark, tmp_path):
    failed = make_checkout(1, MON, request_state="FAILED")
    orphan = make_checkout(9, MON)
    rows = {
        "accounts": [(1, True, MON)],
        "checkouts": [make_checkout(1, MON), failed, failed, orphan],
    }
    game = Telemetry.read(spark, write_tables(tmp_path / "in", **rows), DEFAULT_WINDOW)
    assert quarantine.audit_checkouts(game, f"{tmp_path}/out").selectExpr(
        "sum(messages)"
    ).first() == (4,)

    def to_expected_row(message):
        return (*message[:-1], list(message[-1]))

    assert_same_rows(
        quarantine.read_quarantine(spark, f"{tmp_path}/out").select(
            *SCHEMAS["checkouts"].names, "outcome"
        ),
        [(*to_expected_row(failed), "not_successful")] * 2
        + [(*to_expected_row(orphan), "not_a_player")],
    )


def test_late_batch_rewrites_only_affected_account_days(spark, tmp_path):
    june = date(2024, 6, 1)
    rows = {
        "accounts": [(1, True, MON), (2, True, MON)],
        "sessions": [session(1, MON), session(2, MON), session(1, TUE)],
        "checkouts": [make_checkout(1, MON, event_date=june)],
    }
    game = Telemetry.read(
        spark,
        write_tables(tmp_path / "in", credit_prices=PRICES, **rows),
        DEFAULT_WINDOW,
    )
    table = AccountDayTable(spark, f"{tmp_path}/out")
    table.add(game.landed(through=WED).ledger, 1)
    table.add(game.landed(after=WED).ledger, 2)
    columns = (
        "metric_date",
        "account_id",
        "is_active_today",
        "paid_today",
        "last_batch",
    )
    assert_same_rows(table.last_written().select(*columns), [(MON, 1, True, True, 2)])
    assert table.read().count() == 3


def test_upsert_reads_account_tables_once_across_batches(spark, tmp_path):
    rows = {
        "accounts": [(1, True, MON), (2, None, None), (3, False, MON)],
        "lifetime_revenue": [(1, TUE), (2, None)],
        "sessions": [
            session(account, day)
            for account in (1, 2, 3, None)
            for day in (MON, TUE, WED)
        ],
        "checkouts": [make_checkout(1, MON, event_date=WED)] * 2,
    }
    data_dir = write_tables(tmp_path / "in", credit_prices=PRICES, **rows)
    tables = Tables.from_files(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    names = ("accounts", "lifetime_revenue")
    instrumented = tables.replace(
        **{
            name: tables[name].mapInArrow(count_rows, tables[name].schema)
            for name in names
        }
    )
    result_df = incremental.account_days_upsert(
        spark, instrumented, output_dir=f"{tmp_path}/out", cuts=(MON, TUE)
    )
    assert_matches_sql(
        result_df.drop("last_batch"), data_dir, preparation_sql.ACCOUNT_DAY_STATE
    )
    assert rows_read.value == sum(len(rows[name]) for name in names)
    assert not Telemetry(
        instrumented, DEFAULT_WINDOW
    ).lifetime_dates.storageLevel.useMemory


def test_skewed_month_is_written_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(account_days, "DAYS_PER_TASK", 600)
    accounts = [(account, True, MON) for account in range(1000)]
    june = date(2024, 6, 1)
    sessions = [
        session(account, day) for account in range(1000) for day in (MON, TUE, WED)
    ]
    sessions += [session(account, june) for account in range(20)]
    data_dir = write_tables(tmp_path / "in", accounts=accounts, sessions=sessions)
    table = AccountDayTable(spark, f"{tmp_path}/out")
    table.add(Telemetry.read(spark, data_dir, DEFAULT_WINDOW).ledger, 1)
    assert max(count_rows_per_write_task(table.read())) <= 750
    assert count_rows_per_write_task(table.read([june])) == [20]
    assert_matches_sql(
        table.read().drop("last_batch"), data_dir, preparation_sql.ACCOUNT_DAY_STATE
    )


def test_merged_batch_writes_one_file_per_day_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    accounts = [(account, True, MON) for account in range(100)]
    sessions = [
        session(account, day) for account in range(100) for day in (MON, TUE, WED)
    ]
    data_dir = write_tables(tmp_path / "in", accounts=accounts, sessions=sessions)
    table = AccountDayTable(spark, f"{tmp_path}/out")
    for batch_id in (1, 2):
        table.add(Telemetry.read(spark, data_dir, DEFAULT_WINDOW).ledger, batch_id)
    assert len(table.last_written().inputFiles()) == 3
    assert_matches_sql(
        table.read().drop("last_batch"), data_dir, preparation_sql.ACCOUNT_DAY_STATE
    )


@pytest.mark.parametrize("stopped_commit", [1, 2, 3])
def test_interrupted_refresh_preserves_previous_table_version(
    spark, game, awkward_dir, tmp_path, stop_before_commit, stopped_commit
):
    table = DailyKpiTable(spark, str(tmp_path))
    table.refresh(game.as_of(DEFAULT_WINDOW.days_before_end(40)))
    stop_before_commit(stopped_commit)
    with pytest.raises(InterruptedError):
        table.refresh(game)
    assert_matches_sql(
        table.read().drop("merge_action", "run_date"),
        awkward_dir,
        quality_sql.build_daily_kpis_as_of_query(40),
    )

    table.refresh(game)
    assert_matches_sql(
        table.read().drop("merge_action", "run_date"), awkward_dir, kpis_sql.DAILY_KPIS
    )


def test_refresh_includes_late_rows_and_corrected_accounts(spark, tmp_path):
    clock_skewed_session = session(1, WED, landed=MON)
    sessions = [session(1, MON), session(1, TUE), session(3, TUE), clock_skewed_session]
    data_dir = write_tables(
        tmp_path / "in", accounts=[(1, True, None), (2, True, None)], sessions=sessions
    )
    table = DailyKpiTable(spark, f"{tmp_path}/out")

    def run_refresh(start, end):
        table.refresh(Telemetry.read(spark, data_dir, ReportingWindow(start, end)))
        return table.read().select(
            "metric_date", "daily_active_users", "merge_action", "run_date"
        )

    assert_same_rows(
        run_refresh(MON, TUE), [(MON, 1, "inserted", TUE), (TUE, 1, "inserted", TUE)]
    )
    assert_same_rows(
        run_refresh(MON, TUE), [(MON, 1, "unchanged", TUE), (TUE, 1, "unchanged", TUE)]
    )
    assert table.recomputed_accounts().isEmpty()
    append_parquet_file(data_dir, "sessions", [session(2, MON, landed=TUE)])
    append_parquet_file(data_dir, "accounts", [(3, True, None)])
    assert_same_rows(
        run_refresh(MON, WED),
        [(MON, 2, "updated", WED), (TUE, 2, "updated", WED), (WED, 1, "inserted", WED)],
    )
    with pytest.raises(SettingsChangedError, match="start 2024-01-01, not 2024-01-02"):
        run_refresh(TUE, WED)


def test_refresh_recomputes_only_late_account_and_excludes_reflagged_account(
    spark, tmp_path
):
    accounts = [(n, True, MON) for n in range(5)]
    sessions = [session(n, TUE) for n in range(5)]
    table = DailyKpiTable(spark, f"{tmp_path}/out")

    def run_refresh(subdir, **rows):
        table.refresh(
            Telemetry.read(
                spark,
                write_tables(tmp_path / subdir, **rows),
                ReportingWindow(MON, WED),
            )
        )
        return table.read().select("metric_date", "daily_active_users", "new_users")

    run_refresh("first", accounts=accounts, sessions=sessions)
    sessions.append(session(3, MON, landed=WED))
    assert_same_rows(
        run_refresh("late", accounts=accounts, sessions=sessions),
        [(MON, 1, 5), (TUE, 5, None)],
    )
    assert_same_rows(table.recomputed_accounts(), [(3,)])
    accounts[3] = (3, False, MON)
    assert_same_rows(
        run_refresh("staff", accounts=accounts, sessions=sessions), [(TUE, 4, None)]
    )


def test_validation_shuffles_only_candidate_duplicates(spark, tmp_path):
    distinct = [
        make_checkout(1, MON, event_timestamp=timestamp) for timestamp in range(200)
    ]
    rows = {
        "accounts": [(1, True, MON)],
        "checkouts": [*distinct, distinct[0], make_checkout(None, MON)],
    }
    tables = Tables.from_files(spark, write_tables(tmp_path / "in", **rows))
    profile_df = stored(validation.profile_logs(tables), f"{tmp_path}/census")
    unknown_accounts_df = stored(
        validation.unknown_accounts(tables, profile_df), f"{tmp_path}/unknown"
    )
    candidates_df = validation.find_candidate_violations(
        "checkouts", tables, profile_df, unknown_accounts_df
    )
    assert_same_rows(
        candidates_df.select("account_id", "may_repeat"),
        [(1, True), (1, True), (None, False)],
    )
    for df in (validation.profile_logs(tables), candidates_df):
        assert not re.search(
            r"\) Exchange\nInput.*headers", get_plan_text(df, "formatted")
        )


def test_refresh_reprices_historical_payments_without_rereading_them(spark, tmp_path):
    week_later = date(2024, 1, 10)
    old = make_checkout(1, MON)
    recent = make_checkout(1, WED)
    table = DailyKpiTable(spark, f"{tmp_path}/out")

    def refresh_revenue(end, checkouts, price):
        rows = {
            "accounts": [(1, True, MON)],
            "checkouts": checkouts,
            "credit_prices": [(500, Decimal(price))],
        }
        table.refresh(
            Telemetry.read(
                spark,
                write_tables(tmp_path / str(end), **rows),
                ReportingWindow(MON, end),
            )
        )
        return table.read().select("metric_date", "daily_revenue", "daily_transactions")

    assert_same_rows(
        refresh_revenue(WED, [old, old, recent], 5), [(MON, 10, 2), (WED, 5, 1)]
    )
    next_batch = [
        recent,
        recent,
        make_checkout(1, WED, event_date=TUE),
        make_checkout(1, MON, event_date=week_later),
    ]
    assert_same_rows(
        refresh_revenue(week_later, next_batch, 7), [(MON, 21, 3), (WED, 21, 3)]
    )


def test_task_retries_do_not_double_count_rows(spark, game, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost for the test")

    checkouts_df = game.tables["checkouts"]
    flaky_telemetry = game.with_tables(
        checkouts=checkouts_df.mapInArrow(fail_first_attempt, checkouts_df.schema)
    )
    table = AccountDayTable(spark, str(tmp_path))
    table.add(flaky_telemetry.landed(through=MON).ledger, 1)
    table.add(flaky_telemetry.landed(after=MON).ledger, 2)
    assert_matches_sql(
        table.read().drop("last_batch"), awkward_dir, preparation_sql.ACCOUNT_DAY_STATE
    )


def test_backfill_resumes_without_rereading_logs_or_rewriting_completed_months(
    spark, game, awkward_dir, empty_dir, tmp_path, stop_before_commit
):
    assert KpiBackfill(game, str(tmp_path)).run(stop_after=date(2023, 10, 5))[
        -1
    ] == date(2023, 10, 1)
    stop_before_commit(2)
    with pytest.raises(InterruptedError):
        KpiBackfill(game, str(tmp_path)).run(months_per_commit=3)
    mtimes_before_resume = get_parquet_mtimes(tmp_path)

    resumed = KpiBackfill(
        Telemetry.read(spark, empty_dir, DEFAULT_WINDOW), str(tmp_path)
    )
    assert resumed.run()[0] == date(2024, 2, 1)
    assert resumed.run() == []
    assert mtimes_before_resume.items() < get_parquet_mtimes(tmp_path).items()
    assert_matches_sql(
        resumed.read().drop("run_number"), awkward_dir, kpis_sql.DAILY_KPIS
    )
    min_dates_df = (
        resumed.read()
        .filter("run_number > 1")
        .groupBy("run_number")
        .agg({"metric_date": "min"})
    )
    assert_same_rows(min_dates_df, [(2, date(2023, 11, 1)), (3, date(2024, 2, 1))])
    with pytest.raises(
        SettingsChangedError, match="window 2023-08-10 to 2025-01-15, not"
    ):
        KpiBackfill(game.as_of(MON), str(tmp_path)).run()


class TestCommandLine:
    @pytest.fixture
    def run(self, tmp_path, capsys):
        data_dir = write_tables(
            tmp_path / "in",
            accounts=[(1, True, MON)],
            sessions=[session(1, MON), session(1, WED)],
        )

        def run_command(*arguments, status=0, into="--output-dir"):
            assert (
                cli.main([*arguments, "--data-dir", data_dir, into, f"{tmp_path}/out"])
                == status
            )
            return "".join(capsys.readouterr())

        return run_command

    def test_list(self, capsys):
        assert cli.main(["list"]) == 0
        assert (
            "top_spenders               Each month's 25 biggest spenders"
            in capsys.readouterr().out
        )

    @pytest.mark.parametrize(
        "command, shown",
        [
            ("report", "export_csv"),
            ("refresh", "inserted"),
            ("backfill", "2024-01"),
            ("validate", "bad_price"),
        ],
    )
    def test_jobs(self, run, command, shown):
        assert shown in run(command)

    def test_upsert(self, spark, run, tmp_path):
        run("upsert", "--batch", "7", "--landed-after", str(MON))
        account_days_df = AccountDayTable(spark, f"{tmp_path}/out").read()
        assert_same_rows(
            account_days_df.select("metric_date", "last_batch"), [(WED, 7)]
        )

    def test_query(self, spark, run, tmp_path):
        run("query", "active_days", "--end", str(TUE), "--save", f"{tmp_path}/days")
        assert_same_rows(spark.read.parquet(f"{tmp_path}/days"), [(MON, 1)])

    def test_sql(self, spark, run, tmp_path):
        statement = "SELECT metric_date, s.monthly_new_users FROM df_daily JOIN summary_kpis s USING (metric_date)"
        run("sql", statement, into="--save")
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(MON, 1), (WED, 1)])

    def test_stream_resumes_but_rejects_changed_window(self, run, tmp_path):
        assert str(WED) in run("stream", "regular_status")
        append_parquet_file(tmp_path / "in", "sessions", [session(1, utc_today())])
        assert str(utc_today()) in run("stream", "regular_status")
        assert "was begun with window" in run(
            "stream", "regular_status", "--start", str(TUE), status=1
        )

    def test_catalog_tables_with_string_ids(self, spark, tmp_path):
        rows = {
            "accounts": [(1, True, MON)],
            "sessions": [session(1, MON)],
            "checkouts": [make_checkout(1, TUE)],
        }
        tables = Tables.from_files(
            spark, write_tables(tmp_path / "in", credit_prices=PRICES, **rows)
        )
        table_args = []
        for table in SCHEMAS:
            string_id_exprs = (
                "concat('a-', account_id) AS account_id",
                "* EXCEPT (account_id)",
            )
            view_df = (
                tables[table]
                if table == "credit_prices"
                else tables[table].selectExpr(*string_id_exprs)
            )
            view_df.createOrReplaceTempView(f"game_{table}")
            table_args += ["--table", f"{table}=game_{table}"]

        assert (
            cli.main(["refresh", *table_args, "--output-dir", f"{tmp_path}/kpis"]) == 0
        )
        kpis_df = DailyKpiTable(spark, f"{tmp_path}/kpis").read()
        assert_same_rows(
            kpis_df.select("metric_date", "daily_active_users", "daily_payers"),
            [(MON, 1, 0), (TUE, 0, 1)],
        )
        assert (
            cli.main(
                [
                    "upsert",
                    *table_args,
                    "--batch",
                    "1",
                    "--output-dir",
                    f"{tmp_path}/panel",
                ]
            )
            == 0
        )
        account_days_df = AccountDayTable(spark, f"{tmp_path}/panel", "STRING").read()
        assert_same_rows(
            account_days_df.select("metric_date", "account_id"),
            [(MON, "a-1"), (TUE, "a-1")],
        )
        assert (
            cli.main(
                ["query", "active_days", *table_args, "--save", f"{tmp_path}/days"]
            )
            == 0
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/days"), [(MON, "a-1")])

    def test_invalid_inputs_return_nonzero_exit_code(self, run, tmp_path):
        append_parquet_file(tmp_path / "in", "accounts", [(1, True, TUE)])
        assert "repeated keys in accounts" in run("validate", status=1)

    def test_missing_table_error_includes_table_name(self, tmp_path, capsys):
        assert (
            cli.main(
                [
                    "report",
                    "--data-dir",
                    str(tmp_path),
                    "--output-dir",
                    f"{tmp_path}/out",
                ]
            )
            == 1
        )
        assert "accounts.parquet" in capsys.readouterr().err

    def test_start_after_end_is_usage_error(self, run):
        with pytest.raises(SystemExit, match="2"):
            run("report", "--start", str(WED), "--end", str(MON))
