"""Tests for reading input tables, publishing outputs and StoredTable."""

from datetime import date, datetime, timezone
from decimal import Decimal
from math import log2
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from playtally import ReportingWindow, Tables, Telemetry
from playtally.plans import kpis
from playtally.settings import DEFAULT_WINDOW
from playtally.sources import storage
from playtally.sources.schemas import SCHEMAS, SchemaError
from playtally.sources.stored_table import StoredTable
from playtally.sources.tables import (
    validate_file_schemas,
    conform_to_schema,
    get_table_path,
)
from tests.comparing import assert_same_rows, get_parquet_mtimes, get_plan_text
from tests.datasets import append_parquet_file, session, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["account_id", "firstplay_date"], "is_player is missing"),
        (
            ["account_id", "string(is_player) AS is_player", "firstplay_date"],
            "is_player is string, not boolean",
        ),
    ],
)
def test_schema_mismatch_raises_schema_error(
    spark, small_dir, tmp_path, columns, complaint
):
    Tables.from_files(spark, small_dir)["accounts"].selectExpr(*columns).write.parquet(
        f"{tmp_path}/accounts.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        validate_file_schemas(spark, str(tmp_path), ["accounts"])
    for table in SCHEMAS.keys() - {"accounts"}:
        append_parquet_file(tmp_path, table, [])
    with pytest.raises(SchemaError, match=complaint):
        kpis.daily_kpis(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_other_file_formats_match_parquet_results(
    spark, awkward_dir, tmp_path, file_format
):
    parquet_telemetry = Telemetry.read(spark, awkward_dir, DEFAULT_WINDOW)
    for table in SCHEMAS:
        parquet_telemetry.tables[table].write.save(
            get_table_path(str(tmp_path), table, file_format), file_format
        )
    converted_telemetry = Telemetry(
        Tables.from_files(spark, str(tmp_path), file_format), DEFAULT_WINDOW
    )
    assert_same_rows(
        converted_telemetry.daily_totals(), parquet_telemetry.daily_totals()
    )


def test_catalog_tables_support_string_ids_zoned_timestamps_and_binary_headers(spark):
    event_epoch_seconds = int(
        datetime(2024, 1, 1, 23, 30, tzinfo=timezone.utc).timestamp()
    )
    views = {
        "all_accounts": "SELECT 'a-1' AS account_id, true AS is_player, '2024-01-01' AS firstplay_date",
        "sessions": "SELECT 'a-1' AS account_id, TIMESTAMP '2024-01-02 00:30:00Z' AS session_start",
        "checkouts": f"""
            SELECT 'a-1' AS account_id, {event_epoch_seconds}000 AS event_timestamp, '2024-01-01' AS event_date,
                explode(array('500', 'many')) AS premium_credit, 'SUCCESS' AS request_state, NULL AS provider,
                array(struct('producer_type' AS key, binary('Player') AS value)) AS headers
        """,
        "credit_prices": "SELECT 500 AS premium_credit, 4.99D AS dollar_amount",
        "lifetime_revenue": "SELECT 'a-1' AS account_id, DATE '2024-01-01' AS first_spend_dt",
    }
    catalog_session = spark.newSession()
    for name, sql in views.items():
        catalog_session.sql(sql).createTempView(name)
    telemetry = Telemetry(
        Tables.from_catalog(catalog_session, {"accounts": "all_accounts"}),
        ReportingWindow(JANUARY, FEBRUARY),
    )
    assert_same_rows(
        telemetry.daily_totals(),
        [
            (JANUARY, 1, Decimal("4.99"), 2, 0, 0, 1),
            (date(2024, 1, 2), 0, 0, 0, 1, 1, 0),
        ],
    )
    assert Tables.of(accounts=catalog_session.table("all_accounts"))[
        "accounts"
    ].first() == ("a-1", True, JANUARY)
    with pytest.raises(SchemaError, match="is_player"):
        conform_to_schema(
            "accounts", catalog_session.table("all_accounts").drop("is_player")
        )


def test_views_are_ordered_cached_and_replaced(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[(1, True, JANUARY)],
        sessions=[session(1, MARCH), session(1, JANUARY)],
    )
    spark.range(9).createOrReplaceTempView("df_daily")
    assert kpis.publish_views(spark, data_dir).first() == (2, 2)

    append_parquet_file(data_dir, "sessions", [session(1, FEBRUARY)])
    assert kpis.publish_views(spark, data_dir).first() == (3, 3)
    for view, num_columns in (("df_daily", 47), ("summary_kpis", 62)):
        rows = spark.sql(f"SELECT * FROM {view}").collect()
        assert [row.metric_date for row in rows] == [JANUARY, FEBRUARY, MARCH]
        assert len(rows[0]) == num_columns and spark.catalog.isCached(view)


def test_daily_kpis_publishes_view_and_logs_row_count(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, accounts=[(1, True, JANUARY)], sessions=[session(1, MARCH)]
    )
    with caplog.at_level("INFO", "playtally"):
        kpis_df = kpis.daily_kpis(spark, data_dir)
    assert "df_daily has 1 rows" in caplog.text
    assert spark.table("df_daily").collect() == kpis_df.collect()


def test_csv_export_overwrites_with_single_sorted_file_with_header(
    spark, awkward_dir, tmp_path
):
    kpis.export_csv(spark, awkward_dir, output_dir=f"{tmp_path}/out")
    rows_by_table = {
        "accounts": [(1, True, JANUARY)],
        "sessions": [session(1, MARCH), session(1, JANUARY)],
    }
    kpis.export_csv(
        spark,
        write_tables(tmp_path / "in", **rows_by_table),
        output_dir=f"{tmp_path}/out",
    )
    csv_path = Path(tmp_path, "out/latest/summary_kpis.csv")
    assert spark.read.csv(str(csv_path), header=True).count() == 2
    header, *lines = csv_path.read_text().splitlines()
    assert header.startswith(
        "metric_date,metric_date_dt,week_start,month_start,new_users,new_customers,"
    )
    assert [line.split(",")[2:5] for line in lines] == [
        ["2024-01-01"] * 2 + ["1"],
        ["2024-02-26", "2024-03-01", "NA"],
    ]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.create_scratch_folder(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folders_prefer_output_dir_and_fall_back_to_warehouse_dir(spark):
    assert storage.create_scratch_folder(spark, "trial", "hdfs:///out/").startswith(
        "hdfs:///out/trial-"
    )
    stub_context = SimpleNamespace(getCheckpointDir=lambda: None)
    stub_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=stub_context
    )
    assert storage.create_scratch_folder(stub_spark, "trial").startswith(
        "hdfs:///warehouse/trial-"
    )


def test_only_successful_publish_replaces_previous_version(spark, tmp_path):
    output_dir = str(tmp_path)
    assert storage.published(spark, output_dir) is None
    for _ in range(12):
        with storage.publishing(spark, output_dir) as latest_path:
            assert storage.published(spark, output_dir) != latest_path
        assert storage.published(spark, output_dir) == latest_path
    with pytest.raises(KeyboardInterrupt), storage.publishing(spark, output_dir):
        raise KeyboardInterrupt
    assert storage.published(spark, output_dir) == latest_path


def test_concurrent_publish_fails_for_second_committer(spark, tmp_path):
    with pytest.raises(FileExistsError), storage.publishing(spark, str(tmp_path)):
        with storage.publishing(spark, str(tmp_path)) as committed_path:
            pass
    assert storage.published(spark, str(tmp_path)) == committed_path


class TestStoredTable:
    SCHEMA = "day DATE, id BIGINT, amount BIGINT"
    ADD = ["sum(amount) AS amount"]

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(list(values), self.SCHEMA)

    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(
            spark, str(tmp_path), self.SCHEMA, ["day", "id"], "day", fan_in=3
        )

    def test_merge_is_idempotent_for_out_of_order_batches(self, table, rows):
        assert table.read().isEmpty()
        for batch_id in (3, 1, 3, 2, 1, 2):
            table.merge(
                rows((JANUARY, 1, 10**batch_id), (FEBRUARY, batch_id, 1)),
                self.ADD,
                batch_id,
            )
        assert_same_rows(
            table.read(),
            [(JANUARY, 1, 1110), (FEBRUARY, 1, 1), (FEBRUARY, 2, 1), (FEBRUARY, 3, 1)],
        )

    def test_merge_reads_layers_in_single_scan_and_adds_to_latest_rows(
        self, table, rows, monkeypatch
    ):
        table.merge(
            rows((JANUARY, 1, 1), (JANUARY, 2, 2), (FEBRUARY, 1, 3), (MARCH, 1, 4)),
            self.ADD,
        )
        table.merge(rows((JANUARY, 1, 10)), self.ADD)
        plans = []
        original_write_layer = table._write_layer

        def capture_plan_and_write(df, *args, **kwargs):
            plans.append(get_plan_text(df, "simple"))
            return original_write_layer(df, *args, **kwargs)

        monkeypatch.setattr(table, "_write_layer", capture_plan_and_write)
        table.merge(
            rows(
                (JANUARY, 1, 100),
                (JANUARY, 2, 100),
                (JANUARY, 3, 100),
                (FEBRUARY, 1, 100),
            ),
            self.ADD,
        )
        assert plans[0].count("FileScan") == 1
        january_rows = [(JANUARY, 1, 111), (JANUARY, 2, 102), (JANUARY, 3, 100)]
        assert_same_rows(
            table.read(), [*january_rows, (FEBRUARY, 1, 103), (MARCH, 1, 4)]
        )

    def test_merge_handles_duplicate_keys_nulls_and_empty_input(self, table, rows):
        table.merge(
            rows((JANUARY, 1, 1), (JANUARY, 1, 1), (JANUARY, 2, None), (JANUARY, 3, 3)),
            self.ADD,
        )
        table.merge(rows((JANUARY, 3, None)), self.ADD)
        table.merge(rows(), self.ADD)
        table.merge(
            rows(
                (JANUARY, 1, 10), (JANUARY, 2, None), (JANUARY, 3, 10), (JANUARY, 3, 10)
            ),
            self.ADD,
        )
        assert_same_rows(
            table.read(), [(JANUARY, 1, 12), (JANUARY, 2, None), (JANUARY, 3, 23)]
        )

    def test_upsert_writes_only_changed_rows(self, table, rows, tmp_path):
        table.write(rows((JANUARY, 1, 1), (FEBRUARY, 1, 2), (FEBRUARY, 2, 3)))
        mtimes_before = get_parquet_mtimes(tmp_path)
        snapshot_df = table.read()
        table.write_changes(rows((JANUARY, 1, 1), (FEBRUARY, 2, 4)))
        assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
        assert table.last_written_periods == [FEBRUARY]
        assert_same_rows(table.last_written(), [(FEBRUARY, 2, 4)])
        assert_same_rows(
            table.read([FEBRUARY, MARCH]), [(FEBRUARY, 1, 2), (FEBRUARY, 2, 4)]
        )
        assert_same_rows(
            snapshot_df, [(JANUARY, 1, 1), (FEBRUARY, 1, 2), (FEBRUARY, 2, 3)]
        )

    def test_failed_write_leaves_table_unchanged_and_can_be_retried(self, table, rows):
        table.write(rows((JANUARY, 1, 1)), 0, {"step": "first"})
        failing_df = rows((JANUARY, 1, 2)).selectExpr(
            "day", "id", "IF(amount = 2, raise_error('stop'), 0) AS amount"
        )
        with pytest.raises(PySparkException):
            table.write(failing_df, 1, {"step": "second"})
        assert table.notes == {"step": "first"} and not table.has_batch(1)
        assert_same_rows(table.read(), [(JANUARY, 1, 1)])
        table.write(rows((JANUARY, 1, 2)), 1)
        assert_same_rows(table.read(), [(JANUARY, 1, 2)])

    def test_partition_is_compacted_when_layers_reach_fan_in(self, table, rows):
        table.write(rows((JANUARY, 0, 0), (FEBRUARY, 0, 0)))
        for amount in (1, 2):
            assert table.unused_paths() == []
            table.write(rows((FEBRUARY, 0, amount), (FEBRUARY, amount, 0)))
        assert len(table.read().inputFiles()) == 2 and len(table.unused_paths()) == 2
        assert_same_rows(
            table.read(),
            [(JANUARY, 0, 0), (FEBRUARY, 0, 2), (FEBRUARY, 1, 0), (FEBRUARY, 2, 0)],
        )
        assert_same_rows(table.last_written(), [(FEBRUARY, 0, 2), (FEBRUARY, 2, 0)])

    def test_write_amplification_is_logarithmic(self, spark, tmp_path):
        table = StoredTable(
            spark, str(tmp_path), self.SCHEMA, dated_by="day", fan_in=2, gather=False
        )
        for batch_id in range(16):
            table.write(
                spark.sql(
                    f"SELECT DATE '{JANUARY}' AS day, {batch_id} AS id, 1 AS amount"
                ),
                batch_id,
            )
        assert sum(
            pq.read_metadata(file).num_rows for file in get_parquet_mtimes(tmp_path)
        ) <= 16 * (1 + log2(16))
        assert len(table.read().inputFiles()) == 1
        assert_same_rows(
            table.read(), [(JANUARY, batch_id, 1) for batch_id in range(16)]
        )
        assert_same_rows(
            table.read(version=3), [(JANUARY, batch_id, 1) for batch_id in range(3)]
        )
