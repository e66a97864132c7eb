"""Tests for loading input tables into a catalog, querying them by name and building the lifetime tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from playtally import Tables, run_query
from playtally.plans import preparation, warehouse, warehouse_sql
from playtally.sources.catalog import load_tables
from playtally.sources.schemas import SCHEMAS, SchemaError
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import PRICES, make_checkout, make_date_range, session, write_tables

MON, TUE = make_date_range(date(2024, 1, 1), 2)
TABLE_NAMES = {table: f"landing.game_{table}" for table in SCHEMAS}


def test_reload_overwrites_catalog_tables(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        assert_matches_sql(
            warehouse.catalog_run(spark, data_dir, names=TABLE_NAMES),
            data_dir,
            warehouse_sql.CONTROL_TOTALS,
        )


def test_reports_missing_table_or_column_and_does_not_overwrite_managed_table(spark):
    with pytest.raises(AnalysisException, match="nowhere"):
        run_query(spark, "first_logins", {"accounts": "nowhere"})
    spark.range(1).toDF("account_id").write.saveAsTable("bare_accounts")
    with pytest.raises(SchemaError, match="is_player"):
        run_query(spark, "first_logins", {"accounts": "bare_accounts"})
    with pytest.raises(ValueError, match="not an external table"):
        load_tables(spark, {"bare_accounts": spark.range(2)})
    assert spark.table("bare_accounts").count() == 1


def test_latest_lifetime_tables_can_replace_upstream_tables(
    spark, awkward_dir, tmp_path
):
    logs = {
        "sessions": [session(1, MON)],
        "checkouts": [make_checkout(1, TUE), make_checkout(1, TUE, event_date=None)],
    }
    data_dir = write_tables(
        tmp_path / "in",
        accounts=[(1, None, date(1970, 1, 1))],
        credit_prices=PRICES,
        **logs,
    )
    table_names = {
        "accounts": "derived.engagement",
        "lifetime_revenue": "derived.spend",
    }
    for source_dir in (awkward_dir, data_dir):
        lifetime_df = warehouse.lifetime_tables_build(
            spark, source_dir, output_dir=f"{tmp_path}/out", catalog_names=table_names
        )
    assert_same_rows(
        lifetime_df, [(1, None, MON, MON, 1, TUE, TUE, 1, Decimal("4.99"))]
    )
    assert_same_rows(
        preparation.player_lifetime_dates(
            spark, Tables.from_catalog(spark, table_names)
        ),
        [(1, MON, TUE)],
    )
