"""Derive the two per-account lifetime tables from the logs, as an alternative to the upstream versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.functions import dates, masks
from playtally.functions.expressions import exprs, money_sum
from playtally.operators.checkouts import (
    filter_attributable_checkouts,
    deduplicate_payments,
    build_validation_checks,
    priced_checkouts,
)
from playtally.sources.catalog import register_external_table
from playtally.sources.storage import publishing, require_published, run_concurrently
from playtally.sources.tables import get_table_path
from playtally.telemetry import Telemetry


def build_lifetime_engagement(game: Telemetry) -> DataFrame:
    """Return first and last play dates and days played for all accounts, including staff. Can replace `accounts`."""
    engagement_df = game.played_months.groupBy("account_id").agg(
        *exprs(
            f"min({masks.first_date('user_days')}) AS firstplay_date",
            f"max({masks.last_date('user_days')}) AS lastplay_date",
            f"sum({masks.size('user_days')}) AS play_days",
        )
    )
    accounts_df = game.tables["accounts"].select("account_id", "is_player")
    return accounts_df.join(engagement_df, "account_id", "left").fillna(
        0, ["play_days"]
    )


def build_lifetime_spend(game: Telemetry) -> DataFrame:
    """Aggregate deduplicated payments for each paying account. Can replace `lifetime_revenue`.

    The reporting window is applied to the payment timestamp only, regardless of the message's ingestion date.
    """
    valid_df = (
        game.tables["checkouts"]
        .filter(" AND ".join(build_validation_checks(game.rules).values()))
        .drop("headers")
    )
    priced_df = filter_attributable_checkouts(
        priced_checkouts(valid_df, game.tables["credit_prices"])
    )
    payments_df = deduplicate_payments(
        priced_df.filter(f"amount > 0 AND {dates.within('metric_date', game.window)}")
    )
    spend_df = payments_df.groupBy("account_id").agg(
        *exprs(
            "min(metric_date) AS first_spend_dt",
            "max(metric_date) AS last_spend_dt",
            "count(*) AS purchases",
            f"{money_sum('amount')} AS revenue",
        )
    )
    return spend_df.join(game.tables["accounts"], "account_id", "left_semi")


def write_lifetime_tables(
    game: Telemetry, output_dir: str, catalog_names: Mapping[str, str] | None = None
) -> None:
    """Publish `accounts` and `lifetime_revenue` for `game`'s reporting window, replacing the previous build.

    `catalog_names` maps either table to a stable catalog name, so SQL users always query the latest build.
    """
    spark = game.players.sparkSession
    dfs = {
        "accounts": build_lifetime_engagement(game),
        "lifetime_revenue": build_lifetime_spend(game),
    }
    with publishing(spark, output_dir) as run_dir:
        run_concurrently(
            spark,
            lambda table: dfs[table].write.parquet(get_table_path(run_dir, table)),
            dfs,
        )
    for table, catalog_name in (catalog_names or {}).items():
        register_external_table(spark, catalog_name, get_table_path(run_dir, table))


def read_lifetime_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read `accounts` or `lifetime_revenue` from the latest published build."""
    return spark.read.parquet(
        get_table_path(require_published(spark, output_dir), table)
    )
