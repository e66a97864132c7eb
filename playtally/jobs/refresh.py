"""Scheduled incremental refresh of the daily KPI table."""

import json
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playtally.functions import dates
from playtally.jobs.account_days import BundleCountTable, PlayedMonthTable
from playtally.operators.accounts import get_cohort_members, filter_to_players
from playtally.operators.changes import find_changed_accounts, compute_net_totals
from playtally.operators.checkouts import (
    bundle_counts,
    aggregate_daily_payments_from_counts,
    revenue_by_day,
    valid_checkouts,
)
from playtally.operators.cohorts import cohort_rollup
from playtally.operators.daily import compute_kpi_counts, build_kpis_from_counts
from playtally.operators.ledger import build_ledger
from playtally.operators.sessions import (
    filter_sessions_in_window,
    played_months,
    truncate_played_months,
)
from playtally.settings import ReportingWindow, utc_today
from playtally.sources.exports import in_order
from playtally.sources.schemas import INGESTION_DATE_COLUMNS
from playtally.sources.storage import (
    Folder,
    pin_settings,
    published,
    publishing,
    require_published,
    run_concurrently,
    stored,
)
from playtally.sources.stored_table import StoredTable
from playtally.telemetry import Telemetry

_RUN_METADATA_FILE = "_run.json"


@dataclass(frozen=True)
class _RunMetadata:
    """The inputs of a refresh: its window, player and price snapshots, and the version of each log summary table."""

    window: ReportingWindow
    players: DataFrame
    prices: DataFrame
    digests: dict[str, StoredTable]
    versions: dict[str, int]

    def rows(self, log: str, months: list[date] | None = None) -> DataFrame:
        """Read a log's summary table at this run's version, filtered to the reporting window."""
        df = self.digests[log].read(months, self.versions[log])
        if log == "sessions":
            return truncate_played_months(df, self.window.end)
        return df.filter(dates.within("event_date", self.window))

    def tallies(self, accounts_df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Compute the three daily aggregates that the KPIs derive from, optionally restricted to `accounts_df`."""
        input_dfs = (self.rows("sessions"), self.rows("checkouts"), self.players)
        played_df, bundles_df, players_df = (
            df if accounts_df is None else filter_to_players(df, accounts_df)
            for df in input_dfs
        )
        payments_df = aggregate_daily_payments_from_counts(bundles_df, self.prices)
        return {
            "counts": compute_kpi_counts(
                build_ledger(played_df, payments_df, players_df)
            ),
            "revenue": revenue_by_day(filter_to_players(payments_df, players_df)),
            "cohorts": cohort_rollup(
                get_cohort_members(players_df, self.window), payments_df
            ),
        }


class DailyKpiTable:
    """The daily KPI table, refreshed incrementally for each run date.

    Each row has the `merge_action` of the latest refresh, and the `run_date` on which its values last changed.
    A refresh reads the logs starting `overlap_days` before the last run date, because late-arriving rows may have
    that ingestion date or the day before. Increase it for one run to pick up rows backfilled under older dates.
    """

    def __init__(self, spark: SparkSession, output_dir: str, overlap_days: int = 1):
        self._spark = spark
        self._folder = output_dir
        self._runs = f"{output_dir}/runs"
        self._overlap_days = overlap_days

    def refresh(self, game: Telemetry) -> None:
        """Refresh the table through the end of `game`'s window, which is the run date.

        Rows ingested since the last run are merged into summary tables of the two logs. Every metric is additive
        across accounts, so only accounts with new rows or corrected dates or flags are recomputed, in both their
        previous and current state, and the delta is applied. A price change triggers a full recompute.
        Readers see the previous version until the merged table is fully written.
        """
        pin_settings(
            self._spark, self._folder, start=game.window.start, rules=game.rules
        )
        summary_tables = run_concurrently(
            self._spark,
            lambda log: self._updated_digest(game, log),
            INGESTION_DATE_COLUMNS,
        )
        versions = {log: table.version for log, table in summary_tables.items()}
        previous_dir = published(self._spark, self._runs)
        run_date = dates.literal(game.window.end)
        with publishing(self._spark, self._runs) as run_dir:
            Folder(self._spark, run_dir).create(
                _RUN_METADATA_FILE,
                json.dumps({"end": str(game.window.end), **versions}),
            )
            players_df = stored(game.lifetime_dates, f"{run_dir}/players")
            prices_df = stored(game.tables["credit_prices"], f"{run_dir}/prices")
            aggregates = self._tallies(
                _RunMetadata(
                    game.window, players_df, prices_df, summary_tables, versions
                ),
                run_dir,
                previous_dir,
            )
            aggregates = run_concurrently(
                self._spark,
                lambda name: stored(aggregates[name], f"{run_dir}/{name}"),
                aggregates,
            )
            kpis_df = build_kpis_from_counts(**aggregates)
            if previous_dir:
                merged_df = _merge_daily_kpis(self.read(), kpis_df, run_date)
            else:
                merged_df = kpis_df.selectExpr(
                    "*", "'inserted' AS merge_action", f"{run_date} AS run_date"
                )
            in_order(merged_df).write.parquet(f"{run_dir}/days")

    def read(self) -> DataFrame:
        return self._spark.read.parquet(
            f"{require_published(self._spark, self._runs)}/days"
        )

    def recomputed_accounts(self) -> DataFrame:
        """Return the IDs of the accounts recomputed by the latest refresh."""
        run_dir = require_published(self._spark, self._runs)
        table = "changed" if Folder(self._spark, run_dir).has("changed") else "players"
        return self._spark.read.parquet(f"{run_dir}/{table}").select("account_id")

    def _tallies(
        self, current_run: _RunMetadata, run_dir: str, previous_dir: str | None
    ) -> dict[str, DataFrame]:
        if previous_dir is None:
            return current_run.tallies()

        def read_previous(table: str) -> DataFrame:
            return self._spark.read.parquet(f"{previous_dir}/{table}")

        versions = json.loads(
            Folder(self._spark, previous_dir).read(_RUN_METADATA_FILE)
        )
        window = current_run.window.ending(date.fromisoformat(versions.pop("end")))
        previous_run = replace(
            current_run,
            window=window,
            players=read_previous("players"),
            prices=read_previous("prices"),
            versions=versions,
        )
        if (
            not previous_run.prices.subtract(current_run.prices)
            .union(current_run.prices.subtract(previous_run.prices))
            .isEmpty()
        ):
            return current_run.tallies()
        changed_df = stored(
            _find_changed_accounts(previous_run, current_run), f"{run_dir}/changed"
        )
        old_aggs = previous_run.tallies(changed_df)
        new_aggs = current_run.tallies(changed_df)
        return {
            name: compute_net_totals(
                [read_previous(name), new_aggs[name]],
                [old_aggs[name]],
                new_aggs[name].columns[:1],
            )
            for name in new_aggs
        }

    def _updated_digest(self, game: Telemetry, log: str) -> StoredTable:
        """Update a log's summary table. Future-dated sessions are included, so ingestion date alone marks new rows."""
        if log == "sessions":
            summary_table = PlayedMonthTable(
                self._spark, f"{self._folder}/played_months", game.tables.id_type
            )
            new_df = filter_sessions_in_window(
                self._newly_landed(game, log, summary_table),
                game.window.ending(date.max),
            )
            summary_table.add(
                played_months(new_df), notes=_build_progress_metadata(game)
            )
        else:
            summary_table = BundleCountTable(
                self._spark, f"{self._folder}/bundle_counts", game.tables.id_type
            )
            new_df = valid_checkouts(
                self._newly_landed(game, log, summary_table), game.window, game.rules
            )
            summary_table.write(
                bundle_counts(new_df), notes=_build_progress_metadata(game)
            )
        return summary_table

    def _newly_landed(
        self, game: Telemetry, log: str, summary_table: StoredTable
    ) -> DataFrame:
        watermark = summary_table.notes.get("landed_through")
        ingestion_col = INGESTION_DATE_COLUMNS[log]
        if watermark is None:
            return game.tables[log]
        start_date = f"date_sub(DATE '{watermark}', {self._overlap_days})"
        return game.tables[log].filter(
            f"{ingestion_col} >= {start_date} OR {ingestion_col} IS NULL"
        )


def _find_changed_accounts(
    previous_run: _RunMetadata, current_run: _RunMetadata
) -> DataFrame:
    """Diff two runs by account, comparing only months written since the previous run or spanned by the end dates."""
    min_end, max_end = sorted((previous_run.window.end, current_run.window.end))
    df_pairs = [
        [
            run.players.selectExpr(
                "*", f"first_login_dt <= DATE '{run.window.end}' AS due"
            )
            for run in (previous_run, current_run)
        ]
    ]
    for log, table in current_run.digests.items():
        spanned_months = [
            month
            for month in table.periods
            if min_end.replace(day=1) <= month <= max_end
        ]
        df_pairs.append(
            [
                run.rows(
                    log,
                    spanned_months
                    + table.periods_changed_since(previous_run.versions[log]),
                )
                for run in (previous_run, current_run)
            ]
        )
    return reduce(
        DataFrame.union, (find_changed_accounts(*pair) for pair in df_pairs)
    ).distinct()


def _build_progress_metadata(game: Telemetry) -> dict[str, str]:
    return {"landed_through": str(min(game.window.end, utc_today()))}


def _merge_daily_kpis(
    existing_df: DataFrame, new_df: DataFrame, run_date: str
) -> DataFrame:
    values_expr = f"struct({', '.join(column for column in new_df.columns if column != 'metric_date')})"
    previous_df = existing_df.selectExpr(
        "metric_date", f"{values_expr} AS stored_values", "run_date AS stored_on"
    )
    action_expr = f"IF(stored_on IS NULL, 'inserted', IF(stored_values <=> {values_expr}, 'unchanged', 'updated'))"
    return (
        new_df.join(previous_df, "metric_date", "left")
        .selectExpr(*new_df.columns, f"{action_expr} AS merge_action", "stored_on")
        .selectExpr(
            "* EXCEPT (stored_on)",
            f"IF(merge_action = 'unchanged', stored_on, {run_date}) AS run_date",
        )
    )
