"""Resumable backfill of the daily KPI table into monthly partitions."""

import calendar
from datetime import date

from pyspark.sql import DataFrame

from playtally.operators.daily import daily_kpis
from playtally.settings import ReportingWindow
from playtally.sources.storage import pin_settings, run_concurrently
from playtally.sources.stored_table import StoredTable
from playtally.telemetry import Telemetry


class KpiBackfill:
    """Writes the daily KPIs of `game` to `output_dir`, tagging each row with the `run_number` that wrote it.

    The first run aggregates the logs into three staging tables. Every month is computed from those, so a resumed
    run does not rescan the logs, and all months reflect the same snapshot of the inputs.
    """

    def __init__(self, game: Telemetry, output_dir: str):
        self._spark = game.players.sparkSession
        self._game = game
        self._folder = output_dir
        self._inputs = {
            "ledger": game.ledger.drop("revenue", "payments"),
            "revenue": game.revenue_by_day,
            "cohorts": game.cohorts,
        }
        self._staged = {
            name: StoredTable(
                self._spark,
                f"{output_dir}/{name}",
                df.schema,
                dated_by={"ledger": "month"}.get(name),
            )
            for name, df in self._inputs.items()
        }
        schema = game.daily_kpis().selectExpr("*", "0 AS run_number").schema
        self._days = StoredTable(
            self._spark, f"{output_dir}/days", schema, dated_by="metric_date"
        )

    def run(
        self, stop_after: date | None = None, months_per_commit: int = 12
    ) -> list[date]:
        """Backfill missing months, oldest first, through the month of `stop_after`. Return the months written.

        A month is complete once it appears in the table's commit log. Uncommitted output from an interrupted
        run is ignored, and that month is rewritten.
        """
        pin_settings(
            self._spark, self._folder, window=self._game.window, rules=self._game.rules
        )
        staged_dfs = run_concurrently(self._spark, self._stage, self._inputs)
        run_number = self._days.notes.get("run_number", 0) + 1
        target_months = [
            month
            for month in self._staged["ledger"].periods
            if month <= (stop_after or month)
        ]
        missing_months = sorted(set(target_months) - set(self._days.periods))
        for offset in range(0, len(missing_months), months_per_commit):
            months = missing_months[offset : offset + months_per_commit]
            last_day = months[-1].replace(
                day=calendar.monthrange(months[-1].year, months[-1].month)[1]
            )
            kpis_df = daily_kpis(
                **staged_dfs, only=ReportingWindow(months[0], last_day)
            )
            self._days.write(
                kpis_df.selectExpr("*", f"{run_number} AS run_number"),
                notes={"run_number": run_number},
            )
        return missing_months

    def read(self) -> DataFrame:
        return self._days.read()

    def _stage(self, name: str) -> DataFrame:
        table = self._staged[name]
        table.write(self._inputs[name], batch=0)
        return table.read()
