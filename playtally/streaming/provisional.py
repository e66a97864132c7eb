"""Same-day KPIs that are finalized after a few days, with late-arriving data stored separately as corrections."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.functions import dates
from playtally.functions.expressions import count_where, exprs, money_sum
from playtally.operators.accounts import filter_to_players
from playtally.operators.changes import compute_net_totals
from playtally.operators.ledger import build_ledger_entries
from playtally.operators.sessions import explode_days
from playtally.sources.storage import cached
from playtally.sources.stored_table import StoredTable
from playtally.streaming.base import Feed, StreamJob

ALLOWED_LATENESS_DAYS = 2

_AMOUNTS = "revenue DECIMAL(18, 2), transactions BIGINT"
_LATE_AMOUNTS = "late_revenue DECIMAL(18, 2), late_transactions BIGINT"
_ACTIVITY_KEY_COLUMNS = ["account_id", "month", "paid_day", "is_late"]
_COMBINED = (
    "bit_or(days) AS days",
    "sum(revenue) AS revenue",
    "sum(transactions) AS transactions",
)
_CLOCK_FILTERS = {"session_clock": "paid_day = 0", "checkout_clock": "paid_day > 0"}


class ProvisionalKpis(StreamJob):
    """Maintain daily users, revenue and transactions, with the status 'provisional' until the day is 'closed'.

    A day closes once both logs contain rows ingested more than `lateness_days` after it, and its metrics are
    then final. A row is late if it was ingested after the allowed lateness or its day is already closed. Late
    rows are written to `corrections`, and the late_ columns show what they would add to the day.

    Each log's clock is a high-water mark on ingestion date. An event-time watermark could be pushed years ahead by
    one device with clock skew, and would drop late rows instead of routing them to `corrections`.

    Files may be out of ingestion order, so no day may close while any file is unread. Every batch therefore reads
    all available files, ignoring the source's rate limits.
    """

    def __init__(
        self, source: Feed, folder: str, lateness_days: int = ALLOWED_LATENESS_DAYS
    ):
        super().__init__(
            replace(source, files_per_batch=None, bytes_per_batch=None), folder
        )
        self.lateness_days = lateness_days
        self.activity = StoredTable(
            source.spark,
            f"{folder}/activity",
            f"account_id BIGINT, month DATE, paid_day INT, is_late BOOLEAN, days BIGINT, {_AMOUNTS}",
            _ACTIVITY_KEY_COLUMNS,
            dated_by="month",
        )
        self.corrections = StoredTable(
            source.spark,
            f"{folder}/corrections",
            f"metric_date DATE, account_id BIGINT, is_session BOOLEAN, {_AMOUNTS}, batch BIGINT",
            dated_by="metric_date",
        )
        self.days = StoredTable(
            source.spark,
            f"{folder}/days",
            f"metric_date DATE, active_users BIGINT, {_AMOUNTS}, late_users BIGINT, {_LATE_AMOUNTS}",
            ["metric_date"],
        )

    @property
    def first_open_day(self) -> date:
        """The earliest day that is still provisional."""
        high_water_marks = list(map(self.activity.notes.get, _CLOCK_FILTERS))
        return (
            date.fromisoformat(min(high_water_marks))
            - timedelta(days=self.lateness_days)
            if all(high_water_marks)
            else date.min
        )

    def stream(self) -> DataFrame:
        return self.feed.live().events

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The high-water marks only advance with the last commit below, so a replayed batch flags the same rows as late.
        is_late_expr = (
            f"metric_date < {dates.literal(self.first_open_day)}"
            f" OR coalesce(datediff(landed_on, metric_date) > {self.lateness_days}, false) AS is_late"
        )
        telemetry = self.feed.snapshot()
        with cached(
            filter_to_players(
                build_ledger_entries(telemetry.priced(batch_df), is_late_expr),
                telemetry.players,
            )
        ) as entries_df:
            late_days_df = explode_days(entries_df.filter("is_late"), "days")
            self.corrections.write(
                late_days_df.selectExpr(
                    "*", "paid_day = 0 AS is_session", f"{batch_id} AS batch"
                ),
                batch_id,
            )
            self._add_to_days(entries_df, batch_id)
            self.activity.merge(
                entries_df, _COMBINED, batch_id, self._advanced_clocks(entries_df)
            )

    def read(self) -> DataFrame:
        status_expr = f"IF(metric_date < {dates.literal(self.first_open_day)}, 'closed', 'provisional') AS status"
        return self.days.read().selectExpr(
            "metric_date", status_expr, "* EXCEPT (metric_date)"
        )

    def _add_to_days(self, entries_df: DataFrame, batch_id: int) -> None:
        """Aggregate the affected account-months before and after the batch, and merge the delta into `days`."""
        stored_df = self.activity.read(self.activity.periods_of(entries_df))
        with cached(
            stored_df.join(entries_df, ["account_id", "month"], "left_semi")
        ) as before_df:
            after_df = (
                before_df.unionByName(entries_df.select(before_df.columns))
                .groupBy(_ACTIVITY_KEY_COLUMNS)
                .agg(*exprs(*_COMBINED))
            )
            delta_df = compute_net_totals(
                [_aggregate_daily_totals(after_df)],
                [_aggregate_daily_totals(before_df)],
                ["metric_date"],
            )
            self.days.merge(
                delta_df,
                [f"sum({column}) AS {column}" for column in delta_df.columns[1:]],
                batch_id,
            )

    def _advanced_clocks(self, entries_df: DataFrame) -> dict[str, str]:
        latest_df = entries_df.selectExpr(
            *(
                f"string(max(landed_on) FILTER (WHERE {condition}))"
                for condition in _CLOCK_FILTERS.values()
            )
        )
        previous_marks = self.activity.notes
        return {
            key: max(day, previous_marks.get(key, day))
            for key, day in zip(_CLOCK_FILTERS, latest_df.first())
            if day
        }


def _aggregate_daily_totals(activity_df: DataFrame) -> DataFrame:
    """Aggregate stored activity by day. A late session adds a user only if they had no on-time session that day."""
    on_time_days_expr = "bit_or(IF(paid_day = 0 AND NOT is_late, days, 0L)) OVER (PARTITION BY account_id, month)"
    deduplicated_df = activity_df.selectExpr(
        "*",
        f"IF(paid_day = 0 AND is_late, days & ~{on_time_days_expr}, days) AS added_days",
    )

    def build_agg_exprs(
        condition: str, users_column: str, prefix: str
    ) -> tuple[str, ...]:
        return (
            f"{count_where(f'{condition} AND paid_day = 0')} AS {users_column}",
            f"{money_sum('revenue', f'{condition} AND paid_day > 0')} AS {prefix}revenue",
            f"sum(IF({condition}, transactions, 0)) AS {prefix}transactions",
        )

    on_time_aggs = build_agg_exprs("NOT is_late", "active_users", "")
    late_aggs = build_agg_exprs("is_late", "late_users", "late_")
    return (
        explode_days(deduplicated_df, "added_days")
        .groupBy("metric_date")
        .agg(*exprs(*on_time_aggs, *late_aggs))
    )
