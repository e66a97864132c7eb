"""Streaming jobs over the session log, alone or combined with the checkout log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.expressions import exprs
from playtally.jobs.account_days import AccountDayTable, PlayedMonthTable
from playtally.operators.accounts import filter_to_players
from playtally.operators.changes import compute_net_totals
from playtally.operators.daily import period_actives
from playtally.operators.ledger import build_ledger_from_events, build_session_ledger
from playtally.operators.lifecycle import regular_status
from playtally.operators.sessions import played_months
from playtally.settings import utc_today
from playtally.sources.storage import cached
from playtally.sources.stored_table import StoredTable
from playtally.streaming.base import Feed, StreamJob


class AccountDays(StreamJob):
    """Maintain the account-day panel from the session and checkout logs.

    The streams are unioned rather than joined, so a day's sessions and checkouts may arrive any time apart.
    """

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        self.panel = AccountDayTable(source.spark, f"{folder}/panel")

    def stream(self) -> DataFrame:
        return self.feed.live().events

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        telemetry = self.feed.snapshot()
        self.panel.add(
            build_ledger_from_events(
                telemetry.priced(batch_df), telemetry.lifetime_dates
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.panel.read().drop("last_batch")


class _SessionStateJob(StreamJob):
    """Base class for jobs that store aggregated session state and apply each batch to their result as a delta.

    The result is committed before the state, so a replayed batch sees the same state as its first attempt.
    """

    played: StoredTable

    def stream(self) -> DataFrame:
        return self.feed.live().sessions.selectExpr("account_id", "metric_date")

    def _played_around(self, new_df: DataFrame) -> DataFrame:
        """Read the state of the accounts in `new_df` for its months and the adjacent ones, as a week can span two."""
        affected_months = self.played.periods_of(new_df)
        months_to_read = {
            (month + timedelta(days=offset)).replace(day=1)
            for month in affected_months
            for offset in (-1, 0, 31)
        }
        return self.played.read(months_to_read).join(new_df, "account_id", "left_semi")


class PeriodActives(_SessionStateJob):
    """Maintain exact distinct user and customer counts per day, week and month.

    Only the accounts in a batch are counted, before and after applying it. The state records how each account-month
    was classified, so a late-arriving player or first purchase is picked up with that month's next session.
    """

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        schema = "account_id BIGINT, month DATE, user_days BIGINT, is_player BOOLEAN, first_purchase_date DATE"
        self.played = StoredTable(
            source.spark,
            f"{folder}/counted_months",
            schema,
            ["account_id", "month"],
            "month",
        )
        schema = "grain STRING, period_start DATE, active_users BIGINT, active_customers BIGINT"
        self.periods = StoredTable(
            source.spark, f"{folder}/periods", schema, ["grain", "period_start"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["account_id", "month"]
        players_df = (
            self.feed.snapshot()
            .lifetime_dates.drop("first_login_dt")
            .withColumn("is_player", F.lit(True))
        )
        with cached(played_months(batch_df)) as new_df, cached(
            self._played_around(new_df)
        ) as before_df:
            existing_df = before_df.join(new_df, join_keys, "left_semi").select(
                new_df.columns
            )
            merged_df = (
                new_df.union(existing_df)
                .groupBy(join_keys)
                .agg(F.expr("bit_or(user_days) AS user_days"))
            )
            updated_df = merged_df.join(players_df, "account_id", "left")
            after_df = before_df.join(new_df, join_keys, "left_anti").unionByName(
                updated_df
            )
            delta_df = compute_net_totals(
                [_count_period_actives(after_df)],
                [_count_period_actives(before_df)],
                ["grain", "period_start"],
            )
            self.periods.merge(
                delta_df,
                [f"sum({column}) AS {column}" for column in delta_df.columns[2:]],
                batch_id,
            )
            self.played.write(updated_df, batch_id)

    def read(self) -> DataFrame:
        return self.periods.read().filter("active_users > 0")


class RegularStatus(_SessionStateJob):
    """Track when each player first became a regular, and whether they are one today (or at the end of a past window).

    A session can only add active days, and only affects regular status within a week of its date. Each batch is
    therefore evaluated against its own and adjacent months, then merged into the player's stored status.
    """

    _COMBINED = (
        "sum(active_days) AS active_days",
        "max(last_active) AS last_active",
        "min(first_regular) AS first_regular",
        "max(last_regular) AS last_regular",
    )

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        self.played = PlayedMonthTable(source.spark, f"{folder}/played_months")
        schema = "account_id BIGINT, active_days BIGINT, last_active DATE, first_regular DATE, last_regular DATE"
        self.statuses = StoredTable(
            source.spark, f"{folder}/statuses", schema, ["account_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        players_df = self.feed.snapshot().players
        with cached(
            filter_to_players(played_months(batch_df), players_df)
        ) as new_df, cached(self._played_around(new_df)) as before_df:
            retractions_df = before_df.selectExpr(
                "account_id", f"-{masks.size('user_days')} AS active_days"
            )
            status_df = regular_status(
                build_session_ledger(before_df.unionByName(new_df), players_df)
            )
            grouped_deltas = status_df.unionByName(
                retractions_df, allowMissingColumns=True
            ).groupBy("account_id")
            self.statuses.merge(
                grouped_deltas.agg(*exprs(*self._COMBINED)).filter("active_days > 0"),
                self._COMBINED,
                batch_id,
            )
            self.played.add(new_df, batch_id)

    def read(self) -> DataFrame:
        """Return the statuses, deriving is_regular at read time because inactive players appear in no later batch."""
        as_of_date = dates.literal(min(self.feed.window.end, utc_today()))
        is_regular_expr = f"coalesce(last_regular >= {as_of_date}, false) AS is_regular"
        return self.statuses.read().selectExpr(
            "* EXCEPT (last_regular)", is_regular_expr
        )


def _count_period_actives(account_months_df: DataFrame) -> DataFrame:
    customer_days_expr = (
        f"{masks.bits_since_date('user_days', 'first_purchase_date')} AS customer_days"
    )
    ledger_df = account_months_df.filter("is_player").selectExpr(
        "*", "user_days AS present_days", "0L AS payer_days", customer_days_expr
    )
    return period_actives(ledger_df)
