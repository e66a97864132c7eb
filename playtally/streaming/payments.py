"""Streaming jobs over the checkout log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import DAY
from playtally.operators.accounts import filter_to_players
from playtally.operators.audits import classify_checkouts, outside_senders
from playtally.operators.checkouts import (
    deduplicate_payments,
    payment_days,
    revenue_by_day,
)
from playtally.operators.cohorts import cohort_rollup
from playtally.settings import HORIZONS
from playtally.sources.schemas import SCHEMAS
from playtally.sources.storage import cached
from playtally.sources.stored_table import StoredTable
from playtally.streaming.base import Feed, StreamJob


class CheckoutIngest(StreamJob):
    """Store one validated, priced row per payment, deduplicating redeliveries however late they arrive.

    Rejected messages are written in full to `quarantine`, with their outcome as the reason.
    """

    _PAYMENT = ["account_id", "event_timestamp", "premium_credit"]

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        self.payments = StoredTable(
            source.spark,
            f"{folder}/payments",
            "account_id BIGINT, event_timestamp BIGINT, premium_credit BIGINT, metric_date DATE, amount DECIMAL(18, 2)",
            dated_by="metric_date",
            grain=DAY,
        )
        self.quarantine = StoredTable(
            source.spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['checkouts'].toDDL()}, reason STRING, rejected_on DATE",
            dated_by="rejected_on",
            grain=DAY,
            gather=False,
        )

    def stream(self) -> DataFrame:
        return self.feed.live().tables["checkouts"]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        telemetry = self.feed.snapshot()
        with cached(outside_senders(batch_df, telemetry.players)) as non_players_df:
            classified_df = classify_checkouts(
                batch_df,
                non_players_df,
                telemetry.tables["credit_prices"],
                telemetry.window,
                telemetry.rules,
            )
            # Headers make up most of a message's size and are only needed for quarantined rows.
            with cached(
                classified_df.withColumn(
                    "headers", F.expr("IF(outcome = 'counted', NULL, headers)")
                )
            ) as messages_df:
                self._set_aside(messages_df.filter("outcome != 'counted'"), batch_id)
                self._append_new_payments(
                    messages_df.filter("outcome = 'counted'"), batch_id
                )

    def read(self) -> DataFrame:
        return self.payments.read()

    def _set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(
            rejected_df.selectExpr(
                "*", "outcome AS reason", "current_date() AS rejected_on"
            ),
            batch_id,
        )

    def _append_new_payments(self, valid_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_payments(valid_df)
        if self.payments.periods:
            # A redelivery keeps the original timestamp, so only that day's partition needs checking for duplicates.
            new_df = new_df.join(
                self.payments.read(self.payments.periods_of(valid_df)),
                self._PAYMENT,
                "left_anti",
            )
        self.payments.write(new_df, batch_id)


class DailyRevenue(StreamJob):
    """Maintain daily revenue and transaction totals. Late messages count toward their event date, however old."""

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        schema = (
            "metric_date DATE, daily_revenue DECIMAL(18, 2), daily_transactions BIGINT"
        )
        self.days = StoredTable(source.spark, f"{folder}/days", schema, ["metric_date"])

    def stream(self) -> DataFrame:
        return self.feed.live().payment_events

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        telemetry = self.feed.snapshot()
        delta_df = revenue_by_day(
            filter_to_players(
                payment_days(telemetry.priced(batch_df)), telemetry.players
            )
        )
        self.days.merge(
            delta_df,
            [
                f"sum({column}) AS {column}"
                for column in ("daily_revenue", "daily_transactions")
            ],
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.days.read()


class CohortRollup(StreamJob):
    """Maintain each daily cohort's converters and revenue at the default horizons.

    The first batch writes every cohort. Later batches recompute only the affected cohort months from the
    members' stored payment days, so a player who pays in several batches counts as one conversion.
    """

    def __init__(self, source: Feed, folder: str):
        super().__init__(source, folder)
        self.payments = StoredTable(
            source.spark,
            f"{folder}/payments",
            "account_id BIGINT, metric_date DATE, joined_on DATE, revenue DECIMAL(18, 2)",
            ["account_id", "metric_date", "joined_on"],
            dated_by="joined_on",
        )
        self._unpaid = cohort_rollup(source.snapshot().members, self.payments.read([]))
        self.cohorts = StoredTable(
            source.spark, f"{folder}/cohorts", self._unpaid.schema, ["cohort_date"]
        )

    def stream(self) -> DataFrame:
        return self.feed.live().payment_events

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        telemetry = self.feed.snapshot()
        members_df = telemetry.members
        horizon_payments_df = (
            payment_days(telemetry.priced(batch_df))
            .join(
                members_df.withColumnRenamed("cohort_date", "joined_on"), "account_id"
            )
            .filter(
                f"datediff(metric_date, joined_on) BETWEEN 0 AND {max(HORIZONS) - 1}"
            )
        )
        self.payments.merge(horizon_payments_df, ["sum(revenue) AS revenue"], batch_id)
        affected_months = self.payments.last_written_periods
        if self.cohorts.periods:
            members_df = members_df.filter(
                F.trunc("cohort_date", "month").isin(affected_months)
            )
        self.cohorts.write_changes(
            cohort_rollup(members_df, self.payments.read(affected_months)), batch_id
        )

    def read(self) -> DataFrame:
        return self.cohorts.read() if self.cohorts.periods else self._unpaid
