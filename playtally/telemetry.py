"""DataFrames derived from the raw tables, used as inputs to the operators."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playtally.functions import dates
from playtally.operators import (
    accounts,
    attempts,
    checkouts,
    cohorts,
    daily,
    ledger,
    sessions,
)
from playtally.operators.daily import Basis
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow
from playtally.sources.schemas import INGESTION_DATE_COLUMNS
from playtally.sources.tables import Source, Tables


@dataclass(frozen=True)
class Telemetry:
    """A game's tables scoped to one reporting window. Every property is a lazy DataFrame.

    The logs are aggregated before they are joined to accounts, so properties documented as covering
    "all accounts" still include staff and unknown accounts.
    """

    tables: Tables
    window: ReportingWindow
    rules: CheckoutRules = CHECKOUT_RULES
    session_digest: DataFrame | None = None
    payment_digest: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, window: ReportingWindow
    ) -> Telemetry:
        return cls(Tables.open(spark, source), window)

    def with_tables(self, **tables: DataFrame) -> Telemetry:
        """Return a copy with the given tables replaced. Any precomputed aggregates are dropped."""
        return Telemetry(self.tables.replace(**tables), self.window, self.rules)

    def with_digests(
        self,
        played_months: DataFrame | None = None,
        payment_days: DataFrame | None = None,
    ) -> Telemetry:
        """Return a copy that uses these precomputed aggregates, e.g. from stored tables, instead of the raw logs."""
        return replace(self, session_digest=played_months, payment_digest=payment_days)

    def landed(
        self, after: date | None = None, through: date | None = None
    ) -> Telemetry:
        """Filter the logs to an ingestion date range. Rows with a null date are kept only if `through` is unset."""
        logs = {}
        for table, date_column in INGESTION_DATE_COLUMNS.items():
            logs[table] = self.tables[table]
            if through:
                logs[table] = logs[table].filter(
                    f"{date_column} <= {dates.literal(through)}"
                )
            if after:
                logs[table] = logs[table].filter(
                    f"{date_column} > {dates.literal(after)} OR {date_column} IS NULL"
                )
        return self.with_tables(**logs)

    def as_of(self, run_date: date) -> Telemetry:
        """Return a point-in-time view whose window ends on `run_date` and which excludes sessions loaded after it."""
        sessions_df = self.tables["sessions"].filter(
            f"load_date <= {dates.literal(run_date)}"
        )
        return replace(
            self.with_tables(sessions=sessions_df), window=self.window.ending(run_date)
        )

    def daily_kpis(self, basis: Basis = Basis.OBSERVED, **options) -> DataFrame:
        """Return the daily KPI table; see `playtally.operators.daily.daily_kpis` for the options."""
        return daily.daily_kpis(
            self.ledger, self.revenue_by_day, self.cohorts, basis, **options
        )

    def daily_totals(self) -> DataFrame:
        """Return the `daily_kpis` columns that need no history: revenue, new customers and the day's segments."""
        return daily.daily_totals(self.ledger, self.revenue_by_day)

    @cached_property
    def players(self) -> DataFrame:
        """(account_id, first_login_dt) for every player."""
        return accounts.first_logins(self.tables["accounts"])

    @cached_property
    def lifetime_dates(self) -> DataFrame:
        """`players` with first_purchase_date."""
        return accounts.lifetime_dates(self.players, self.tables["lifetime_revenue"])

    @cached_property
    def members(self) -> DataFrame:
        """(account_id, cohort_date) for players who joined during the window."""
        return accounts.get_cohort_members(self.players, self.window)

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions in the window for all accounts, with metric_date."""
        return sessions.filter_sessions_in_window(self.tables["sessions"], self.window)

    @cached_property
    def played_months(self) -> DataFrame:
        """(account_id, month, user_days) for all accounts."""
        return (
            sessions.played_months(self.sessions)
            if self.session_digest is None
            else self.session_digest
        )

    @cached_property
    def active_months(self) -> DataFrame:
        """`played_months` filtered to players."""
        return accounts.filter_to_players(self.played_months, self.players)

    @cached_property
    def valid_checkouts(self) -> DataFrame:
        """Valid purchases in the window for all accounts, including rows with a null account_id."""
        return checkouts.valid_checkouts(
            self.tables["checkouts"], self.window, self.rules
        )

    @cached_property
    def priced_checkouts(self) -> DataFrame:
        """`valid_checkouts` with metric_date, amount and is_priced."""
        return checkouts.priced_checkouts(
            self.valid_checkouts, self.tables["credit_prices"]
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """`priced_checkouts` attributable to an account and a date, for all accounts."""
        return checkouts.filter_attributable_checkouts(self.priced_checkouts)

    @cached_property
    def payment_days(self) -> DataFrame:
        """(metric_date, account_id, revenue, transactions) for all accounts."""
        return (
            checkouts.payment_days(self.purchases)
            if self.payment_digest is None
            else self.payment_digest
        )

    @cached_property
    def daily_payments(self) -> DataFrame:
        """`payment_days` filtered to players."""
        return accounts.filter_to_players(self.payment_days, self.players)

    @cached_property
    def revenue_by_day(self) -> DataFrame:
        """`daily_payments` aggregated by day."""
        return checkouts.revenue_by_day(self.daily_payments)

    @cached_property
    def monthly_spend(self) -> DataFrame:
        """(month, account_id, revenue, transactions) for players with positive spend in the month."""
        return accounts.filter_to_players(
            checkouts.aggregate_monthly_payments(self.purchases), self.players
        )

    @cached_property
    def attempts(self) -> DataFrame:
        """Players' purchase attempts, successful or not; see `playtally.operators.attempts`."""
        checkouts_df = self.tables["checkouts"]
        prices_df = self.tables["credit_prices"]
        attempts_df = attempts.build_purchase_attempts(
            checkouts_df, prices_df, self.window, self.rules
        )
        return accounts.filter_to_players(attempts_df, self.players)

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per player and month; see `playtally.operators.ledger`."""
        return ledger.build_ledger(
            self.played_months, self.payment_days, self.lifetime_dates
        )

    @cached_property
    def log_ledger(self) -> DataFrame:
        """`ledger` without customers, which avoids reading lifetime_revenue when only users and payers are needed."""
        return ledger.build_ledger(self.played_months, self.payment_days, self.players)

    @cached_property
    def cohort_accounts(self) -> DataFrame:
        """`members` with their conversion status and revenue at each default horizon."""
        return cohorts.cohort_accounts(self.members, self.payment_days)

    @cached_property
    def cohorts(self) -> DataFrame:
        """`cohort_accounts` aggregated by daily cohort."""
        return cohorts.cohort_rollup(self.members, self.payment_days)

    @cached_property
    def payment_events(self) -> DataFrame:
        """`purchases` before pricing: (account_id, metric_date, landed_on, is_session, premium_credit)."""
        date_exprs = (
            f"{checkouts.PAYMENT_DATE_EXPR} AS metric_date",
            "event_date AS landed_on",
        )
        events_df = self.valid_checkouts.selectExpr(
            "account_id", *date_exprs, "false AS is_session", "premium_credit"
        )
        return checkouts.filter_attributable_checkouts(events_df)

    @cached_property
    def events(self) -> DataFrame:
        """The union of `sessions` and `payment_events`."""
        session_events_df = self.sessions.selectExpr(
            "account_id", "metric_date", "load_date AS landed_on", "true AS is_session"
        )
        return session_events_df.unionByName(
            self.payment_events, allowMissingColumns=True
        )

    def priced(self, events_df: DataFrame) -> DataFrame:
        """Add each payment's amount to `events_df` using this telemetry's prices. Sessions get a null amount."""
        return checkouts.price_events(events_df, self.tables["credit_prices"])
