"""Per-account tables that are updated incrementally, batch by batch, without rescanning the logs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DAY
from playtally.operators.ledger import build_account_day_state, repartition_by_month
from playtally.sources.storage import cached
from playtally.sources.stored_table import StoredTable

# Each write task sorts its account-day rows by date, which takes about 150 bytes per row.
DAYS_PER_TASK = 2_000_000

_PANEL_SCHEMA = (
    "metric_date DATE, account_id {id_type}, first_login_dt DATE, first_purchase_date DATE,"
    " daily_revenue DECIMAL(18, 2), daily_transactions BIGINT, is_active_today BOOLEAN, paid_today BOOLEAN,"
    " is_active_customer_today BOOLEAN, last_batch INT"
)

_LATEST_FIRST_PURCHASE_SQL = "max_by(first_purchase_date, last_batch)"
_ACCOUNT_DAY_MERGE_EXPRS = (
    "max_by(first_login_dt, last_batch) AS first_login_dt",
    f"{_LATEST_FIRST_PURCHASE_SQL} AS first_purchase_date",
    "sum(daily_revenue) AS daily_revenue",
    "sum(daily_transactions) AS daily_transactions",
    "bool_or(is_active_today) AS is_active_today",
    "sum(daily_revenue) > 0 AS paid_today",
    f"bool_or(is_active_today) AND coalesce({_LATEST_FIRST_PURCHASE_SQL} <= metric_date, false) AS is_active_customer_today",
    "max(last_batch) AS last_batch",
)


class AccountDayTable(StoredTable):
    """One row per account and day. `last_batch` is the highest batch number that contributed to the row."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "BIGINT"):
        schema = _PANEL_SCHEMA.format(id_type=id_type)
        keys = ["metric_date", "account_id"]
        super().__init__(
            spark, folder, schema, keys, dated_by="metric_date", grain=DAY, gather=False
        )

    def add(self, ledger: DataFrame, batch: int) -> None:
        """Upsert the ledger for one batch of log rows, including late-arriving ones. Idempotent per batch number.

        Only the days affected by the batch are read, and only its account-days are written. Monthly rows are
        repartitioned into tasks of bounded size before being exploded into days, which greatly reduces the shuffle.
        """
        if self.has_batch(batch):
            return
        with cached(ledger.drop("revenue")) as monthly_df:
            daily_df = build_account_day_state(
                repartition_by_month(monthly_df, DAYS_PER_TASK)
            )
            self.merge(
                daily_df.selectExpr("*", f"{batch} AS last_batch"),
                _ACCOUNT_DAY_MERGE_EXPRS,
                batch,
            )


class PlayedMonthTable(StoredTable):
    """Stores `played_months` rows, an aggregate of the session log at a small fraction of its size.

    It covers all accounts and is joined to players at read time, so correcting a player flag needs no reprocessing.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "BIGINT"):
        schema = f"account_id {id_type}, month DATE, user_days BIGINT"
        super().__init__(
            spark, folder, schema, ["account_id", "month"], dated_by="month"
        )

    def add(
        self, played: DataFrame, batch: int | None = None, notes: dict | None = None
    ) -> None:
        """Merge in the days played. The merge is idempotent, so batches may overlap."""
        self.merge(played, ["bit_or(user_days) AS user_days"], batch, notes)


class BundleCountTable(StoredTable):
    """Stores `bundle_counts` rows, an aggregate of the payment log. Rewriting an event_date overwrites its counts."""

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "BIGINT"):
        schema = f"event_date DATE, metric_date DATE, account_id {id_type}, premium_credit BIGINT, messages BIGINT"
        keys = ["event_date", "metric_date", "account_id", "premium_credit"]
        super().__init__(spark, folder, schema, keys, dated_by="event_date")
