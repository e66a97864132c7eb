"""Player account filters and first login and purchase dates."""

from pyspark.sql import DataFrame

from playtally.functions import dates
from playtally.settings import ReportingWindow


def first_logins(accounts: DataFrame) -> DataFrame:
    """Return (account_id, first_login_dt) for player accounts. A null is_player flag is treated as true."""
    return accounts.filter("is_player IS NULL OR is_player").selectExpr(
        "account_id", "firstplay_date AS first_login_dt"
    )


def filter_to_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Filter to rows of player accounts. Aggregate raw logs first to avoid join skew from high-volume accounts."""
    return df.join(players, "account_id", "left_semi").select(*df.columns)


def get_first_purchases(lifetime_revenue: DataFrame) -> DataFrame:
    """Return (account_id, first_purchase_date) as stored upstream; the checkout log lacks the history to derive it."""
    return lifetime_revenue.selectExpr(
        "account_id", "first_spend_dt AS first_purchase_date"
    )


def lifetime_dates(players: DataFrame, lifetime_revenue: DataFrame) -> DataFrame:
    """Return each player with first_login_dt and first_purchase_date; either may be null."""
    return players.join(get_first_purchases(lifetime_revenue), "account_id", "left")


def get_cohort_members(players: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return (account_id, cohort_date) for players who first logged in during the window."""
    return players.filter(dates.within("first_login_dt", window)).selectExpr(
        "account_id", "first_login_dt AS cohort_date"
    )
