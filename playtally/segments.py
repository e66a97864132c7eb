"""The three account segments that every engagement metric is reported for."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Segment:
    """An account segment and the name fragments used to build its output column names.

    For the user segment, `counted` is used in weekly_active_users, `is_in` in is_active_today, `was_in` in
    was_active_last_week, `first_in` in first_user_active_in_month, and `initials` in mau_incr.
    """

    name: str
    counted: str
    is_in: str
    was_in: str
    first_in: str
    initials: str

    @property
    def days(self) -> str:
        """Name of the ledger column that records which days of the month an account was in this segment."""
        return f"{self.name}_days"

    @property
    def today(self) -> str:
        """Name of the account-day column that flags membership in this segment."""
        return f"{self.is_in}_today"


# A user started a session that day. A customer is a user whose first purchase is on or before
# that day. A payer has positive revenue that day, with or without a session.
USER = Segment(
    "user", "active_users", "is_active", "was_active", "first_user_active", "au"
)
CUSTOMER = Segment(
    "customer",
    "active_customers",
    "is_active_customer",
    "was_active_customer",
    "first_cust_active",
    "ac",
)
PAYER = Segment("payer", "payers", "paid", "paid", "first_paid", "pp")

SEGMENTS = (USER, CUSTOMER, PAYER)
