"""Configurable business rules and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

LAUNCH_DATE = date(2023, 8, 10)

# Account ages, in days, at which a cohort's conversion and revenue are reported.
HORIZONS = (1, 7, 30, 60, 90)

# Multipliers applied to the latest month's metrics to build the run-rate scenario grid.
RUN_RATE_FACTORS = (0.8, 0.9, 1.0, 1.2, 1.4, 1.6)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class ReportingWindow:
    """The inclusive range of UTC dates that a run reports on. `end` defaults to today."""

    start: date = LAUNCH_DATE
    end: date = field(default_factory=utc_today)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def days_before_end(self, days: int) -> date:
        return self.end - timedelta(days=days)

    def ending(self, end: date) -> ReportingWindow:
        return ReportingWindow(self.start, end)


# Built-in queries default to a fixed window so that their results are reproducible.
DEFAULT_WINDOW = ReportingWindow(LAUNCH_DATE, date(2025, 1, 15))


@dataclass(frozen=True)
class CheckoutRules:
    """Rules for classifying a payment message as a valid purchase. Only `test_markers` are case-insensitive."""

    paid_states: tuple[str, ...] = ("SUCCESS", "succeeded")
    producer_header: str = "producer_type"
    producer: str = "Player"
    environment_header: str = "producer_env"
    test_markers: tuple[str, ...] = ("dev", "staging", "test")

    # The remaining fields do not affect the KPIs; they are used to trace a checkout attempt across its messages.
    attempt_header: str = "trace_id"
    pending_states: tuple[str, ...] = ("PENDING",)
    failed_states: tuple[str, ...] = ("FAILED", "declined", "canceled")
    refund_states: tuple[str, ...] = ("REFUNDED",)


@dataclass(frozen=True)
class RegularRules:
    """Activity thresholds for classifying an account as a regular player.

    `rolling` holds (window length in days, minimum active days) pairs; windows may be up to 31 days long.
    `week_days` applies to a full calendar week, and `month_percent`, rounded up, to a full month.
    """

    rolling: tuple[tuple[int, int], ...] = ((7, 6), (30, 23))
    week_days: int = 6
    month_percent: int = 75

    def month_days(self, days_in_month: str) -> str:
        """Return SQL for the minimum active days in a month whose length is the SQL expression `days_in_month`."""
        return f"(({days_in_month} * {self.month_percent} + 99) DIV 100)"


CHECKOUT_RULES = CheckoutRules()
REGULAR_RULES = RegularRules()
