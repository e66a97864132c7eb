"""Per-account history flags underlying the daily counts, with one row per account-day or account-period.

Each public function takes the ledger as input. Flags are 1 or 0, never null.
"""

from pyspark.sql import DataFrame

from playtally.functions import masks
from playtally.functions.dates import PERIOD_GRAINS
from playtally.functions.expressions import explode_rows, quoted
from playtally.operators import timeline as tl
from playtally.segments import CUSTOMER, PAYER, SEGMENTS, USER

_FLAG_SEGMENT_ORDER = (USER, PAYER, CUSTOMER)


def _select_per_account_day(ledger: DataFrame, *columns: str) -> DataFrame:
    return tl.build_timeline(ledger).selectExpr("metric_date", "account_id", *columns)


def compute_period_flags(ledger: DataFrame) -> DataFrame:
    """Flag segment membership at any point in each week and month in which the account is present."""
    periods_expr = explode_rows(
        {
            "grain": quoted(grain.name),
            "period_start": tl.period_start(grain),
            **{
                segment.was_in: f"int({tl.full_period_mask(segment, grain)} != 0)"
                for segment in _FLAG_SEGMENT_ORDER
            },
            "first_appearance": tl.is_first_in_period_expr("present", grain),
        }
        for grain in PERIOD_GRAINS
    )
    first_appearances = tl.build_timeline(ledger).filter(
        " OR ".join(
            tl.is_first_in_period_expr("present", grain) for grain in PERIOD_GRAINS
        )
    )
    return (
        first_appearances.selectExpr("account_id", periods_expr)
        .filter("first_appearance")
        .drop("first_appearance")
    )


def compute_previous_day_flags(ledger: DataFrame) -> DataFrame:
    """Flag segment membership at the account's previous appearance, however old, with the days since as gap_days."""
    return _select_per_account_day(
        ledger,
        *(
            f"int({tl.in_segment_when_last_seen_expr(segment)}) AS {segment.was_in}_yesterday"
            for segment in _FLAG_SEGMENT_ORDER
        ),
        f"datediff(metric_date, {tl.last_seen_date_expr()}) AS gap_days",
    )


def compute_period_to_date_flags(ledger: DataFrame) -> DataFrame:
    """Flag week-to-date and month-to-date segment membership, and add the `compute_first_seen_in_period` columns."""
    flag_exprs = (
        f"int({tl.in_segment_to_date_expr(segment, grain)}) AS {segment.is_in}_this_{grain.name}"
        for grain in PERIOD_GRAINS
        for segment in _FLAG_SEGMENT_ORDER
    )
    return _select_per_account_day(ledger, *flag_exprs, *_build_first_seen_columns())


def compute_first_seen_in_period(ledger: DataFrame) -> DataFrame:
    """Return the account's first date in each segment for the full week and month; may be null or after metric_date."""
    return _select_per_account_day(ledger, *_build_first_seen_columns())


def _build_first_seen_columns() -> list[str]:
    return [
        f"{masks.first_date(tl.full_period_mask(segment, grain), tl.period_start(grain))}"
        f" AS {segment.first_in}_in_{grain.name}"
        for grain in PERIOD_GRAINS
        for segment in SEGMENTS
    ]


def count_rolling_active_days(
    ledger: DataFrame, frames: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Count active days over the account's last N appearances and over the last N calendar days."""
    return _select_per_account_day(
        ledger,
        *(
            f"bigint({tl.active_in_last_appearances(n)}) AS active_days_last_{n}"
            for n in frames
        ),
        *(
            f"bigint({tl.active_in_last_days(n)}) AS calendar_days_last_{n}"
            for n in frames
        ),
    )


def count_period_active_days(ledger: DataFrame) -> DataFrame:
    """Count the account's active days in the full week and month, including later days, and add days_in_month."""
    return _select_per_account_day(
        ledger,
        *(
            f"bigint({masks.size(tl.full_period_mask(USER, grain))}) AS active_days_in_{grain.name}"
            for grain in PERIOD_GRAINS
        ),
        "days_in_month",
    )


def compute_prior_period_flags(ledger: DataFrame) -> DataFrame:
    """Flag segment membership in the previous calendar week and month."""
    return _select_per_account_day(
        ledger,
        *(
            f"int({tl.in_prior_period_expr(segment, grain)}) AS {segment.was_in}_last_{grain.name}"
            for grain in PERIOD_GRAINS
            for segment in _FLAG_SEGMENT_ORDER
        ),
    )
