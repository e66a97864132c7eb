"""Build the timeline: one row per account-day, with the account's preceding and following activity.

Lookback and lookahead use window functions over the ledger's account-months, which are about ten
times fewer than account-days. Days are exploded afterwards and are never sorted or shuffled.
Operators select the columns they need, and Spark prunes the rest, including unused window functions.

To look back across a month boundary, the month's bitmask is shifted left by LOOKBACK_BITS and the low bits
are filled with the preceding days. These extended masks are the `*_strip` columns. For an account active on
28 and 31 May and on 2 June, June's user_days has bit 1 set, and its user_strip has bits 28, 31 and 33 set.
A date range that ends in June, such as last week or the last 30 days, is then a contiguous slice of that mask.

In this module, "today" is the current row's metric_date, and an "appearance" is a day set in present_days.
"""

from pyspark.sql import DataFrame

from playtally.functions import masks
from playtally.functions.dates import DAY, MONTH, Grain, days_in_month
from playtally.operators.ledger import present_days
from playtally.segments import SEGMENTS, Segment

LOOKBACK_BITS = 32
MAX_FRAME_DAYS = 31

_ACCOUNT_WINDOW_SPEC = "PARTITION BY account_id ORDER BY month"
_CURRENT_DAY_OFFSET = f"{LOOKBACK_BITS} + day_in_month"
_WEEK_START_OFFSET = f"{_CURRENT_DAY_OFFSET} - day_in_week"
_MASK_NAMES = ("present", *(segment.name for segment in SEGMENTS))


def build_timeline(ledger: DataFrame) -> DataFrame:
    """Return one row per account-day, with the columns that this module's expressions require."""
    return present_days(
        _add_appearance_mask(_add_adjacent_month_columns(ledger))
    ).selectExpr("*", "(first_weekday + day_in_month) % 7 AS day_in_week")


def period_start(grain: Grain) -> str:
    """Return SQL for the first day of the current period."""
    return (
        "metric_date" if grain is DAY else f"date_sub(metric_date, day_in_{grain.name})"
    )


def so_far(mask_name: str, grain: Grain) -> str:
    """Return SQL for the period-to-date bitmask, including today. `mask_name` is a segment name or "present"."""
    if grain is MONTH:
        return masks.bits_through(f"{mask_name}_days", "day_in_month")
    if grain is DAY:
        return masks.bit_slice(f"{mask_name}_days", "day_in_month", 1)
    return masks.bit_slice(f"{mask_name}_strip", _WEEK_START_OFFSET, "day_in_week + 1")


def full_period_mask(segment: Segment, grain: Grain) -> str:
    """Return SQL for the segment's bitmask over the entire current week or month, including days after today."""
    if grain is MONTH:
        return segment.days
    return seven_day_mask(segment, days_back="day_in_week")


def seven_day_mask(segment: Segment, days_back: masks.SqlExpr = 0) -> str:
    """Return SQL for the segment's bitmask over the seven days starting `days_back` (0 to 6) days before today."""
    next_month_mask = (
        f"{segment.name}_next_month << (days_in_month - day_in_month + {days_back})"
    )
    return masks.before(
        f"{masks.bits_from(f'{segment.name}_strip', f'{_CURRENT_DAY_OFFSET} - {days_back}')} | ({next_month_mask})",
        7,
    )


def in_segment_to_date_expr(segment: Segment, grain: Grain) -> str:
    """Return SQL for whether the account has been in the segment in the current period, up to and including today."""
    return f"({so_far(segment.name, grain)} != 0)"


def is_first_in_period_expr(mask_name: str, grain: Grain) -> str:
    """Return SQL for whether today is the first day of the period that is set in the account's `mask_name` mask."""
    return f"({so_far(mask_name, grain)} = {masks.single_bit(0 if grain is DAY else f'day_in_{grain.name}')})"


def in_prior_period_expr(segment: Segment, grain: Grain) -> str:
    """Return SQL for whether the account was in the segment during the previous calendar period."""
    if grain is MONTH:
        return f"({segment.name}_last_month != 0)"
    if grain is DAY:
        return masks.is_bit_set(f"{segment.name}_strip", f"{_CURRENT_DAY_OFFSET} - 1")
    return f"({masks.bit_slice(f'{segment.name}_strip', f'{_WEEK_START_OFFSET} - 7', 7)} != 0)"


def in_segment_when_last_seen_expr(segment: Segment) -> str:
    """Return SQL for whether the account was in the segment on its previous appearance, regardless of the gap."""
    earlier_days_mask = masks.before("present_days", "day_in_month")
    return f"IF({earlier_days_mask} = 0, {segment.name}_when_last_seen, {masks.highest_bit_in(earlier_days_mask, segment.days)})"


def last_seen_date_expr() -> str:
    """Return SQL for the date of the account's previous appearance, or null if there is none."""
    return f"coalesce({masks.last_date(masks.before('present_days', 'day_in_month'))}, last_seen_before_month)"


def active_in_last_days(frame: int) -> str:
    """Return SQL that counts active days in the last `frame` calendar days, including today."""
    return _active_days_in_frame_expr(
        "user_strip | older_user_strip", _CURRENT_DAY_OFFSET, frame
    )


def active_in_last_appearances(frame: int) -> str:
    """Return SQL that counts active days in the account's last `frame` appearances, including today."""
    current_offset = (
        f"{LOOKBACK_BITS} + {masks.size(masks.before('present_days', 'day_in_month'))}"
    )
    return _active_days_in_frame_expr("appearance_strip", current_offset, frame)


def _active_days_in_frame_expr(
    extended_mask: str, current_offset: str, frame: int
) -> str:
    if not 1 <= frame <= MAX_FRAME_DAYS:
        raise ValueError(
            f"a rolling frame must be 1 to {MAX_FRAME_DAYS} long, not {frame}"
        )
    return masks.size(
        masks.bit_slice(extended_mask, f"{current_offset} - {frame - 1}", frame)
    )


def _add_adjacent_month_columns(ledger: DataFrame) -> DataFrame:
    """Add lookback and lookahead columns derived from the account's preceding and following rows."""
    lag_lead_columns = ("month", *(f"{mask_name}_days" for mask_name in _MASK_NAMES))
    appearance_count_expr = masks.size("present_days")
    with_lag_lead = ledger.selectExpr(
        "*",
        *(
            f"lag({column}, 2) OVER ({_ACCOUNT_WINDOW_SPEC}) AS older_{column}"
            for column in ("month", "user_days")
        ),
        *(
            f"lag({column}) OVER ({_ACCOUNT_WINDOW_SPEC}) AS previous_{column}"
            for column in lag_lead_columns
        ),
        *(
            f"lead({column}) OVER ({_ACCOUNT_WINDOW_SPEC}) AS next_{column}"
            for column in lag_lead_columns
        ),
        f"CAST(sum({appearance_count_expr}) OVER ({_ACCOUNT_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) - {appearance_count_expr} AS INT)"
        " AS earlier_appearances",
    )

    def lookback_mask_expr(prefix: str, mask_name: str) -> str:
        days_back = f"least(datediff(month, {prefix}_month), 63)"
        return f"coalesce({masks.bits_from(f'{prefix}_{mask_name}_days << {LOOKBACK_BITS}', days_back)}, 0L)"

    def adjacent_month_mask_expr(prefix: str, segment: Segment) -> str:
        return f"IF(abs(datediff(month, {prefix}_month)) <= 31, {prefix}_{segment.days}, 0L)"

    return with_lag_lead.selectExpr(
        *ledger.columns,
        "earlier_appearances",
        "weekday(month) AS first_weekday",
        f"{days_in_month('month')} AS days_in_month",
        f"{masks.last_date('previous_present_days', 'previous_month')} AS last_seen_before_month",
        *(
            f"({mask_name}_days << {LOOKBACK_BITS}) | {lookback_mask_expr('previous', mask_name)} AS {mask_name}_strip"
            for mask_name in _MASK_NAMES
        ),
        # A 30-day lookback from early March reaches into January, which can be two rows back.
        f"{lookback_mask_expr('older', 'user')} AS older_user_strip",
        *(
            f"{adjacent_month_mask_expr('previous', segment)} AS {segment.name}_last_month"
            for segment in SEGMENTS
        ),
        *(
            f"{adjacent_month_mask_expr('next', segment)} AS {segment.name}_next_month"
            for segment in SEGMENTS
        ),
        *(
            f"coalesce({masks.highest_bit_in('previous_present_days', f'previous_{segment.days}')}, false)"
            f" AS {segment.name}_when_last_seen"
            for segment in SEGMENTS
        ),
    )


def _add_appearance_mask(account_months: DataFrame) -> DataFrame:
    """Add appearance_strip, which is like user_strip but indexed by appearance instead of calendar day.

    Recent appearances can span many months, so each month writes its flags to a 64-bit ring buffer, offset by the
    account's running appearance count. The months that start within the last 62 appearances cover the latest 32
    and cannot overlap in the buffer, so their bitwise OR can be rotated back to form the lookback bits.
    """
    ring_buffer_expr = (
        f"coalesce(bit_or({masks.rotate_left('appearances', 'earlier_appearances')}) OVER ("
        "PARTITION BY account_id ORDER BY earlier_appearances RANGE BETWEEN 62 PRECEDING AND 1 PRECEDING), 0L)"
    )
    lookback_mask = masks.before(
        masks.rotate_left("recent_ring", f"{LOOKBACK_BITS} - earlier_appearances"),
        LOOKBACK_BITS,
    )
    return (
        account_months.selectExpr(
            "*", f"{masks.compress_bits('user_days', 'present_days')} AS appearances"
        )
        .selectExpr("*", f"{ring_buffer_expr} AS recent_ring")
        .selectExpr(
            "*",
            f"(appearances << {LOOKBACK_BITS}) | {lookback_mask} AS appearance_strip",
        )
    )
