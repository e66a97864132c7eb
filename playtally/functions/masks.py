"""Sets of days encoded as BIGINT bitmasks: bit 0 is the first day of a period, bit 1 the second, and so on.

A bitmask stores a whole month of an account's activity in a single row. Masks are merged with `bit_or`,
which is idempotent and supports map-side aggregation. Counting days, finding the first day or checking for
earlier activity then takes a few integer operations instead of a sorted window over account-days.
"""

SqlExpr = str | int


def single_bit(position: SqlExpr) -> str:
    """Return a mask with only the bit at `position` set."""
    return f"(1L << ({position}))"


def day_bit(day: str) -> str:
    """Return a mask with only the bit for the date's day of month set."""
    return single_bit(f"dayofmonth({day}) - 1")


def is_bit_set(mask: str, position: SqlExpr) -> str:
    return f"((({mask}) & {single_bit(position)}) != 0)"


def size(mask: str) -> str:
    return f"bit_count({mask})"


def before(mask: str, position: SqlExpr) -> str:
    """Keep the bits strictly below `position`."""
    return f"(({mask}) & ({single_bit(position)} - 1))"


def bits_through(mask: str, position: SqlExpr) -> str:
    """Keep the bits up to and including `position`."""
    return before(mask, f"{position} + 1")


def bits_from(mask: str, start: SqlExpr) -> str:
    """Shift right so that bit `start` becomes bit 0. Spark cannot parse the >>> operator inside an array or struct."""
    return f"shiftrightunsigned({mask}, {start})"


def bit_slice(mask: str, start: SqlExpr, length: SqlExpr) -> str:
    """Extract `length` bits beginning at `start`, shifted down to bit 0."""
    return before(bits_from(mask, start), length)


def first(mask: str) -> str:
    """Return the position of the lowest set bit (the earliest day), or null for an empty mask."""
    return f"CASE WHEN ({mask}) != 0 THEN bit_count((({mask}) - 1) & ~({mask})) END"


def last(mask: str) -> str:
    """Return the position of the highest set bit (the latest day) of a monthly mask, or null for an empty mask.

    Adding 0.5 keeps the logarithm away from integers, where floating-point error could cause an off-by-one result.
    """
    return f"CASE WHEN ({mask}) != 0 THEN CAST(log2(({mask}) + 0.5D) AS INT) END"


def highest_bit_in(mask: str, subset: str) -> str:
    """Test whether the highest set bit of `mask` is in `subset`. The part containing that bit is numerically larger."""
    return f"((({mask}) & ({subset})) > (({mask}) & ~({subset})))"


def bits_since_date(mask: str, day: str, month: str = "month") -> str:
    """Keep the bits of a monthly mask on or after the date `day`. The result is empty if `day` is null."""
    return f"(({mask}) & (-1L << least(greatest(coalesce(datediff({day}, {month}), 31), 0), 31)))"


def first_date(mask: str, start: str = "month") -> str:
    return f"date_add({start}, {first(mask)})"


def last_date(mask: str, start: str = "month") -> str:
    return f"date_add({start}, {last(mask)})"


def compress_bits(mask: str, selector: str) -> str:
    """Compress a monthly mask to the positions set in `selector`, which must be a superset of `mask`.

    Each bit moves to the position given by the number of selector bits below it. For most months the two masks
    are equal, and a fast path skips the loop.
    """
    compressed_bit = f"IF({is_bit_set(mask, 'day')}, {single_bit(size(before(selector, 'day')))}, 0L)"
    loop_expr = (
        f"aggregate(sequence(0, 30), 0L, (so_far, day) -> so_far | {compressed_bit})"
    )
    return f"IF({mask} = {selector}, {single_bit(size(selector))} - 1, {loop_expr})"


def rotate_left(mask: str, distance: SqlExpr) -> str:
    """Rotate a 64-bit mask left. Relies on shift distances being taken modulo 64."""
    return f"((({mask}) << ({distance})) | {bits_from(mask, f'-({distance})')})"


EXPLODE_MONTH_POSITIONS = "explode(sequence(0, 30))"
