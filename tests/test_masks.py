"""Tests that each bitmask SQL expression matches a Python reference implementation on lists of days."""

import random
from datetime import date, timedelta

from playtally.functions import masks

MONTH = date(2024, 1, 1)
FULL_MASK = 2**31 - 1


def mask_to_days(mask: int) -> list[int]:
    return [day for day in range(64) if mask >> day & 1]


def days_to_mask(days) -> int:
    return sum(1 << day for day in days)


EXPRESSIONS = {
    masks.is_bit_set("mask", "n"): lambda days, superset, n: n in days,
    masks.size("mask"): lambda days, superset, n: len(days),
    masks.before("mask", "n"): lambda days, superset, n: days_to_mask(
        day for day in days if day < n
    ),
    masks.bits_through("mask", "n"): lambda days, superset, n: days_to_mask(
        day for day in days if day <= n
    ),
    masks.bit_slice("mask", "n", 7): lambda days, superset, n: days_to_mask(
        day - n for day in days if n <= day < n + 7
    ),
    masks.first("mask"): lambda days, superset, n: min(days, default=None),
    masks.last("mask"): lambda days, superset, n: max(days, default=None),
    masks.last_date("mask"): lambda days, superset, n: (
        MONTH + timedelta(days=days[-1]) if days else None
    ),
    masks.highest_bit_in("wider", "mask"): lambda days, superset, n: max(
        superset, default=None
    )
    in days,
    masks.bits_since_date(
        "mask", "date_add(month, 5 * n - 70)"
    ): lambda days, superset, n: days_to_mask(day for day in days if day >= 5 * n - 70),
    masks.bits_since_date("mask", "NULL"): lambda days, superset, n: 0,
    masks.compress_bits("mask", "wider"): lambda days, superset, n: days_to_mask(
        map(superset.index, days)
    ),
    masks.rotate_left(
        masks.rotate_left("mask", "9 * n"), "5 - 9 * n"
    ): lambda days, superset, n: days_to_mask(day + 5 for day in days),
}


def test_expressions_match_python_reference(spark):
    rng = random.Random(0)
    edge_cases = [
        0,
        FULL_MASK,
        *(2**day for day in range(31)),
        *(2**day - 1 for day in range(31)),
    ]
    cases = [
        (
            mask,
            mask | rng.choice([0, FULL_MASK, rng.getrandbits(31)]),
            rng.randrange(31),
        )
        for mask in edge_cases * 5
        + [rng.getrandbits(31) & rng.getrandbits(31) for _ in range(500)]
    ]
    df = spark.createDataFrame(
        [(*case, MONTH) for case in cases],
        "mask BIGINT, wider BIGINT, n INT, month DATE",
    )
    for mask, superset, n, *results in df.selectExpr(
        "mask", "wider", "n", *EXPRESSIONS
    ).collect():
        expected = {
            sql: reference(mask_to_days(mask), mask_to_days(superset), n)
            for sql, reference in EXPRESSIONS.items()
        }
        assert dict(zip(EXPRESSIONS, results)) == expected
