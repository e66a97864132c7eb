"""Small input tables for the tests. Every account, session and payment here is made up."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.sources.schemas import SCHEMAS

VALID_HEADERS = (("producer_type", "Player"), ("producer_env", "prod"))
PRICES = [(500, Decimal("4.99")), (1000, Decimal("9.99")), (1500, Decimal("14.99"))]


def to_epoch_millis(day: date, hour: int = 12) -> int:
    return ((day - date(1970, 1, 1)).days * 24 + hour) * 3_600_000


def make_date_range(first: date, count: int) -> list[date]:
    return [first + timedelta(days=offset) for offset in range(count)]


def session(account, day: date, landed: date | None = None) -> tuple:
    return account, datetime.combine(day, time(12)), landed or day


def make_checkout(account, day: date, credits=500, **changes) -> tuple:
    """A message that passes every test, unless `changes` replaces some of its columns."""
    message = {
        "account_id": account,
        "event_timestamp": to_epoch_millis(day),
        "event_date": day,
        "premium_credit": credits,
        "request_state": "SUCCESS",
        "provider": "store",
        "headers": VALID_HEADERS,
    }
    return tuple((message | changes).values())


def append_parquet_file(folder, table: str, rows) -> None:
    """Land one more Parquet file in a table's folder."""
    target = Path(folder, f"{table}.parquet")
    target.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row)) for row in rows]
    name = f"part-{len(list(target.iterdir())):03}.parquet"
    # A stream must never see half a file, and ignores names that start with an underscore.
    pq.write_table(pa.Table.from_pylist(records, schema), target / f"_{name}")
    (target / f"_{name}").rename(target / name)


def write_tables(folder, **rows) -> str:
    """Write the five tables under `folder`; those not given are empty."""
    for table in SCHEMAS:
        append_parquet_file(folder, table, rows.get(table, []))
    return str(folder)


_CREDITS = [500, 500, 1000, 1500, None, 0, 50, 70, 777, -500]
_EDGE_CASE_HEADERS = [
    None,
    [],
    [None, *VALID_HEADERS],
    [("producer_type", "Player")],
    [("producer_type", "player")],
    [("producer_type", None), ("producer_type", "Player")],
    [*VALID_HEADERS, ("producer_env", "StAgInG")],
    [*VALID_HEADERS, ("producer_env", None)],
    [*VALID_HEADERS, (None, "TEST")],
    [
        *VALID_HEADERS,
        (None, "retry"),
        ("note", None),
        ("Producer_Env", "dev"),
        ("producer_env", "test "),
    ],
    VALID_HEADERS[::-1],
]
_EDGE_CASE_MESSAGES = [
    *({"headers": headers} for headers in _EDGE_CASE_HEADERS),
    *(
        {"request_state": state}
        for state in (None, "succeeded", "success", "SUCCESS ", "REFUNDED")
    ),
    *(
        {"provider": provider}
        for provider in (None, "", "  ", "Dev", " test", " STORE ", "CAFÉ")
    ),
    *(
        {"event_timestamp": stamp}
        for stamp in (
            None,
            -1,
            1_700_000_000,
            2**63 - 1,
            -(2**63),
            to_epoch_millis(date(2025, 2, 1)),
        )
    ),
    *(
        {"event_date": day}
        for day in (None, date(2023, 8, 10), date(2025, 1, 15), date(2025, 1, 16))
    ),
    *(
        {"event_timestamp": to_epoch_millis(day, 23)}
        for day in (date.min, date(2023, 7, 31), date(2023, 8, 9), date.max)
    ),
    {"account_id": None},
]


def generate_edge_case_rows(
    seed: int, accounts: int = 60, first: date = date(2023, 7, 20), days: int = 555
) -> dict[str, list]:
    """Random tables, dense in the hard cases.

    They have long gaps, many payment-only days, negative and missing prices, wrong clocks, late and repeated
    rows, unknown accounts and nulls in every column that allows them.
    """
    rng = random.Random(seed)
    calendar = make_date_range(first, days)
    tables = {name: [] for name in SCHEMAS}
    tables["credit_prices"] = [
        *PRICES,
        (0, Decimal("1.25")),
        (50, Decimal("0")),
        (70, None),
        (-500, Decimal("-4.99")),
    ]

    def near(day: date) -> date | None:
        return rng.choice(
            [
                day,
                day,
                day,
                day + timedelta(days=rng.randint(-9, 9)),
                None,
                date(1970, 1, 1),
            ]
        )

    for account in range(-2, accounts):
        joined = rng.choice([rng.randrange(days), rng.randrange(40)])
        stay = calendar[joined : joined + rng.choice([1, 20, 120, days])]
        plays = rng.choice([0, 0.03, 0.3, 0.8, 1])
        buys = rng.choice([0, 0.02, 0.1, 0.4])
        if account % 20 != 19:
            tables["accounts"].append(
                (account, rng.choice([True] * 6 + [None, False]), near(stay[0]))
            )
        if buys or account % 5 == 0:
            tables["lifetime_revenue"].append((account, near(rng.choice(stay[:30]))))
        for day in stay:
            landed = day + timedelta(days=rng.choice([0] * 12 + [1, 2, 3, 40]))
            if rng.random() < plays:
                start = datetime.combine(day, rng.choice([time.min, time(7), time.max]))
                row = (account, start, rng.choice([landed] * 30 + [None]))
                tables["sessions"] += [row] * rng.choice([1, 1, 1, 2])
            while rng.random() < buys:
                changes = {
                    "event_date": landed,
                    "event_timestamp": to_epoch_millis(day, rng.choice([0, 23])),
                }
                if rng.random() < 0.2:
                    changes["headers"] = [
                        ("trace_id", f"attempt-{day:%Y-%m}"),
                        *VALID_HEADERS,
                    ]
                    changes["request_state"] = rng.choice(
                        ["SUCCESS", "SUCCESS", "PENDING", "declined", "REFUNDED"]
                    )
                changes |= (
                    rng.choice(_EDGE_CASE_MESSAGES) if rng.random() < 0.25 else {}
                )
                message = make_checkout(account, day, rng.choice(_CREDITS), **changes)
                tables["checkouts"] += [message] * rng.choice([1, 1, 1, 1, 2])
    tables["sessions"] += [
        (None, datetime(2024, 1, 1), None),
        (1, None, first),
        (None, None, None),
    ] * 2
    tables["sessions"] += [
        (2, datetime(2030, 1, 1), first),
        (3, datetime(2000, 1, 1), first),
    ]
    rng.shuffle(tables["sessions"])
    rng.shuffle(tables["checkouts"])
    return tables
