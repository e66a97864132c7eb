"""SQL expression helpers for monetary amounts, ratios and unpivoting."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(sql) for sql in sql_exprs]


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def to_money(amount: str) -> str:
    """Cast a dollar amount to DECIMAL(18, 2), treating null as zero."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(18, 2))"


def to_cents(amount: str) -> str:
    """Convert dollars to BIGINT cents. Decimal sums exceed 64 bits, which is slow in high-cardinality aggregations."""
    return f"bigint(({amount}) * 100)"


def from_cents(cents: str) -> str:
    return to_money(f"({cents}) * 0.01")


def money_sum(amount: str, condition: str | None = None) -> str:
    """Sum `amount`, optionally filtered by `condition`. The result is zero if no rows match."""
    return to_money(
        f"sum({amount}) FILTER (WHERE {condition})" if condition else f"sum({amount})"
    )


def count_where(condition: str) -> str:
    """Count the rows that satisfy `condition`.

    Avoids FILTER clauses: codegen puts them all in one method, and thirty make it too large for the JVM to compile.
    """
    return f"coalesce(sum(IF({condition}, 1L, 0L)), 0L)"


def sum_counts(count: str, condition: str | None = None) -> str:
    """Sum partial counts, optionally filtered by `condition`. The result is zero if no rows match."""
    return (
        f"coalesce(sum({count}) FILTER (WHERE {condition}), 0)"
        if condition
        else f"coalesce(sum({count}), 0)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null when the denominator is zero or null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def explode_rows(rows: Iterable[Mapping[str, object]]) -> str:
    """Build a generator that expands each input row into one row per mapping of column name to SQL expression."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in row.items()) + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def explode_values(values: Iterable[object]) -> str:
    """Build a generator that repeats each input row once per SQL expression in `values`."""
    return f"explode(array({', '.join(map(str, values))}))"
