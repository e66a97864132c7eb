"""Helpers for comparing results with each other and with DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playtally.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def query_duckdb(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its schema, with Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types),
                )
            ),
            result.fetchall(),
        )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = query_duckdb(data_dir, sql)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted


def query_duckdb_by_key(
    data_dir: str, sql: str, num_key_columns: int
) -> dict[tuple, tuple]:
    """Run a DuckDB query and map each row's leading key columns to its remaining values."""
    return index_by_key(query_duckdb(data_dir, sql)[1], num_key_columns)


def index_by_key(
    rows: DataFrame | Iterable[tuple], num_key_columns: int
) -> dict[tuple, tuple]:
    rows = _sort_rows(rows)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows), "a key is repeated"
    return rows_by_key


def get_parquet_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def count_rows_per_write_task(stored_df: DataFrame) -> list[int]:
    """Return the row count per task of a single write, based on the task numbers in the file names."""
    tasks_df = stored_df.selectExpr(
        "regexp_extract(input_file_name(), '/part-([0-9]+)-') AS task"
    )
    return [row_count for _, row_count in tasks_df.groupBy("task").count().collect()]


def get_max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition in the plan's final stage."""
    return max(
        Counter(
            row.task
            for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
        ).values()
    )


def get_plan_text(df: DataFrame, mode: str) -> str:
    """Return the query plan as text, without the AQE "Initial Plan" sections of the query and its subqueries."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    plan_lines, initial_plan_depth = [], math.inf
    for line in output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if line.endswith("== Initial Plan ==") else math.inf
        plan_lines.append(line)
    return "\n".join(plan_lines)
