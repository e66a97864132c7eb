"""Small synthetic text corpora for the tests."""

import os
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñi kö".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id doc variant bytes size count spans start end words salt node tile cell host score predicted secrets "
    "document origin stripe draw epoch copies digest payload key section chat fingerprint component_id identity "
    "leaked_id sketch place"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_dataframe(spark, rows, schema: str, partitions: int = 3):
    """Build a DataFrame from `rows`, adding each of `CLASHING_COLUMNS` to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {name: F.lit("in the way") for name in CLASHING_COLUMNS}
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def documents(spark, rows):
    return make_dataframe(spark, rows, "doc_id long, text string")


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def normalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(os.path.join(data_dir, f"{table}.parquet")).create_view(
            table
        )
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert normalize_rows(result_df.collect()) == normalize_rows(expected.fetchall())
