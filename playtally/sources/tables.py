"""Read the five input tables from files, a catalog, or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from playtally.functions.joins import estimate_size_bytes
from playtally.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SchemaError,
    validate_schema,
)
from playtally.sources.storage import Folder, run_concurrently


def get_table_path(data_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or folder, such as `<data_dir>/sessions.parquet`."""
    return f"{data_dir.rstrip('/')}/{table}.{file_format}"


class Tables:
    """The input tables, accessed by name as in `tables["sessions"]`. Each is loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @property
    def id_type(self) -> str:
        """The SQL type of `account_id`, which may be a string in catalog tables."""
        return self["accounts"].schema["account_id"].dataType.simpleString()

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, e.g. to use a single batch instead of the full log."""
        return Tables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> Tables:
        """Wrap existing DataFrames, casting their columns to the declared types."""
        return cls(lambda table: conform_to_schema(table, tables[table]))

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: Mapping[str, str]) -> Tables:
        """Read catalog tables or views. `names` maps input table names to catalog names where they differ."""
        return cls(
            lambda table: conform_to_schema(table, spark.table(names.get(table, table)))
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> Tables:
        """Read the files under `data_dir` with the declared schemas.

        Spark would silently fill a missing column with nulls, so opening such a table raises `SchemaError` instead.
        """
        return cls(
            lambda table: _read_files(
                spark, table, get_table_path(data_dir, table, file_format), file_format
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, data: Source) -> Tables:
        return data if isinstance(data, Tables) else cls.from_files(spark, data)


# A query's input: the path to a folder of Parquet tables, or a `Tables` backed by a catalog or any other source.
Source = str | Tables

# Schema inference triggers a Spark job, so a path is revalidated only when its modification time or size changes.
_checked_versions: dict[str, tuple[int, int]] = {}


def _read_files(
    spark: SparkSession, table: str, path: str, file_format: str
) -> DataFrame:
    df = spark.read.load(path, file_format, SCHEMAS[table])
    fingerprint = Folder(spark, path).modified_at(), estimate_size_bytes(df)
    # Skip validation for a log table with no files yet, since there is no schema to infer.
    if (
        file_format in ("parquet", "orc")
        and _checked_versions.get(path) != fingerprint
        and fingerprint[1]
    ):
        validate_schema(
            table, spark.read.load(path, file_format).schema, OPTIONAL_COLUMNS
        )
        _checked_versions[path] = fingerprint
    return df


def validate_file_schemas(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = tuple(SCHEMAS),
    file_format: str = "parquet",
) -> None:
    """Validate Parquet or ORC file schemas against the declared schemas, treating optional columns as required."""

    def validate_table(table: str) -> None:
        validate_schema(
            table,
            spark.read.load(
                get_table_path(data_dir, table, file_format), file_format
            ).schema,
        )

    run_concurrently(spark, validate_table, tables)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select a table's declared columns and cast them to the declared types. Values that fail to cast become null.

    `account_id` is opaque and keeps its type. `load_date` is optional, as only jobs for late-arriving data need it.
    """
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    missing = [
        name
        for name in SCHEMAS[table].names
        if name not in actual_types and name not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise SchemaError(f"table {table}: missing {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{_converted(column, actual_types.get(column.name))} AS {column.name}"
            for column in SCHEMAS[table]
        )
    )


def _converted(target_field: StructField, actual_type: DataType | None) -> str:
    if actual_type is None:
        return f"CAST(NULL AS {target_field.dataType.simpleString()})"
    if target_field.name == "account_id" or actual_type == target_field.dataType:
        return target_field.name
    if isinstance(actual_type, TimestampType) and isinstance(
        target_field.dataType, TimestampNTZType
    ):
        # A plain cast would return the wall-clock time in the session time zone rather than in UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({target_field.name})"
    return f"try_cast({target_field.name} AS {target_field.dataType.simpleString()})"
