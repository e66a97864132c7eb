"""The declared schemas of the five input tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_HEADERS = ArrayType(StructType().add("key", StringType()).add("value", StringType()))


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "accounts": _schema(
        account_id=LongType(), is_player=BooleanType(), firstplay_date=DateType()
    ),
    "sessions": _schema(
        account_id=LongType(), session_start=TimestampNTZType(), load_date=DateType()
    ),
    "checkouts": _schema(
        account_id=LongType(),
        event_timestamp=LongType(),
        event_date=DateType(),
        premium_credit=LongType(),
        request_state=StringType(),
        provider=StringType(),
        headers=_HEADERS,
    ),
    "credit_prices": _schema(
        premium_credit=LongType(), dollar_amount=DecimalType(18, 2)
    ),
    "lifetime_revenue": _schema(account_id=LongType(), first_spend_dt=DateType()),
}

# The ingestion date column of each log table.
INGESTION_DATE_COLUMNS = {"sessions": "load_date", "checkouts": "event_date"}

# Required only by jobs that handle late-arriving data.
OPTIONAL_COLUMNS = ("load_date",)

# The log tables have no unique key. In these tables, a duplicate key would cause join fan-out.
UNIQUE_KEYS = {
    "accounts": "account_id",
    "credit_prices": "premium_credit",
    "lifetime_revenue": "account_id",
}


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has a column of the wrong type."""


def validate_schema(
    table: str, actual_schema: StructType, optional_columns: Collection[str] = ()
) -> None:
    """Raise `SchemaError` if a required column is missing or a type does not match. Extra columns are allowed."""
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    errors = []
    for column in SCHEMAS[table]:
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types and column.name not in optional_columns:
            errors.append(f"column {column.name} is missing")
        elif actual_types.get(column.name, expected_type) != expected_type:
            errors.append(
                f"column {column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
