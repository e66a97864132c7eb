"""Row-level validation rules for the five raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import masks
from playtally.functions.expressions import (
    sum_counts,
    explode_values,
    explode_rows,
    quoted,
)
from playtally.functions.joins import join_lookup
from playtally.sources.schemas import INGESTION_DATE_COLUMNS, SCHEMAS, UNIQUE_KEYS
from playtally.sources.tables import Tables


def _row_count_if(condition: str) -> str:
    return f"IF({condition}, copies, 0)"


_DUPLICATE_KEY_RULE = {"repeated_key": "copies - int(is_first_of_key)"}
_UNKNOWN_ACCOUNT_RULE = {"unknown_account": _row_count_if("is_unknown")}
_LOG_RULES = {
    "null_account": _row_count_if("account_id IS NULL"),
    "repeated_row": "copies - 1",
    **_UNKNOWN_ACCOUNT_RULE,
}

# For each table and rule, a SQL expression that counts how many `copies` of a distinct row violate the rule.
VALIDATION_RULES = {
    "accounts": {
        **_DUPLICATE_KEY_RULE,
        "undated": _row_count_if("firstplay_date IS NULL"),
        "null_flag": _row_count_if("is_player IS NULL"),
    },
    "sessions": {**_LOG_RULES, "undated": _row_count_if("session_start IS NULL")},
    "checkouts": {
        **_LOG_RULES,
        "undated": _row_count_if("event_timestamp IS NULL OR event_date IS NULL"),
        "no_headers": _row_count_if("headers IS NULL OR size(headers) = 0"),
    },
    "credit_prices": {
        **_DUPLICATE_KEY_RULE,
        "bad_price": _row_count_if("dollar_amount IS NULL OR dollar_amount < 0"),
    },
    "lifetime_revenue": {
        **_DUPLICATE_KEY_RULE,
        **_UNKNOWN_ACCOUNT_RULE,
        "undated": _row_count_if("first_spend_dt IS NULL"),
    },
}

# Maximum number of 64-bit rows in the bitmap of duplicate hashes, which bounds its broadcast size.
DUPLICATE_BITMAP_SIZE = 2**22

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def profile_logs(tables: Tables) -> DataFrame:
    """Count `rows` per account_id and per duplicated row_hash, scanning each log table once."""

    def profile_table(table: str) -> DataFrame:
        grouping_sets = [
            {"account_id": "account_id", "row_hash": "NULL"},
            {"account_id": "NULL", "row_hash": _row_hash_expr(table)},
        ]
        row_counts = (
            tables[table]
            .selectExpr(explode_rows(grouping_sets))
            .groupBy("account_id", "row_hash")
            .count()
        )
        return row_counts.filter("row_hash IS NULL OR count > 1").selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return reduce(
        DataFrame.union, map(profile_table, INGESTION_DATE_COLUMNS)
    ).withColumnRenamed("count", "rows")


def unknown_accounts(tables: Tables, log_profile: DataFrame) -> DataFrame:
    """Return (account_id, referring_rows) for accounts referenced by other tables but missing from `accounts`."""
    references = log_profile.select("account_id", "rows").union(
        tables["lifetime_revenue"].selectExpr("account_id", "1L")
    )
    reference_counts = (
        references.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.expr("sum(rows) AS referring_rows"))
    )
    return reference_counts.join(tables["accounts"], "account_id", "left_anti")


def find_candidate_violations(
    table: str, tables: Tables, log_profile: DataFrame, unknown_ids: DataFrame
) -> DataFrame:
    """Filter a log table during the scan to rows that violate a rule or may be duplicates (`may_repeat`).

    Duplicate hashes are recorded in a fixed-size bitmap, similar to a Bloom filter. As it fills up, more false
    positives are passed on to the exact comparison.
    """
    slot_expr = f"pmod(row_hash, {DUPLICATE_BITMAP_SIZE}) AS slot"
    bit_expr = masks.single_bit("int(shiftright(row_hash, 58))")
    duplicate_hashes = log_profile.filter(
        f"table_name = '{table}' AND row_hash IS NOT NULL"
    )
    bitmap = duplicate_hashes.groupBy(F.expr(slot_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS marks")
    )
    hashed_rows = (
        tables[table]
        .selectExpr("*", f"{_row_hash_expr(table)} AS row_hash")
        .selectExpr("*", slot_expr)
    )
    flagged_rows = hashed_rows.join(F.broadcast(bitmap), "slot", "left").selectExpr(
        *SCHEMAS[table].names,
        f"coalesce(marks & {bit_expr} != 0, false) AS may_repeat",
        "1L AS copies",
    )
    return _flag_unknown_accounts(flagged_rows, unknown_ids).filter(
        f"may_repeat OR {_violates_any_rule_expr(table)}"
    )


def find_violations(
    tables: Tables, candidates: Mapping[str, DataFrame], unknown_ids: DataFrame
) -> DataFrame:
    """Return (table_name, rule, record, bad_rows): each distinct invalid row as JSON, with its violation count.

    Duplicates are counted instead of listed, so the output does not grow with the number of copies. `candidates` maps
    each log table to its persisted `find_candidate_violations` output. Only its possible duplicates are shuffled.
    """
    deduplicated = {
        table: _deduplicate_log_rows(df) for table, df in candidates.items()
    }
    deduplicated |= {
        table: _deduplicate_keyed_rows(table, tables[table], unknown_ids)
        for table in UNIQUE_KEYS
    }
    return reduce(
        DataFrame.unionByName,
        (_find_table_violations(table, df) for table, df in deduplicated.items()),
    )


def build_validation_report(
    tables: Tables, log_profile: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return one row per table and rule, with the table's row count and the number of bad rows in `violations`."""

    def count_rows(table: str) -> DataFrame:
        if table in UNIQUE_KEYS:
            return tables[table].selectExpr("count(*) AS total_rows")
        account_counts = log_profile.filter(
            f"table_name = '{table}' AND row_hash IS NULL"
        )
        return account_counts.selectExpr(f"{sum_counts('rows')} AS total_rows")

    row_counts = (
        count_rows(table).selectExpr(
            f"'{table}' AS table_name",
            f"{explode_values(map(quoted, rules))} AS rule",
            "total_rows",
        )
        for table, rules in VALIDATION_RULES.items()
    )
    violation_counts = violations.groupBy("table_name", "rule").agg(
        F.expr("sum(bad_rows) AS bad_rows")
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(violation_counts, ["table_name", "rule"], "left")
        .fillna(0, ["bad_rows"])
    )


def _row_hash_expr(table: str) -> str:
    return f"xxhash64({', '.join(SCHEMAS[table].names)})"


def _violates_any_rule_expr(table: str) -> str:
    return " OR ".join(
        f"{count_expr} > 0" for count_expr in VALIDATION_RULES[table].values()
    )


def _flag_unknown_accounts(df: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    return join_lookup(
        df, unknown_ids.selectExpr("account_id", "true AS is_unknown"), "account_id"
    )


def _deduplicate_log_rows(candidates: DataFrame) -> DataFrame:
    deduplicated = (
        candidates.filter("may_repeat")
        .groupBy(candidates.drop("copies").columns)
        .agg(F.expr("count(*) AS copies"))
    )
    return candidates.filter("NOT may_repeat").unionByName(deduplicated)


def _deduplicate_keyed_rows(
    table: str, df: DataFrame, unknown_ids: DataFrame
) -> DataFrame:
    key_window_spec = (
        f"PARTITION BY {UNIQUE_KEYS[table]} ORDER BY {', '.join(df.columns)}"
    )
    distinct_rows = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    ranked_rows = distinct_rows.selectExpr(
        "*", f"row_number() OVER ({key_window_spec}) = 1 AS is_first_of_key"
    )
    return (
        _flag_unknown_accounts(ranked_rows, unknown_ids)
        if "unknown_account" in VALIDATION_RULES[table]
        else ranked_rows
    )


def _find_table_violations(table: str, distinct_rows: DataFrame) -> DataFrame:
    unpivot_expr = explode_rows(
        {"rule": quoted(rule), "bad_rows": count_expr}
        for rule, count_expr in VALIDATION_RULES[table].items()
    )
    return (
        distinct_rows.filter(_violates_any_rule_expr(table))
        .withColumn(
            "record", F.to_json(F.struct(*SCHEMAS[table].names), _LOSSLESS_JSON_OPTIONS)
        )
        .selectExpr("record", unpivot_expr)
        .filter("bad_rows > 0")
        .selectExpr(f"'{table}' AS table_name", "rule", "record", "bad_rows")
    )
