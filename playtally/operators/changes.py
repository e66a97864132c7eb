"""Deltas between table snapshots, used by incremental jobs to update their results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs


def compute_net_totals(
    added: Sequence[DataFrame], subtracted: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Sum each non-key column over `added` minus `subtracted`, grouped by `keys`. All-zero rows are dropped."""
    measure_types = {
        field.name: field.dataType.simpleString()
        for field in added[0].schema
        if field.name not in keys
    }
    negated = (
        df.selectExpr(*keys, *(f"-{name} AS {name}" for name in measure_types))
        for df in subtracted
    )
    sum_exprs = exprs(
        *(
            f"CAST(sum({name}) AS {dtype}) AS {name}"
            for name, dtype in measure_types.items()
        )
    )
    net_totals = (
        reduce(DataFrame.unionByName, [*added, *negated]).groupBy(*keys).agg(*sum_exprs)
    )
    return net_totals.filter(" OR ".join(f"{name} != 0" for name in measure_types))


def find_changed_accounts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the account_id of each row in the symmetric difference. Neither input may contain duplicate rows."""
    row_counts = (
        left.unionByName(right).groupBy(*left.columns).agg(F.expr("count(*) AS copies"))
    )
    return row_counts.filter("copies = 1").select("account_id")
