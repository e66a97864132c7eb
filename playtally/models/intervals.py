"""Bootstrap confidence intervals for average revenue per monthly active customer (ARPMAC)."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES_PER_TASK = 500


def arpmac_interval(
    ledger: DataFrame, resamples: int = 2000, confidence: float = 0.95, seed: int = 7
) -> DataFrame:
    """Compute each month's revenue per active customer with a percentile bootstrap interval over its accounts.

    Accounts with the same spend and customer status are interchangeable, so each resample is one multinomial draw
    over those groups. The number of groups grows only with the square root of revenue, since the distinct amounts
    in cents must add up to it. Draws are seeded by month and batch, so reruns and task retries are deterministic.
    """
    num_batches = -(-resamples // RESAMPLES_PER_TASK)
    quantiles = {
        "arpmac_low": (1 - confidence) / 2,
        "arpmac_high": (1 + confidence) / 2,
    }
    return (
        ledger.groupBy(
            *exprs(
                "month",
                "bigint(revenue * 100) AS cents",
                "int(customer_days != 0) AS is_customer",
            )
        )
        .agg(F.expr("count(*) AS accounts"))
        .selectExpr(
            "*", f"explode(sequence(1, {num_batches})) AS batch", f"{seed} AS seed"
        )
        # Resampling is expensive relative to its input size, so set the partition count explicitly.
        .repartition(
            ledger.sparkSession.sparkContext.defaultParallelism,
            "month",
            "batch",
            "seed",
        )
        .groupBy("month", "batch", "seed")
        .applyInPandas(
            _bootstrap_resample,
            "month DATE, mac BIGINT, arpmac DOUBLE, resampled DOUBLE",
        )
        .where("mac > 0")
        .groupBy("month", "mac", "arpmac")
        .agg(
            *exprs(
                *(
                    f"percentile(resampled, {quantile}D) AS {name}"
                    for name, quantile in quantiles.items()
                )
            )
        )
    )


def _bootstrap_resample(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
    month, batch, seed = key
    kinds = kinds.sort_values(["cents", "is_customer"])
    account_counts, cents, is_customer = (
        kinds[column].to_numpy() for column in ("accounts", "cents", "is_customer")
    )

    def compute_arpmac(counts: np.ndarray) -> float:
        return int(counts @ cents) / (100 * max(int(counts @ is_customer), 1))

    rng = np.random.default_rng([seed, month.toordinal(), batch])
    total_accounts = account_counts.sum()
    probabilities = account_counts / account_counts.sum()
    resampled = [
        compute_arpmac(rng.multinomial(total_accounts, probabilities))
        for _ in range(RESAMPLES_PER_TASK)
    ]
    return pd.DataFrame(
        {
            "month": month,
            "mac": account_counts @ is_customer,
            "arpmac": compute_arpmac(account_counts),
            "resampled": resampled,
        }
    )
