"""Behavioural segmentation of players by recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.expressions import exprs, money_sum
from playtally.settings import ReportingWindow
from playtally.sources.exports import in_order
from playtally.sources.storage import publishing, require_published

_FEATURE_EXPRS = {
    "frequency": "ln(1 + active_days)",
    "recency": "ln(1 + idle_days)",
    "spend": "ln(1 + greatest(revenue, 0))",
}


def build_player_profiles(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return (account_id, active_days, idle_days, revenue) for each player with at least one active day."""
    return (
        ledger.groupBy("account_id")
        .agg(
            *exprs(
                f"sum({masks.size('user_days')}) AS active_days",
                f"datediff({dates.literal(window.end)}, max({masks.last_date('user_days')})) AS idle_days",
                f"{money_sum('revenue')} AS revenue",
            )
        )
        .filter("active_days > 0")
    )


def cluster_players(
    profiles: DataFrame, output_dir: str, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a k-means cluster_id to the output of `build_player_profiles`, and publish cluster centroids and sizes.

    `profiles` is read several times and should be persisted. Identical profiles are common, so they are collapsed
    into one weighted point for fitting.
    """
    feature_stats = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS.values())
    ).first()
    scaled_exprs = {
        name: (
            f"({expr} - {mean!r}D) / {stddev!r}D" if stddev and stddev > 1e-9 else "0D"
        )
        for (name, expr), (mean, stddev) in zip(_FEATURE_EXPRS.items(), feature_stats)
    }
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(scaled_exprs.values())})")
    )
    if feature_stats[0][0] is None:
        clustered_df = profiles.selectExpr("*", "0 AS cluster_id")
    else:
        weighted_df = (
            profiles.groupBy("active_days", "idle_days", "revenue")
            .count()
            .withColumn("features", feature_vector)
        )
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster_id",
            maxIter=100,
            tol=3e-3,
        )
        clustered_df = (
            kmeans.fit(weighted_df)
            .transform(profiles.withColumn("features", feature_vector))
            .drop("features")
        )

    centroids = clustered_df.groupBy("cluster_id").agg(
        *exprs(
            "count(*) AS players",
            *(f"avg({expr}) AS {name}" for name, expr in scaled_exprs.items()),
            *(
                f"double(avg({column})) AS mean_{column}"
                for column in ("active_days", "idle_days", "revenue")
            ),
        )
    )
    with publishing(profiles.sparkSession, output_dir) as path:
        in_order(centroids).write.parquet(path)
    return clustered_df


def read_centroids(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each cluster's size, standardized centroid and unscaled means."""
    return spark.read.parquet(require_published(spark, output_dir))
