"""Fit, persist and apply the generalized linear models used for predictions."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.storage import cached, publishing, require_published


@dataclass(frozen=True)
class Regression:
    """A regression of `label` on `features`, all given as SQL expressions that must not evaluate to null.

    `family` is "binomial" for a probability or "gaussian" for an amount. Both are fitted in at most a few passes
    over the data, each aggregating a matrix on the executors whose size depends only on the number of features.
    """

    label: str
    features: tuple[str, ...]
    family: str = "binomial"
    ridge: float = 1e-3

    def fit(self, training_df: DataFrame, model_dir: str) -> None:
        """Fit the model and publish it to `model_dir`, replacing any existing model."""
        spark = training_df.sparkSession
        observed_df = training_df.selectExpr(
            f"double({self.label}) AS label",
            "1D AS weight",
            f"{self._values} AS values",
        )
        # A weak prior on both outcomes keeps the fit well-defined when the training data is empty or has one class.
        prior_df = spark.sql(
            f"SELECT explode(array(0D, 1D)) AS label, 0.01D AS weight, array_repeat(0D, {len(self.features)}) AS values"
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, regParam=self.ridge, weightCol="weight", tol=1e-3
        )
        with cached(observed_df.union(prior_df)) as cached_df, publishing(
            spark, model_dir
        ) as path:
            estimator.fit(
                cached_df.withColumn("features", array_to_vector(F.col("values")))
            ).save(path)

    def score(self, df: DataFrame, model_dir: str, prediction_col: str) -> DataFrame:
        """Load the model published in `model_dir` and add its predictions as `prediction_col`."""
        model = GeneralizedLinearRegressionModel.load(
            require_published(df.sparkSession, model_dir)
        )
        return (
            model.setPredictionCol(prediction_col)
            .transform(df.withColumn("features", self._vector))
            .drop("features")
        )

    @property
    def _values(self) -> str:
        return f"array({', '.join(f'double({feature})' for feature in self.features)})"

    @property
    def _vector(self) -> Column:
        return array_to_vector(F.expr(self._values))
