"""Write tables and register them in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.storage import create_scratch_folder, run_concurrently


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet files in `path` as the external table `name`, creating the database if needed.

    An existing external table is replaced and its files are left in place. A managed table is never replaced,
    because dropping it would delete its data.
    """
    database = name.rpartition(".")[0]
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, path, "parquet")


def load_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> None:
    """Fully load each DataFrame into its catalog table. Existing tables are replaced only after all writes succeed."""
    paths = {
        name: create_scratch_folder(spark, "catalog-table", output_dir)
        for name in tables
    }
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(paths[name]), tables
    )
    for name, path in paths.items():
        register_external_table(spark, name, path)
