"""Predefined queries. Each has the signature `f(spark, data, window)` and returns a DataFrame.

`data` is a directory with the five input tables as Parquet. Batch queries also accept `Tables` from a catalog.
Queries that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a matching `<module>_sql` with a DuckDB SQL reference implementation that the tests compare against.
"""
