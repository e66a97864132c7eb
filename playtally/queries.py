"""Run built-in queries by name against files or catalog tables."""

import inspect
import pkgutil
from collections.abc import Callable, Mapping
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playtally import plans
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.tables import Tables


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in `playtally.plans`, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    inputs: str | Mapping[str, str],
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a query on a folder of Parquet tables, or a batch query on the catalog tables named in `inputs`.

    Raises Spark's `AnalysisException` for a missing table and `SchemaError` for a missing column. Both errors name
    what is missing.
    """
    query = get_builtin_queries()[name]
    data = inputs if isinstance(inputs, str) else Tables.from_catalog(spark, inputs)
    options = {"window": window, "output_dir": output_dir}
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        data,
        **{
            option: value for option, value in options.items() if option in query_params
        },
    )
