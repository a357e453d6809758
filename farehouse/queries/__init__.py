"""Entry points that run each job and report against a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. `data_dir` contains one Parquet table per source
dataset (see `inputs`), and the reporting period is January 2024. Queries that write tables use a scratch warehouse
under `spark.checkpoint.dir`, which isolates them from each other and from any real warehouse.

Most queries are paired with a simple DuckDB reference query, which the tests use to compute the expected result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Discover all query functions in this package and return them keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
