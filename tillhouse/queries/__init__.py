"""Jobs and reports exposed as functions of `(spark, data_dir)`, where `data_dir` holds the source Parquet extracts.

Queries write their tables to a temporary warehouse on shared storage. Most queries have a matching `_SQL` constant
with the equivalent DuckDB SQL; the tests check that both return the same result.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """All queries under `<module>.<function>`, such as `star.top_customers`."""
    queries = {}
    for module_name in (module.name for module in iter_modules(__path__)):
        module = import_module(f"{__name__}.{module_name}")
        for name, function in getmembers(module, isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and _is_query(function)
            ):
                queries[f"{module_name}.{name}"] = function
    return queries


def _is_query(function: Callable) -> bool:
    sig = signature(function)
    return (
        list(sig.parameters)[:2] == ["spark", "data_dir"]
        and sig.return_annotation is DataFrame
    )
