"""Temporary views that are refreshed when their underlying tables change.

A Spark view references the files that existed when it was defined, so each view is recreated whenever this session
writes to a table it depends on. Writes from other applications become visible only once the view is recreated.
"""

from collections.abc import Callable, Collection
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class _View(NamedTuple):
    query: Callable[[], DataFrame]
    table_paths: Collection[str]


_views: dict[tuple[SparkSession, str], _View] = {}

# Tables are written concurrently. Serializing view updates ensures that the last one reflects every write.
_view_lock = RLock()


def define_view(
    spark: SparkSession,
    name: str,
    query: Callable[[], DataFrame],
    table_paths: Collection[str] = (),
) -> DataFrame:
    """Register `query()` as a temporary view that is refreshed on writes to `table_paths`. Return its current rows."""
    with _view_lock:
        query().createOrReplaceTempView(f"`{name}`")
        _views[spark, name] = _View(query, table_paths)
        return spark.table(f"`{name}`")


def refresh_dependent_views(spark: SparkSession, table_path: str) -> None:
    """Refresh the views that depend on the table at `table_path`."""
    with _view_lock:
        for (session, name), view in _views.items():
            if session is spark and table_path in view.table_paths:
                view.query().createOrReplaceTempView(f"`{name}`")
