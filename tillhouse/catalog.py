"""Expose warehouse tables as Spark SQL views."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.history import VersionedTable
from tillhouse.sources.tables import Warehouse
from tillhouse.sources.views import define_view


def read_table(
    warehouse: Warehouse, name: str, at: datetime | None = None
) -> DataFrame:
    """Read a warehouse table. Versioned tables are read as of the timestamp `at`, if given."""
    versioned_table = VersionedTable.find(warehouse, name)
    if versioned_table is None:
        return warehouse.read(name)
    return versioned_table.read() if at is None else versioned_table.read_at(at)


def register_tables(warehouse: Warehouse, at: datetime | None = None) -> None:
    """Register each table as a view, such as `sales` or `reports_daily_trend`, that reflects this session's writes."""
    for name in warehouse.table_names():
        read_fn = partial(read_table, warehouse, name, at)
        define_view(
            warehouse.spark,
            name.replace("/", "_"),
            read_fn,
            [warehouse.table(name).path],
        )
