"""A model is a fact table with its dimensions; a report is a function of a model.

Reports match facts to dimension rows as an inner join does: a null or unknown key drops the fact row, and a key that
a dimension repeats counts once per copy. Text compares exactly, and null is a group like any other.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from tillhouse.operators.fact import Fact
from tillhouse.operators.hierarchy import join_ancestors
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse
from tillhouse.sources.views import define_view


@dataclass(frozen=True)
class Model:
    """A fact, and the dimension and level tables that describe it."""

    fact: Fact
    tables: Tables
    kept_subtotals: Tables = field(default_factory=dict)

    def per(self, dimension: TableSpec) -> DataFrame:
        """The rows of a dimension that have facts, each with the subtotals of those facts and its level names."""
        if dimension in self.kept_subtotals:
            return self.kept_subtotals[dimension]
        return join_ancestors(
            self.fact.per(self.tables[dimension], dimension.key), dimension, self.tables
        )

    def keeping_subtotals(
        self, dimensions: Sequence[TableSpec], scratch: Scratch
    ) -> Self:
        """Compute `per` for these dimensions now, so that many reports share one aggregation and one join."""

        def keep(dimension: TableSpec) -> DataFrame:
            return scratch.keep(self.per(dimension))

        kept = run_concurrently(
            scratch.spark, [partial(keep, dimension) for dimension in dimensions]
        )
        return replace(self, kept_subtotals=dict(zip(dimensions, kept)))


Report = Callable[[Model], DataFrame]


def register_view(view: Report, model: Model) -> DataFrame:
    """Offer a report on a fixed model to SQL users under its function's name, and return the view's rows."""
    return define_view(
        model.fact.rows.sparkSession, view.__name__, partial(view, model)
    )


def register_live_view(
    view: Report,
    open_model: Callable[[Warehouse], Model],
    warehouse: Warehouse,
    tables: Sequence[str],
) -> DataFrame:
    """As `register_view`, on the model of a warehouse. The view shows this session's later writes to these tables."""
    paths = [warehouse.table(name).path for name in tables]
    return define_view(
        warehouse.spark, view.__name__, lambda: view(open_model(warehouse)), paths
    )


def publish(reports: Sequence[Report], model: Model, warehouse: Warehouse) -> None:
    """Store each report as the table `reports/<function name>`.

    The fact is aggregated and joined once per dimension, and all reports on that dimension start from the result.
    """

    def store(report: Report, source: Model) -> None:
        warehouse.table(f"reports/{report.__name__}").replace(report(source))

    dimensions = [spec for spec in model.tables if spec.key in model.fact.rows.columns]
    with Scratch(warehouse.spark) as scratch:
        shared = model.keeping_subtotals(dimensions, scratch)
        run_concurrently(
            warehouse.spark, [partial(store, report, shared) for report in reports]
        )
