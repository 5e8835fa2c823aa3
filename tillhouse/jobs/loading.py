"""Shared ingestion step for the jobs: load CSV feeds into typed tables and build a model from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.operators.fact import Fact
from tillhouse.plans.model import Model
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.loader import FileLoader, OnError, refused_files
from tillhouse.sources.schemas import FEED_SCHEMAS, FeedSchemas
from tillhouse.sources.tables import Warehouse


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one feed into one table. With `repeats`, a re-uploaded file name is loaded again."""

    feed: str
    table: str
    on_error: OnError = OnError.SKIP_RECORD
    repeats: bool = False

    def loader(
        self, warehouse: Warehouse, layouts: FeedSchemas = FEED_SCHEMAS
    ) -> FileLoader:
        """Create the loader for this table in the given warehouse."""
        return FileLoader(
            warehouse,
            self.table,
            self.feed,
            layouts[self.feed],
            self.on_error,
            self.repeats,
        )


def load_feeds(
    loads: Sequence[LoadSpec],
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas,
    refresh: bool = False,
) -> None:
    """Create or replace each table from its feed or, with `refresh`, append only the new files.

    If any load uses `OnError.REFUSE_FILE`, the `refused_files` table lists each refused file with its first error.
    """
    loaders = [load.loader(warehouse, layouts) for load in loads]
    run_concurrently(
        warehouse.spark,
        [partial(loader.load, landing, replace=not refresh) for loader in loaders],
    )
    if strict_loaders := [
        loader for loader in loaders if loader.on_error is OnError.REFUSE_FILE
    ]:
        warehouse.table("refused_files").replace(refused_files(*strict_loaders))


def build_model_from_loads(
    loads: Sequence[LoadSpec], fact_load: LoadSpec, warehouse: Warehouse
) -> Model:
    """Build a model from the fact table of `fact_load` and the loaded dimensions it references."""
    spec = FEED_SCHEMAS[fact_load.feed]
    dimensions = {
        FEED_SCHEMAS[load.feed]: load.loader(warehouse).rows()
        for load in loads
        if FEED_SCHEMAS[load.feed] in spec.parents
    }
    return Model(Fact(fact_load.loader(warehouse).rows(), spec.key), dimensions)


def get_ledger_names(loads: Sequence[LoadSpec]) -> list[str]:
    """Return the ledger table names. Loads write their ledgers last, so views over the loaded rows must track them."""
    return [f"{load.table}_ledger" for load in loads]


def summarize_loads(loads: Sequence[LoadSpec], warehouse: Warehouse) -> DataFrame:
    """Aggregate each table's ledger into one row: files loaded, files refused, rows loaded and bad records."""
    summaries = (
        load.loader(warehouse)
        .ledger.read()
        .selectExpr(
            f"'{load.table}' as table_name",
            "count_if(status = 'loaded') as files_loaded",
            "count_if(status = 'refused') as files_refused",
            "coalesce(sum(rows_parsed - errors_seen) filter (where status = 'loaded'), 0) as rows_loaded",
            "coalesce(sum(errors_seen), 0) as bad_records",
        )
        for load in loads
    )
    return reduce(DataFrame.unionByName, summaries)
