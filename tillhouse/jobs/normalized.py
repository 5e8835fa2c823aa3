"""Stage CSV files, derive the normalized model from them, validate it and publish its reports.

The denormalized files repeat each location, brand and month name on every row. This model stores each once, with a
reference to its parent level, so that revenue rolls up consistently in every report:

1. Stage the five feeds as `staged_<feed>`, refusing any file with a bad record.
2. Derive eight hierarchy level tables and four dimensions from them, and copy the staged sales to `fact_sales`.
3. Write counts of unmatched fact rows and of the fact table's distinct keys under `checks/`.
4. Publish eighteen reports.

Surrogate keys are deterministic for the same input files, and a refresh preserves the existing keys.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.jobs import star
from tillhouse.jobs.loading import load_feeds, build_model_from_loads
from tillhouse.operators.fact import Fact
from tillhouse.plans import normalized, validation
from tillhouse.plans.dimensions import DIMENSIONS, FACT, PARTS, NormalizedTables
from tillhouse.plans.model import Model, publish
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import FEED_SCHEMAS, FeedSchemas
from tillhouse.sources.tables import Warehouse

STAGING = {load.feed: replace(load, table=f"staged_{load.feed}") for load in star.LOADS}
LOADS = tuple(STAGING.values())
VIEWS = ()


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Run the four steps and return each table's row count and the number of unmatched fact rows per dimension."""
    load_feeds(LOADS, landing, warehouse, layouts, refresh)
    model = derive_model(warehouse, keep_ids=refresh)
    unmatched_df, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                "checks/unmatched_counts",
                validation.unmatched_counts(model, FACT.parents),
            ),
            partial(
                warehouse.replace,
                "checks/fact_profile",
                validation.fact_profile(model.fact.rows),
            ),
            partial(publish, normalized.REPORTS, model, warehouse),
        ],
    )
    row_counts = [
        df.selectExpr(f"'{spec.name}' as item", "count(*) as row_count")
        for spec, df in (*model.tables.items(), (FACT, model.fact.rows))
    ]
    return reduce(
        DataFrame.unionByName,
        [
            *row_counts,
            unmatched_df.unpivot([], unmatched_df.columns, "item", "row_count"),
        ],
    )


def derive_model(warehouse: Warehouse, keep_ids: bool = False) -> Model:
    """Derive the hierarchy levels and dimensions from staging, and sync the fact table with its staging table."""
    fact_load = STAGING["fact_sales"]
    sources = build_model_from_loads(LOADS, fact_load, warehouse).tables
    tables = NormalizedTables(
        sources, warehouse, open_model(warehouse).tables if keep_ids else None
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(tables.build, *DIMENSIONS),
            partial(
                warehouse.table(FACT.name, FACT.ddl).follow,
                fact_load.loader(warehouse).table,
            ),
        ],
    )
    return Model(_read_fact(warehouse), tables)


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the stored fact table with its dimensions and hierarchy levels."""
    return Model(
        _read_fact(warehouse),
        {spec: warehouse.table(spec.name, spec.ddl).read() for spec in PARTS},
    )


def _read_fact(warehouse: Warehouse) -> Fact:
    return Fact(warehouse.table(FACT.name, FACT.ddl).read())
