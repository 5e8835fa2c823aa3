"""Build the full star schema from CSV files, refusing any file with a bad record, and publish its reports.

Totals must reconcile with the source systems, so file loads are all-or-nothing. `refused_files` lists the first error
in each refused file. The sender can upload a corrected copy, which is loaded even though it reuses the file name.

Writes `fact_sales` and four `dim_` tables, each with its rejects and ledger, and fifteen reports and dashboards.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.measures import revenue, net_units_sold
from tillhouse.jobs.loading import LoadSpec, load_feeds, build_model_from_loads
from tillhouse.plans import star
from tillhouse.plans.model import Model, publish
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.loader import OnError
from tillhouse.sources.schemas import FEED_SCHEMAS, FeedSchemas
from tillhouse.sources.tables import Warehouse

FACTS = LoadSpec("fact_sales", "fact_sales", OnError.REFUSE_FILE, repeats=True)
LOADS = (
    LoadSpec("customers", "dim_customer", OnError.REFUSE_FILE, repeats=True),
    LoadSpec("products", "dim_product", OnError.REFUSE_FILE, repeats=True),
    LoadSpec("branches", "dim_branch", OnError.REFUSE_FILE, repeats=True),
    LoadSpec("calendar", "dim_date", OnError.REFUSE_FILE, repeats=True),
    FACTS,
)
VIEWS = ()


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Load the feeds, publish the reports and return control totals: table row counts plus fact units and revenue."""
    load_feeds(LOADS, landing, warehouse, layouts, refresh)
    publish(star.REPORTS, open_model(warehouse), warehouse)
    totals = (
        _control_totals(load.table, load.loader(warehouse).rows()) for load in LOADS
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals)


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the stored fact table and its four dimensions."""
    return build_model_from_loads(LOADS, FACTS, warehouse)


def _control_totals(table_name: str, rows: DataFrame) -> DataFrame:
    measures = (
        [net_units_sold("total_quantity"), revenue("total_revenue")]
        if "total_amount" in rows.columns
        else []
    )
    return rows.agg(
        lit(table_name).alias("table_name"), expr("count(*) as row_count"), *measures
    )
