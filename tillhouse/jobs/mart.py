"""Build the small star schema from CSV files, skipping bad records, and publish its reports.

The mart favors freshness over strict validation: every upload is loaded, even under a previously seen file name, and
only the bad records are skipped. Use `star` when file loads must be all-or-nothing.

Writes `fact_sales` and four `dim_` tables, each with its rejects and ledger, and eleven reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillhouse.jobs.loading import LoadSpec, load_feeds, build_model_from_loads
from tillhouse.plans import mart
from tillhouse.plans.model import Model, publish
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import (
    BRANCHES,
    CALENDAR,
    CUSTOMERS,
    FEED_SCHEMAS,
    FeedSchemas,
)
from tillhouse.sources.tables import Warehouse

FACTS = LoadSpec("fact_sales", "fact_sales", repeats=True)
LOADS = (
    LoadSpec("customers", "dim_customer", repeats=True),
    LoadSpec("products", "dim_product", repeats=True),
    LoadSpec("branches", "dim_branch", repeats=True),
    LoadSpec("calendar", "dim_date", repeats=True),
    FACTS,
)
VIEWS = ()
COMPACT_LAYOUTS = {
    **FEED_SCHEMAS,
    "customers": CUSTOMERS.with_widths(customer_name=50),
    "branches": BRANCHES.select("branch_id", "branch_name", "city", "state"),
    "calendar": CALENDAR.select(
        "date_id", "calendar_date", "month_name", "quarter_name", "year_number"
    ),
}


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Load the feeds, publish the reports and return the daily trend."""
    load_feeds(LOADS, landing, warehouse, layouts, refresh)
    publish(mart.REPORTS, open_model(warehouse), warehouse)
    return warehouse.read("reports/daily_trend").orderBy(
        asc_nulls_last("calendar_date")
    )


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the stored fact table and its four dimensions."""
    return build_model_from_loads(LOADS, FACTS, warehouse)
