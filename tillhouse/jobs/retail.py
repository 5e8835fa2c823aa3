"""Load the retail files into typed tables, then publish the revenue, ranking and running-total reports.

This is the simplest pipeline from sales files to revenue by customer, product and branch.
Bad records are rejected, and each file name is loaded only once. Sales are never updated; use `incremental` for that.

Writes `customers`, `products`, `branches` and `sales`, each with its rejects and ledger, and fifteen reports.
"""

from pyspark.sql import DataFrame

from tillhouse.jobs.loading import (
    LoadSpec,
    get_ledger_names,
    load_feeds,
    build_model_from_loads,
)
from tillhouse.plans import retail
from tillhouse.plans.model import Model, publish, register_live_view
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import (
    BRANCHES,
    COMPACT_CUSTOMERS,
    COMPACT_PRODUCTS,
    FEED_SCHEMAS,
    FeedSchemas,
)
from tillhouse.sources.tables import Warehouse

SALES = LoadSpec("sales_history", "sales")
LOADS = (
    LoadSpec("customers", "customers"),
    LoadSpec("products", "products"),
    LoadSpec("branches", "branches"),
    SALES,
)
VIEWS = (retail.customer_totals, retail.sales_report)
COMPACT_LAYOUTS = {
    **FEED_SCHEMAS,
    "customers": COMPACT_CUSTOMERS,
    "products": COMPACT_PRODUCTS,
    "branches": BRANCHES.select("branch_id", "branch_name", "city"),
}


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Load the feeds, publish the reports, register the `customer_totals` view and return the `sales_report` view."""
    load_feeds(LOADS, landing, warehouse, layouts, refresh)
    publish(retail.REPORTS, open_model(warehouse), warehouse)
    register_live_view(
        retail.customer_totals, open_model, warehouse, get_ledger_names(LOADS)
    )
    return register_live_view(
        retail.sales_report, open_model, warehouse, get_ledger_names(LOADS)
    )


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the stored sales with their customer, product and branch dimensions."""
    return build_model_from_loads(LOADS, SALES, warehouse)
