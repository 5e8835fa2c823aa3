"""Load the food business's files into typed tables, then publish its reports and its customer sales view.

Order files arrive throughout the day, and one malformed line shouldn't block the rest, so bad records are rejected
while valid ones load. Each file name is loaded only once, so resending a file doesn't double-count its orders.

Writes `customers`, `food_items` and `orders`, each with its rejects and ledger, and nine customer spending reports.
"""

from pyspark.sql import DataFrame

from tillhouse.jobs.loading import (
    LoadSpec,
    get_ledger_names,
    load_feeds,
    build_model_from_loads,
)
from tillhouse.plans import food
from tillhouse.plans.model import Model, publish, register_live_view
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import FEED_SCHEMAS, FeedSchemas
from tillhouse.sources.tables import Warehouse

ORDERS = LoadSpec("food_orders", "orders")
LOADS = (
    LoadSpec("food_customers", "customers"),
    LoadSpec("food_items", "food_items"),
    ORDERS,
)
VIEWS = (food.customer_sales_report,)


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Load and publish. Returns the view `customer_sales_report`."""
    load_feeds(LOADS, landing, warehouse, layouts, refresh)
    publish(food.REPORTS, open_model(warehouse), warehouse)
    return register_live_view(
        food.customer_sales_report, open_model, warehouse, get_ledger_names(LOADS)
    )


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the stored orders with their customer and menu item dimensions."""
    return build_model_from_loads(LOADS, ORDERS, warehouse)
