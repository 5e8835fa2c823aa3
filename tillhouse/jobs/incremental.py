"""Load the sales history, merge newly landed sales, validate, test recovery and cloning, and publish reports.

Sales arrive late and get corrected, so this job keeps them in a versioned table where mistakes can be rolled back:

1. Load the dimensions and the history, and stage the new sales.
2. Initialize the `sales` table from the history, and merge each staged sale into it once.
3. Delete and restore one sale, and test a clone, to verify that recovery works before it is needed.
4. Write duplicate ids, orphans and the number of new sales under `checks/`.
5. Publish ten reports and the `branch_revenue` summary.

A refresh keeps `sales` and merges only the new files into it, skipping the recovery drills. History can't be backfilled
once merges have been applied, so new history files are listed in `checks/skipped_history` until the next full build.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import recovery
from tillhouse.jobs.loading import (
    LoadSpec,
    get_ledger_names,
    load_feeds,
    build_model_from_loads,
)
from tillhouse.operators import quality
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.operators.fact import Fact
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.skew import salted_join
from tillhouse.operators.summary import RevenueSummary
from tillhouse.plans import incremental
from tillhouse.plans.model import Model, publish, register_live_view
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.loader import FileLoader, OnError
from tillhouse.sources.schemas import (
    BRANCHES,
    COMPACT_CUSTOMERS,
    COMPACT_PRODUCTS,
    CUSTOMERS,
    FEED_SCHEMAS,
    PRODUCTS,
    SALES,
    FeedSchemas,
)
from tillhouse.sources.tables import Warehouse

HISTORY = LoadSpec("sales_history", "sales_history")
STAGING = LoadSpec("new_sales", "sales_staging", repeats=True)
RECURRING_LOADS = (
    LoadSpec("customers", "customers", OnError.REFUSE_FILE, repeats=True),
    LoadSpec("products", "products", OnError.REFUSE_FILE, repeats=True),
    LoadSpec("branches", "branches"),
    STAGING,
)
LOADS = (HISTORY, *RECURRING_LOADS)
VIEWS = (incremental.customer_revenue,)
COMPACT_LAYOUTS = {
    **FEED_SCHEMAS,
    "customers": COMPACT_CUSTOMERS,
    "products": COMPACT_PRODUCTS,
    "branches": BRANCHES.select("branch_id", "branch_name", "state"),
}

_log = logging.getLogger(__name__)


def run(
    landing: LandingZone,
    warehouse: Warehouse,
    layouts: FeedSchemas = FEED_SCHEMAS,
    refresh: bool = False,
) -> DataFrame:
    """Run the five steps, register the `customer_revenue` view and return the branch report built from the summary."""
    sales = VersionedTable(warehouse, SALES)
    rebuild = not (refresh and sales.exists)
    load_feeds(
        LOADS if rebuild else RECURRING_LOADS, landing, warehouse, layouts, refresh
    )
    report_skipped_history(landing, warehouse)
    if rebuild:
        sales.replace(HISTORY.loader(warehouse).rows())
    earlier_sales = sales.read()
    merge_staged(STAGING.loader(warehouse), sales)
    # The checks and reports read the sales a dozen times, so compact first to apply the merge only once.
    sales.compact()
    if rebuild:
        recovery.run_restore_drill(sales)

    model = open_model(warehouse)
    summary = branch_summary(warehouse)
    steps = [
        partial(validate, model, earlier_sales, warehouse),
        partial(publish, incremental.REPORTS, model, warehouse),
        partial(summary.build, model.fact.rows, sales.version),
    ]
    run_concurrently(
        warehouse.spark,
        [*steps, partial(recovery.clone_for_testing, sales)] if rebuild else steps,
    )
    register_live_view(
        incremental.customer_revenue,
        open_model,
        warehouse,
        [SALES.name, *get_ledger_names(LOADS)],
    )
    return incremental.branch_report(summary.read(), model.tables[BRANCHES])


def open_model(warehouse: Warehouse) -> Model:
    """Return a model of the current sales with their customer, product and branch dimensions."""
    return replace(
        build_model_from_loads(LOADS, HISTORY, warehouse),
        fact=Fact(VersionedTable(warehouse, SALES).read()),
    )


def branch_summary(warehouse: Warehouse) -> RevenueSummary:
    """Return the materialized summary of revenue per branch id."""
    return RevenueSummary(warehouse.table("branch_revenue"), ["branch_id"])


def staging_cursor(warehouse: Warehouse) -> ChangeCursor:
    """Return the cursor that tracks which staged records have been merged into the sales table."""
    return ChangeCursor(
        STAGING.loader(warehouse).table, warehouse.table("sales_staging_position")
    )


def report_skipped_history(landing: LandingZone, warehouse: Warehouse) -> None:
    """Record the history files that have landed but are not loaded, and log a warning if there are any."""
    unloaded_df = HISTORY.loader(warehouse).unloaded(landing.inventory(HISTORY.feed))
    skipped_df = warehouse.replace(
        "checks/skipped_history",
        unloaded_df.select("file_id", "file_name", "arrived_at"),
    )
    if not skipped_df.isEmpty():
        _log.warning(
            "new history files were skipped; see checks/skipped_history, and build afresh to load them"
        )


def merge_staged(staging: FileLoader, sales: VersionedTable) -> bool:
    """Upsert any pending staged records, keeping the latest record per sale by file arrival and line number.

    Staged records without a sale id are written to `unmergeable_sales`.
    """
    warehouse = sales.warehouse

    def merge_pending(pending_df: DataFrame) -> None:
        arrivals_df = (
            staging.ledger.read()
            .groupBy("file_id")
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        updates_df = salted_join(pending_df, arrivals_df, "file_id")
        delivery_id = f"staged_through_{staging.table.last_batch()}"
        writes = [
            partial(
                sales.merge,
                updates_df,
                "arrived_at",
                "file_id",
                "line_no",
                delivery=delivery_id,
            ),
            partial(
                warehouse.table("unmergeable_sales").replace,
                incremental.get_rejected_rows(staging.table.read()),
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    return staging_cursor(warehouse).consume(merge_pending)


def validate(model: Model, earlier_sales: DataFrame, warehouse: Warehouse) -> None:
    """Write duplicate sale ids, orphaned sales and the number of new sales as tables under `checks/`."""
    sales_df = model.fact.rows
    high_water_mark = earlier_sales.agg(F.max("sale_id")).scalar()
    checks = {
        "duplicate_sale_ids": quality.find_duplicate_keys(sales_df, "sale_id"),
        "orphan_customers": quality.orphans(
            sales_df, model.tables[CUSTOMERS], "customer_id"
        ),
        "orphan_products": quality.orphans(
            sales_df, model.tables[PRODUCTS], "product_id"
        ),
        "new_row_count": quality.count_above_high_water_mark(
            sales_df, "sale_id", high_water_mark
        ),
    }
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, f"checks/{name}", df)
            for name, df in checks.items()
        ],
    )
