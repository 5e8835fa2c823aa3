"""Replay the extracts through the streaming tasks, which stop after each delivery and resume for the next."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tillhouse.functions.dates import timestamp_literal, sales_month
from tillhouse.operators.summary import RevenueSummary
from tillhouse.queries.changes import create_versioned_sales
from tillhouse.queries.sql_parts import (
    MONTH_EXPR,
    REVENUE_EXPR,
    SALE_COLUMNS,
    loaded,
    merged,
)
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SALES_STAGING
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse
from tillhouse.sources.uploads import UPLOAD_FORMAT, Uploads
from tillhouse.streaming import merge_task, order_ingest, screening
from tillhouse.streaming.inbox import Inbox

NUM_DELIVERIES = 3


def split_into_deliveries(
    staged_df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split all staged rows by load time into at most `num_deliveries` consecutive batches of similar size."""
    percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    (cutoffs,) = staged_df.agg(percentile_approx("loaded_at", percentiles)).first()
    cutoff_filters = [
        col("loaded_at") <= timestamp_literal(cutoff)
        for cutoff in sorted(set(cutoffs or []))[:-1]
    ]
    return [
        staged_df.where(~prev & curr)
        for prev, curr in pairwise([lit(False), *cutoff_filters, lit(True)])
    ]


DAILY_MERGE_SQL = f"SELECT {SALE_COLUMNS} FROM {merged()}"


def run_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge task after each delivery of staged sales, and return the final sales table.

    Each run starts a new stream that resumes from the checkpoint, as it would under a daily scheduler. The result
    equals a single merge of all staged sales, regardless of how they are split into deliveries.
    """
    sources = SourceTables(spark, data_dir)
    sales_table = create_versioned_sales(sources)
    inbox = Inbox(spark, Scratch(spark).path)
    for delivery_df in split_into_deliveries(sources[SALES_STAGING]):
        inbox.deliver(delivery_df)
        merge_task.run(inbox, sales_table)
    return sales_table.read()


BRANCH_MONTH_SUMMARY_SQL = f"""
SELECT branch_id, {MONTH_EXPR} AS sales_month, count(*) AS sale_rows, {REVENUE_EXPR} AS total_revenue
FROM {merged()} GROUP BY ALL"""


def run_branch_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revenue per branch and month after each delivery of new and corrected sales.

    A correction retracts the sale from its old branch and month and adds it to the new ones, so only its latest
    version is counted. Returns the materialized summary.
    """
    sources = SourceTables(spark, data_dir)
    sales_table = create_versioned_sales(sources)
    summary = RevenueSummary(
        sales_table.warehouse.table("branch_month_revenue"),
        ["branch_id", sales_month()],
    )
    summary.follow(sales_table)
    inbox = Inbox(spark, Scratch(spark).path)
    for delivery_df in split_into_deliveries(sources[SALES_STAGING]):
        inbox.deliver(delivery_df)
        merge_task.run(inbox, sales_table, [summary])
    return summary.read().withColumnRenamed("row_count", "sale_rows")


QUARANTINED_SALES_SQL = """
SELECT * FROM (
    SELECT staging_id, sale_id, sale_id IS NULL AS missing_sale_id,
           NOT EXISTS (FROM retail_customers WHERE customer_id = staged.customer_id) AS unknown_customer,
           NOT EXISTS (FROM retail_products WHERE product_id = staged.product_id) AS unknown_product,
           NOT EXISTS (FROM retail_branches WHERE branch_id = staged.branch_id) AS unknown_branch
    FROM sales_staging AS staged)
WHERE missing_sale_id OR unknown_customer OR unknown_product OR unknown_branch"""


def quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery against the dimensions, and return the quarantined sales with their validation flags.

    This catches sales that the reports would silently drop: those with no sale_id, or with a null or unknown customer,
    product or branch key. All other sales are written to the accepted table.
    """
    sources = SourceTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = Inbox(spark, Scratch(spark).path)
    for delivery_df in split_into_deliveries(sources[SALES_STAGING]):
        inbox.deliver(delivery_df)
        screening.run(inbox, sources, warehouse)
    return (
        screening.quarantine(warehouse)
        .read()
        .select("staging_id", "sale_id", *screening.VALIDATION_FLAGS)
    )


LANDED_ORDER_TOTALS_SQL = f"""
SELECT order_date::DATE AS order_day, status, count(*) AS order_rows, {REVENUE_EXPR} AS revenue
FROM {loaded("food_orders")} GROUP BY ALL"""


def run_landed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the food order files one arrival date at a time, and return revenue per order date and status.

    The totals are updated after every delivery. Duplicate file names are skipped, invalid records are rejected, and
    late-arriving orders count toward the date they were placed.
    """
    warehouse = Warehouse.temporary(spark)
    landing = LandingZone(spark, Scratch(spark).path, UPLOAD_FORMAT)
    for _ in (
        Uploads.read(spark, data_dir)
        .of_feeds(order_ingest.FEED)
        .deliver_by_day(landing)
    ):
        order_ingest.run(landing, warehouse)
    return order_ingest.read_order_totals(warehouse)
