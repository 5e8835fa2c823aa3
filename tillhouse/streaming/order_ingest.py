"""Incrementally ingest food order files and update revenue totals by day and status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.merge import SIGN
from tillhouse.operators.summary import RevenueSummary
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.loader import FileLoader
from tillhouse.sources.schemas import FOOD_ORDERS
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.inbox import process_available_batches

FEED = "food_orders"


def orders(warehouse: Warehouse) -> FileLoader:
    """Return the loader for the ingested orders table, its rejects and its file ledger."""
    return FileLoader(warehouse, "landed_orders", FEED, FOOD_ORDERS)


def read_order_totals(warehouse: Warehouse) -> DataFrame:
    """Return order_rows and revenue by order_day and status."""
    summary = _get_order_summary(warehouse)
    totals_df = (
        summary.read()
        if summary.is_built
        else summary.summarize(orders(warehouse).rows())
    )
    return totals_df.selectExpr(
        "order_day", "status", "row_count as order_rows", "total_revenue as revenue"
    )


def run(landing_zone: LandingZone, warehouse: Warehouse) -> None:
    """Load new files from the landing zone, update the totals and stop.

    Invalid records are quarantined, and files are deduplicated by name within the feed. There is no watermark:
    late-arriving orders always count toward their order date.
    """
    loader = orders(warehouse)
    summary = _get_order_summary(warehouse)

    def ingest_batch(lines_df: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            pending_files_df = scratch.keep(
                loader.unloaded(landing_zone.inventory(FEED))
            )
            validation = landing_zone.check(
                pending_files_df, FOOD_ORDERS, scratch, lines_df
            )
            # Files that arrived after this micro-batch was planned have no lines in it and must wait for the next one.
            loader.store(
                validation._replace(
                    files=pending_files_df.join(
                        validation.counts, "file_id", "left_semi"
                    )
                )
            )
        last_batch_id = loader.ledger.last_batch()
        summary.refresh(
            loader.table.read(after=summary.version, through=last_batch_id).withColumn(
                SIGN, lit(1)
            ),
            last_batch_id,
        )

    process_available_batches(
        landing_zone.line_stream(FEED), warehouse, "order_ingest", ingest_batch
    )


def _get_order_summary(warehouse: Warehouse) -> RevenueSummary:
    return RevenueSummary(
        warehouse.table("order_totals"),
        [expr("date(order_date) as order_day"), "status"],
    )
