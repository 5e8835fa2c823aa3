"""The recurring task that merges staged sales into the sales table and refreshes its summaries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.history import VersionedTable
from tillhouse.operators.summary import RevenueSummary
from tillhouse.plans.incremental import STAGING_ORDER, get_rejected_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import SALES_STAGING
from tillhouse.streaming.inbox import (
    Inbox,
    get_batch_label,
    process_available_batches,
    filter_new_records,
)

COMPACTION_INTERVAL = 30


def run(
    inbox: Inbox,
    sales_table: VersionedTable,
    summaries: Sequence[RevenueSummary] = (),
    compact_every: int = COMPACTION_INTERVAL,
) -> None:
    """Merge all available staged sales, then stop. Intended to run daily; writes nothing if there is no new data.

    Rows without a sale_id go to `<table>_rejects`. Out-of-order and duplicate deliveries are safe, because an older
    row never overwrites a newer one or restores a deleted one. Retrying an interrupted run does not create a
    duplicate version. A recreated table has lost its earlier merges, so it gets a new checkpoint and reprocesses
    the entire inbox.
    """
    warehouse = sales_table.warehouse
    rejects_table = warehouse.table(
        f"{sales_table.spec.name}_rejects", SALES_STAGING.ddl
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        writes = [
            partial(
                sales_table.merge,
                batch_df,
                *STAGING_ORDER,
                delivery=get_batch_label(warehouse.spark, batch_id),
            ),
            partial(
                rejects_table.append,
                filter_new_records(get_rejected_rows(batch_df), rejects_table.read()),
            ),
        ]
        run_concurrently(warehouse.spark, writes)
        if sales_table.versions_since_compaction() >= compact_every:
            sales_table.compact()
        for summary in summaries:
            summary.follow(sales_table)

    process_available_batches(
        inbox.stream(),
        warehouse,
        f"merge_{sales_table.spec.name}_from_{sales_table.first_version}",
        merge_batch,
    )
