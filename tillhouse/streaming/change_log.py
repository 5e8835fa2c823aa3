"""Write each staged change to the change log table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.sources.schemas import SALES_STAGING
from tillhouse.sources.tables import Table, Warehouse
from tillhouse.streaming.inbox import (
    Inbox,
    process_available_batches,
    filter_new_records,
    filter_to_staging_id_range,
)


def table(warehouse: Warehouse) -> Table:
    """Return the change log table, which holds each change with the batch_no that wrote it."""
    return warehouse.table("change_log", f"{SALES_STAGING.ddl}, batch_no bigint")


def run(inbox: Inbox, warehouse: Warehouse) -> None:
    """Append all available changes to the change log, then stop.

    A micro-batch replayed after a failure supersedes its previous attempt. Redelivered changes are deduplicated by
    staging_id, reading only the part of the log within the batch's staging_id range.
    """
    change_log = table(warehouse)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = filter_to_staging_id_range(
            change_log.read(through=batch_id - 1), batch_df
        )
        change_log.append(
            filter_new_records(batch_df, existing_df).withColumn(
                "batch_no", lit(batch_id)
            ),
            batch_id,
        )

    process_available_batches(inbox.stream(), warehouse, "change_log", append_batch)
