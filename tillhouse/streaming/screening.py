"""Validate incoming sales against the dimensions, and quarantine those with a missing ID or an unknown foreign key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.skew import salted_join
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import BRANCHES, CUSTOMERS, PRODUCTS, SALES_STAGING
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Table, Warehouse, rebalance_partitions
from tillhouse.streaming.inbox import (
    Inbox,
    process_available_batches,
    filter_new_records,
    filter_to_staging_id_range,
)

UNKNOWN_KEY_DIMENSIONS = {
    "unknown_customer": CUSTOMERS,
    "unknown_product": PRODUCTS,
    "unknown_branch": BRANCHES,
}
VALIDATION_FLAGS = ("missing_sale_id", *UNKNOWN_KEY_DIMENSIONS)


def accepted(warehouse: Warehouse) -> Table:
    """Return the table of staged sales that have a sale_id and reference only known customers, products and branches."""
    return warehouse.table("accepted_sales", SALES_STAGING.ddl)


def quarantine(warehouse: Warehouse) -> Table:
    """Return the table of invalid staged sales, with VALIDATION_FLAGS columns marking the failed checks."""
    return warehouse.table(
        "quarantined_sales",
        ", ".join(
            [SALES_STAGING.ddl, *(f"{flag} boolean" for flag in VALIDATION_FLAGS)]
        ),
    )


def add_validation_flags(staged_df: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the non-null VALIDATION_FLAGS columns. Duplicate dimension keys do not produce duplicate rows."""
    flagged_df = staged_df.withColumn("missing_sale_id", expr("sale_id is null"))
    for flag, spec in UNKNOWN_KEY_DIMENSIONS.items():
        dimension_keys_df = (
            dimensions[spec].select(spec.key).distinct().withColumn(flag, lit(False))
        )
        flagged_df = salted_join(
            flagged_df, dimension_keys_df, spec.key, "left", probe=staged_df
        )
    return flagged_df.fillna(True, list(UNKNOWN_KEY_DIMENSIONS))


def run(inbox: Inbox, dimensions: Tables, warehouse: Warehouse) -> None:
    """Route each available sale to either the accepted table or the quarantine table, then stop.

    Redelivered sales are deduplicated by staging_id, so each sale is processed only once.
    """

    def validate_batch(staged_df: DataFrame, batch_id: int) -> None:
        is_invalid = expr(" or ".join(VALIDATION_FLAGS))
        accepted_df, quarantined_df = (
            get_table(warehouse).read(through=batch_id - 1)
            for get_table in (accepted, quarantine)
        )
        processed_df = filter_to_staging_id_range(
            accepted_df.union(quarantined_df.drop(*VALIDATION_FLAGS)), staged_df
        )
        with Scratch(warehouse.spark) as scratch:
            flagged_df = scratch.keep(
                filter_new_records(
                    add_validation_flags(staged_df, dimensions), processed_df
                )
            )
            writes = [
                partial(
                    accepted(warehouse).append,
                    flagged_df.where(~is_invalid).drop(*VALIDATION_FLAGS),
                    batch_id,
                ),
                partial(
                    quarantine(warehouse).append,
                    rebalance_partitions(flagged_df.where(is_invalid)),
                    batch_id,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    process_available_batches(inbox.stream(), warehouse, "screening", validate_batch)
