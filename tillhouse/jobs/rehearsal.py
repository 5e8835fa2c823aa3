"""Dry-run the pending changes and a test sale on a clone, validate it, then merge the changes into the live sales.

The clone is zero-copy, so the dry run costs only one extra merge. It does not advance the change cursor. The table
`checks/merge_rehearsal` compares metrics for the clone, the unmodified source and the published result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tillhouse.functions.measures import revenue
from tillhouse.jobs.recovery import TEST_SALE, RecoveryDrillError
from tillhouse.operators import quality
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.operators.history import VersionedTable
from tillhouse.plans.incremental import STAGING_ORDER
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tillhouse.sources.tables import create_literal_df


def run(
    sales: VersionedTable,
    staging: ChangeCursor,
    dimensions: Tables,
    approve: Callable[[Row, Row], bool] | None = None,
) -> DataFrame:
    """Dry-run the merge, publish it and return health metrics for the stages 'clone', 'source' and 'published'.

    `approve` receives the clone and source metrics. If it returns False, the job fails and publishes nothing.
    """
    spark = sales.warehouse.spark
    metrics_table = sales.warehouse.table("checks/merge_rehearsal")
    initial_state = sales.version, staging.position.last_batch()

    clone = sales.clone(f"{sales.spec.name}_rehearsal")
    clone.merge(staging.pending(), *STAGING_ORDER)
    clone.insert(create_literal_df(spark, SALES, [TEST_SALE]))
    metrics_table.replace(
        compute_health_metrics("clone", clone, staging, dimensions).union(
            compute_health_metrics("source", sales, staging, dimensions)
        )
    )
    if (sales.version, staging.position.last_batch()) != initial_state:
        raise RecoveryDrillError(
            f"{sales.spec.name} or its position changed during the rehearsal"
        )
    if approve and not approve(*metrics_table.read().orderBy("stage").collect()):
        raise RecoveryDrillError(
            "the rehearsed merge was not approved; see checks/merge_rehearsal"
        )

    delivery_id = f"staged_through_{staging.source.last_batch()}"
    staging.consume(
        lambda pending_df: sales.merge(pending_df, *STAGING_ORDER, delivery=delivery_id)
    )
    metrics_table.append(
        compute_health_metrics("published", sales, staging, dimensions)
    )
    return metrics_table.read()


def compute_health_metrics(
    stage: str, sales: VersionedTable, staging: ChangeCursor, dimensions: Tables
) -> DataFrame:
    """Return one row with total revenue and counts of pending changes, table rows, duplicate ids and orphans."""
    sales_df = sales.read()
    per_id_df = sales_df.groupBy("sale_id").agg(
        expr("count(*) as copies"), F.sum("total_amount").alias("total_amount")
    )
    totals_df = per_id_df.agg(
        expr("coalesce(sum(copies), 0) as sale_rows"),
        revenue("total_revenue"),
        expr("count_if(copies > 1) as duplicate_ids"),
    )
    parents = {"orphan_customers": CUSTOMERS, "orphan_products": PRODUCTS}
    foreign_keys = {
        name: (spec.key, dimensions[spec]) for name, spec in parents.items()
    }
    orphan_counts_df = quality.unmatched_counts(sales_df, foreign_keys, one_pass=True)
    return totals_df.select(
        lit(stage).alias("stage"),
        staging.pending().agg(count("*")).scalar().alias("pending_rows"),
        "*",
        orphan_counts_df.select(struct(*parents)).scalar().alias("orphans"),
    ).selectExpr("* except (orphans)", "orphans.*")
