"""Merges, deletes, time travel, restores, clones and summaries on a stored copy of the sales extract."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from tillhouse.jobs import backfill, rehearsal
from tillhouse.jobs.incremental import branch_summary
from tillhouse.jobs.recovery import TEST_SALE, assert_row_count
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.merge import SIGN
from tillhouse.operators.versioned_fact import VersionedFact
from tillhouse.plans import incremental
from tillhouse.plans.model import Model
from tillhouse.queries.sql_parts import REVENUE_EXPR, SALE_COLUMNS, merged
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import (
    BRANCHES,
    CUSTOMERS,
    RETAIL_SALES,
    SALES,
    SALES_STAGING,
)
from tillhouse.sources.tables import Warehouse, create_literal_df
from tillhouse.sources.views import define_view

RETURNS_AND_VOIDS = "quantity <= 0"
RETURNS = "quantity < 0"
SAVED_MOMENT = datetime(2026, 8, 3, 12)
BAD_VERSION = 2


def create_versioned_sales(sources: SourceTables) -> VersionedTable:
    """Create a versioned table with the sales extract as version 0."""
    sales = VersionedTable(Warehouse.temporary(sources.spark), SALES)
    sales.replace(sources[RETAIL_SALES])
    return sales


_LAST_LOAD_DAY = "(SELECT max(loaded_at)::DATE FROM sales_staging)"

PENDING_CHANGES_SQL = (
    f"SELECT * FROM sales_staging WHERE loaded_at::DATE = {_LAST_LOAD_DAY}"
)


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and consume all changes before the last load date, then stage the rest and return the pending rows.

    Previews the backlog before a merge without advancing the consumer's offset. Returns every pending change,
    including superseded rows and rows with a null sale_id.
    """
    staged = SourceTables(spark, data_dir)[SALES_STAGING]
    is_last_day = (
        to_date("loaded_at") == staged.agg(expr("date(max(loaded_at))")).first()[0]
    )
    warehouse = Warehouse.temporary(spark)
    staging_table = warehouse.table("sales_staging", SALES_STAGING.ddl)
    cursor = ChangeCursor(staging_table, warehouse.table("sales_staging_position"))
    staging_table.append(staged.where(~is_last_day))
    cursor.consume(warehouse.table("consumed_changes", SALES_STAGING.ddl).append)
    staging_table.append(staged.where(is_last_day))
    return cursor.pending()


MERGE_STAGED_SALES_SQL = f"SELECT * EXCLUDE (loaded_at) FROM {merged()}"


def merge_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged changes into the sales and write the result, sending changes with a null sale_id to rejects.

    The latest staged row per sale overwrites all its values, including with nulls, or is inserted if there is no match.
    merge_action marks each row as 'updated', 'inserted' or 'kept'.
    """
    sources = SourceTables(spark, data_dir)
    staged = sources[SALES_STAGING]
    warehouse = Warehouse.temporary(spark)
    sales, _ = run_concurrently(
        spark,
        [
            partial(
                warehouse.replace,
                "sales",
                incremental.merge_sales(sources[RETAIL_SALES], staged),
            ),
            partial(
                warehouse.replace,
                "sales_rejects",
                incremental.get_rejected_rows(staged),
            ),
        ],
    )
    return sales


MERGE_RUN_LOG_SQL = """
WITH staged AS (SELECT sale_id, loaded_at::DATE AS load_day FROM sales_staging),
days AS (SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day FROM staged),
touched AS (
    SELECT load_day, greatest(
        (SELECT count(*) FROM retail_sales WHERE sale_id = today.sale_id),
        (SELECT least(count(*), 1) FROM staged WHERE sale_id = today.sale_id AND load_day < today.load_day)) AS matches
    FROM (SELECT DISTINCT * FROM staged WHERE sale_id IS NOT NULL) AS today),
runs AS (
    SELECT load_day,
           (SELECT count(*) FROM staged WHERE load_day = days.load_day) AS staged_rows,
           (SELECT count(*) - count(sale_id) FROM staged WHERE load_day = days.load_day) AS rejected_rows,
           (SELECT count(*) FROM touched WHERE load_day = days.load_day AND matches = 0) AS inserted_rows,
           (SELECT coalesce(sum(matches), 0)::BIGINT FROM touched WHERE load_day = days.load_day) AS updated_rows
    FROM days)
SELECT load_day, if(staged_rows > 0, 'merged', 'skipped') AS status,
       count(*) FILTER (staged_rows > 0) OVER so_far AS table_version, * EXCLUDE (load_day),
       ((SELECT count(*) FROM retail_sales) + sum(inserted_rows) OVER so_far)::BIGINT AS table_rows
FROM runs WINDOW so_far AS (ORDER BY load_day)"""


def merge_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged changes in daily batches and return the row counts for each day.

    The log lets an operator reconcile staged rows with table growth. Days with no staged rows are marked 'skipped' and
    do not create a table version.
    """
    sources = SourceTables(spark, data_dir)
    return backfill.run(create_versioned_sales(sources), sources[SALES_STAGING])


DELETE_RETURNS_AND_VOIDS_SQL = (
    f"SELECT {SALE_COLUMNS} FROM retail_sales WHERE quantity > 0 OR quantity IS NULL"
)


def delete_returns_and_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete returns and voids in a new table version and return the remaining sales.

    The predicate is evaluated per row, and rows with a null quantity are kept. The previous version retains all rows.
    """
    sales = create_versioned_sales(SourceTables(spark, data_dir))
    sales.delete(RETURNS_AND_VOIDS)
    return sales.read()


SALES_BEFORE_LAST_MERGE_SQL = f"""
SELECT {SALE_COLUMNS}, coalesce(version, 0) AS row_version
FROM {merged(staged=f"(SELECT * FROM sales_staging WHERE loaded_at::DATE < {_LAST_LOAD_DAY})")}
LEFT JOIN (SELECT DISTINCT loaded_at::DATE AS day, dense_rank() OVER (ORDER BY day) AS version FROM sales_staging)
ON day = loaded_at::DATE"""


def sales_before_last_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged changes in daily batches, then return the snapshot preceding the latest version.

    Use it as a baseline when investigating a suspect merge. row_version is the version that last wrote the row, or 0
    if no merge has modified it.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    backfill.merge_by_day(sales, sources[SALES_STAGING])
    return sales.read(max(sales.version - 1, 0), lineage=["row_version"])


CHANGES_OF_LAST_MERGE_SQL = f"""
SELECT {SALE_COLUMNS}, 'left' AS change
FROM ({SALES_BEFORE_LAST_MERGE_SQL}) SEMI JOIN ({PENDING_CHANGES_SQL}) USING (sale_id)
UNION ALL SELECT {SALE_COLUMNS}, 'entered' FROM {merged()} WHERE loaded_at::DATE = {_LAST_LOAD_DAY}"""


def changes_of_last_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in daily batches, then return the change feed of the latest version, for downstream replicas.

    An update emits a pre-image ('left') and a post-image ('entered'), so applying the feed to the previous version
    reproduces the current one.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    backfill.merge_by_day(sales, sources[SALES_STAGING])
    changes = sales.changes(since=max(sales.version - 1, 0))
    return changes.selectExpr(
        *SALES.columns, f"if({SIGN} < 0, 'left', 'entered') as change"
    )


_BAD_LOAD_DAY = f"(SELECT DISTINCT loaded_at::DATE FROM sales_staging ORDER BY 1 LIMIT 1 OFFSET {BAD_VERSION - 1})"

BACK_OUT_MERGE_SQL = f"""
SELECT {SALE_COLUMNS}, (last_day = {_BAD_LOAD_DAY}) IS TRUE AS reverted
FROM {merged(staged=f"(SELECT * FROM sales_staging WHERE loaded_at::DATE IS DISTINCT FROM {_BAD_LOAD_DAY})")}
LEFT JOIN (SELECT sale_id, max(loaded_at)::DATE AS last_day FROM sales_staging GROUP BY ALL) USING (sale_id)"""


def back_out_merge(
    spark: SparkSession, data_dir: str, version: int = BAD_VERSION
) -> DataFrame:
    """Merge in daily batches, revert one version while preserving all later ones, and return the sales.

    Recovers from a bad load that is detected late. Sales last written by that version are restored to their previous
    rows and flagged as reverted, or deleted if that version inserted them.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    backfill.merge_by_day(sales, sources[SALES_STAGING])
    revert_version = sales.undo(version) if version <= sales.version else None
    is_reverted = col("row_version").eqNullSafe(revert_version).alias("reverted")
    return sales.read(lineage=["row_version"]).select(*SALES.columns, is_reverted)


SALES_AT_SAVED_MOMENT_SQL = f"""
SELECT {SALE_COLUMNS}, loaded_at AS changed_at
FROM {merged(staged=f"(SELECT * FROM sales_staging WHERE loaded_at <= TIMESTAMP '{SAVED_MOMENT}')")}"""


def sales_at_saved_moment(
    spark: SparkSession, data_dir: str, as_of: datetime = SAVED_MOMENT
) -> DataFrame:
    """Merge all staged changes, then read the table as of the given timestamp.

    Reproduces the data a report would have read at that time. A change takes effect at its loaded_at, which is returned
    as changed_at and is null for rows not yet modified.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    sales.merge(sources[SALES_STAGING], *incremental.STAGING_ORDER)
    return sales.read_at(as_of, lineage=["changed_at"])


RESTORE_DELETED_RETURNS_SQL = f"""
SELECT {SALE_COLUMNS}, (quantity < 0) IS TRUE AS restored FROM retail_sales WHERE quantity IS DISTINCT FROM 0"""


def restore_deleted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete returns and voids, then restore the returns from the snapshot before the delete.

    Partially reverts an overly broad delete. Each deleted return row, including duplicates, is restored exactly once
    and flagged as restored. Voids remain deleted.
    """
    sales = create_versioned_sales(SourceTables(spark, data_dir))
    delete_version = sales.delete(RETURNS_AND_VOIDS)
    assert_row_count(sales, RETURNS_AND_VOIDS, 0)
    restore_version = sales.restore(RETURNS, before=delete_version)
    return sales.read(lineage=["row_version"]).selectExpr(
        *SALES.columns, f"row_version = {restore_version} as restored"
    )


_TEST_SALE = ", ".join(
    f"'{value}'::{field.type}" for value, field in zip(TEST_SALE, SALES.fields)
)

CLONE_AND_DIVERGE_SQL = f"""
SELECT 'source' AS table_name, * FROM ({DELETE_RETURNS_AND_VOIDS_SQL})
UNION ALL SELECT 'clone', {SALE_COLUMNS} FROM retail_sales
UNION ALL SELECT 'clone', {_TEST_SALE}"""


def clone_and_diverge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the sales table, insert the test sale into the clone, delete from the source, and return the rows of both.

    Clones allow testing against real data. table_name identifies each row's table, showing that the two writes are
    isolated from each other.
    """
    source = create_versioned_sales(SourceTables(spark, data_dir))
    clone = source.clone("sales_test")
    clone.insert(create_literal_df(spark, SALES, [TEST_SALE]))
    source.delete(RETURNS_AND_VOIDS)
    source_rows = source.read().selectExpr("'source' as table_name", "*")
    return source_rows.unionByName(
        clone.read().selectExpr("'clone' as table_name", "*")
    )


REHEARSE_MERGE_SQL = " UNION ALL ".join(
    f"""(
WITH sales AS ({sales_sql})
SELECT '{stage}' AS stage, (SELECT count(*) FROM sales_staging WHERE '{stage}' <> 'published') AS pending_rows,
       count(*) AS sale_rows, {REVENUE_EXPR} AS total_revenue,
       (SELECT count(*) FROM (SELECT sale_id FROM sales GROUP BY ALL HAVING count(*) > 1)) AS duplicate_ids,
       (SELECT count(*) FROM sales ANTI JOIN retail_customers USING (customer_id)) AS orphan_customers,
       (SELECT count(*) FROM sales ANTI JOIN retail_products USING (product_id)) AS orphan_products
FROM sales)"""
    for stage, sales_sql in (
        (
            "clone",
            f"SELECT {SALE_COLUMNS} FROM {merged()} UNION ALL SELECT {_TEST_SALE}",
        ),
        ("source", "FROM retail_sales"),
        ("published", f"FROM {merged()}"),
    )
)


def rehearse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all staged changes on a clone, merge them into the source, and return data quality metrics per stage.

    The 'clone' row previews the merge's effect on revenue, duplicate ids and orphaned rows.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    staging_table = sales.warehouse.table("sales_staging", SALES_STAGING.ddl)
    staging_table.append(sources[SALES_STAGING])
    return rehearsal.run(
        sales,
        ChangeCursor(staging_table, sales.warehouse.table("sales_staging_position")),
        sources,
    )


REVENUE_VIEW_READINGS_SQL = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, customer_id, customer_name, {REVENUE_EXPR} AS total_revenue
FROM {sales_sql} JOIN retail_customers USING (customer_id) GROUP BY customer_id, customer_name"""
    for stage, sales_sql in (
        ("loaded", "retail_sales"),
        ("merged", merged()),
        ("deleted", f"(FROM {merged()} WHERE quantity > 0 OR quantity IS NULL)"),
    )
)


def revenue_view_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the `live_customer_revenue` view once, and query it after the initial load, a merge and a delete.

    Readers never need to refresh the view, and each result stays pinned to the sales snapshot at query time.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    customers = sales.warehouse.table("customers")
    customers.replace(sources[CUSTOMERS])

    def get_customer_revenue() -> DataFrame:
        return incremental.customer_revenue(
            Model(VersionedFact.of(sales), {CUSTOMERS: customers.read()})
        )

    def query_view(stage: str) -> DataFrame:
        return spark.sql(f"select '{stage}' as stage, * from live_customer_revenue")

    dependency_paths = [sales.warehouse.table(SALES.name).path, customers.path]
    define_view(spark, "live_customer_revenue", get_customer_revenue, dependency_paths)
    snapshots = [query_view("loaded")]
    sales.merge(sources[SALES_STAGING], *incremental.STAGING_ORDER)
    snapshots.append(query_view("merged"))
    sales.delete(RETURNS_AND_VOIDS)
    return reduce(DataFrame.union, [*snapshots, query_view("deleted")])


SALE_VERSIONS_SQL = f"""
SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT {SALE_COLUMNS}, NULL::TIMESTAMP AS valid_from, valid_to FROM retail_sales
    LEFT JOIN (SELECT sale_id, min(loaded_at) AS valid_to FROM sales_staging GROUP BY ALL) USING (sale_id)
    UNION ALL
    SELECT {SALE_COLUMNS}, loaded_at, lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at)
    FROM (SELECT * FROM sales_staging WHERE sale_id IS NOT NULL
          QUALIFY staging_id = max(staging_id) OVER (PARTITION BY sale_id, loaded_at)))"""


def sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 audit trail: every version of each sale with its validity interval.

    Shows a sale's values before each correction. valid_from is null for original rows, and valid_to is null for
    current rows.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    sales.merge(sources[SALES_STAGING], *incremental.STAGING_ORDER)
    return sales.warehouse.replace("sale_versions", sales.audit_trail())


BRANCH_REVENUE_SUMMARY_SQL = (
    f"SELECT branch_id, {REVENUE_EXPR} AS total_revenue FROM {merged()} GROUP BY ALL"
)


def branch_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return revenue per branch_id for the merged sales."""
    sources = SourceTables(spark, data_dir)
    summary = branch_summary(Warehouse.temporary(spark))
    summary.build(
        incremental.merge_sales(sources[RETAIL_SALES], sources[SALES_STAGING]),
        version=0,
    )
    return summary.read().select("branch_id", "total_revenue")


BRANCH_REPORT_SQL = f"""
SELECT branch_name, state, total_revenue
FROM retail_branches JOIN ({BRANCH_REVENUE_SUMMARY_SQL}) USING (branch_id) ORDER BY total_revenue DESC"""


def branch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch report from the materialized summary, sorted by revenue descending.

    The report reads one row per branch instead of scanning the sales table.
    """
    return incremental.branch_report(
        branch_revenue_summary(spark, data_dir), SourceTables(spark, data_dir)[BRANCHES]
    )


REFRESHED_BRANCH_SUMMARY_SQL = f"""
SELECT branch_id, count(*) AS sale_rows, {REVENUE_EXPR} AS total_revenue
FROM {merged()} WHERE quantity > 0 OR quantity IS NULL GROUP BY ALL"""


def refreshed_branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch summary, then refresh it incrementally after a merge and after deleting returns and voids.

    Each refresh applies only the added and removed rows, and the result matches a full rebuild. Branches with no
    remaining sales are dropped.
    """
    sources = SourceTables(spark, data_dir)
    sales = create_versioned_sales(sources)
    summary = branch_summary(sales.warehouse)
    summary.follow(sales)
    sales.merge(sources[SALES_STAGING], *incremental.STAGING_ORDER)
    summary.follow(sales)
    sales.delete(RETURNS_AND_VOIDS)
    summary.follow(sales)
    return summary.read().withColumnRenamed("row_count", "sale_rows")
