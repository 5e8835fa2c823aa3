"""Write captured uploads to the landing zone as CSV files and load them, and write typed tables from the extracts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.measures import revenue
from tillhouse.queries.sql_parts import (
    FILES_SUBQUERY,
    REVENUE_EXPR,
    SALE_COLUMNS,
    loaded,
    build_records_subquery,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.landing import LOCATION_COLUMNS, LandingZone
from tillhouse.sources.loader import FileLoader, OnError, validate_and_replace_table
from tillhouse.sources.schemas import (
    COMPACT_CUSTOMERS,
    CUSTOMERS,
    FACT_SALES,
    FEED_SCHEMAS,
    RETAIL_SALES,
    SALES,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse, create_local_df
from tillhouse.sources.uploads import UPLOAD_FORMAT, Uploads


def land(spark: SparkSession, data_dir: str, *feeds: str) -> LandingZone:
    """Create a landing zone with the uploads for the given feeds, or for all feeds if none are given."""
    uploads = Uploads.read(spark, data_dir)
    return (uploads.of_feeds(*feeds) if feeds else uploads).deliver(Scratch(spark).path)


LANDING_INVENTORY_SQL = f"""
SELECT file_id, file_name, feed, arrived_at, coalesce(sum(strlen(line_text) + 2) - 2, 0)::BIGINT AS size_bytes,
       is_repeat
FROM {FILES_SUBQUERY} LEFT JOIN landing_lines USING (file_id) GROUP BY ALL"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing zone with its size and a flag for duplicate file names.

    Shows the pending files before any load runs. Covers all feeds, including empty files and files from unknown
    feeds. `is_repeat` marks the files that a non-forced load would skip.
    """
    return land(spark, data_dir).inventory().drop(*LOCATION_COLUMNS)


SCAN_ORDER_FILES_SQL = f"""
SELECT file_id, * EXCLUDE (file_id, line_no, loaded_at) FROM {loaded("food_orders", force=True)}"""


def scan_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all food order files, applying the schema by column position.

    Queries the files without writing a table, so files with duplicate names are also read. Each row includes its
    `file_id`. Invalid records are dropped regardless of which columns are selected downstream.
    """
    return land(spark, data_dir, "food_orders").scan(
        "food_orders", FEED_SCHEMAS["food_orders"]
    )


SCAN_CUSTOMER_FILES_SQL = f"""
SELECT file_id, * EXCLUDE (file_id, line_no, loaded_at) FROM {loaded("food_customers", force=True)}"""


def scan_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all food customer files, handling quotes, commas and multiple null markers.

    Addresses and names must stay intact: enclosing quotes are stripped, while case, surrounding spaces and leading
    zeros are preserved. Each row includes its `file_id`.
    """
    return land(spark, data_dir, "food_customers").scan(
        "food_customers", FEED_SCHEMAS["food_customers"]
    )


QUARANTINE_BAD_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT file_id, line_no, feed, fault[1] AS reason, fault[2] AS column_name, line_text
FROM {build_records_subquery(feed)} WHERE fault IS NOT NULL""" for feed in FEED_SCHEMAS)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's valid records into its table and return the rejected records with their location and reason.

    Loads the captured lines directly so that rejected records are reported with their original line numbers.
    """
    warehouse = Warehouse.temporary(spark)
    loaders = [
        FileLoader(warehouse, feed, feed, spec) for feed, spec in FEED_SCHEMAS.items()
    ]
    with Scratch(spark) as scratch:
        validated_by_feed = Uploads.read(spark, data_dir).check(FEED_SCHEMAS, scratch)
        run_concurrently(
            spark,
            [
                partial(loader.store, validated_by_feed[loader.feed])
                for loader in loaders
            ],
        )
    return reduce(DataFrame.unionByName, (loader.rejects.read() for loader in loaders))


LOAD_WHOLE_FILES_SQL = f"""
SELECT file_id, file_name, if(errors > 0, 'refused', 'loaded') AS status, coalesce(parsed, 0) AS rows_parsed,
       coalesce(errors, 0) AS errors_seen, if(errors > 0, 0, rows_parsed) AS rows_loaded
FROM landing_files
LEFT JOIN (SELECT file_id, count(*) AS parsed, count(fault) AS errors FROM {build_records_subquery("fact_sales")} GROUP BY ALL)
USING (file_id) WHERE feed = 'fact_sales'"""


def load_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sales fact file in full or not at all, and return its load status.

    Resending a partially loaded file would double-count some sales, so a single invalid record marks its file as
    'refused'. The other files still load. `rows_loaded` is computed from the target table.
    """
    loader = FileLoader(
        Warehouse.temporary(spark),
        "fact_sales",
        "fact_sales",
        FACT_SALES,
        OnError.REFUSE_FILE,
    )
    loader.load(land(spark, data_dir, loader.feed), force=True)
    status_df = loader.ledger.read().select(
        "file_id", "file_name", "status", "rows_parsed", "errors_seen"
    )
    return _with_stored_totals(status_df, loader).drop("amount_loaded")


LOAD_EACH_FILE_ONCE_SQL = f"""
SELECT file_id, file_name, if(is_repeat, 'skipped', 'loaded') AS status, count(line_no) AS rows_loaded,
       {REVENUE_EXPR} AS amount_loaded
FROM {FILES_SUBQUERY} LEFT JOIN {loaded("fact_sales")} USING (file_id) WHERE feed = 'fact_sales' GROUP BY ALL"""


def load_each_file_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales fact load after each daily batch, rerun it once, and return each file's load status.

    The load is idempotent because the ledger tracks file names. Only the first file with a given name is 'loaded';
    later ones are 'skipped'. Row counts and amounts are computed from the target table.
    """
    loader = FileLoader(
        Warehouse.temporary(spark), "fact_sales", "fact_sales", FACT_SALES
    )
    landing = LandingZone(spark, Scratch(spark).path, UPLOAD_FORMAT)
    for _ in (
        Uploads.read(spark, data_dir).of_feeds(loader.feed).deliver_by_day(landing)
    ):
        loader.load(landing)
    loader.load(landing)
    files_df = landing.inventory(loader.feed).join(
        loader.ledger.read().select("file_id", "status"), "file_id", "left"
    )
    status_df = files_df.selectExpr(
        "file_id", "file_name", "coalesce(status, 'skipped') as status"
    )
    return _with_stored_totals(status_df, loader)


FORCE_RELOAD_SQL = f"""
SELECT {SALE_COLUMNS}, count(*) AS copies
FROM ({loaded("new_sales")} UNION ALL {loaded("new_sales", force=True)}) GROUP BY ALL"""


def force_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new sales, force a reload of all files, and return each distinct row with its occurrence count.

    A forced load ignores the ledger and is append-only, which is safe for a staging table that is merged by key.
    The `copies` column shows the resulting duplication: most rows appear twice.
    """
    loader = FileLoader(Warehouse.temporary(spark), "sales_staging", "new_sales", SALES)
    landing = land(spark, data_dir, loader.feed)
    loader.load(landing)
    loader.load(landing, force=True)
    return loader.rows().groupBy(*SALES.columns).agg(expr("count(*) as copies"))


LOAD_FILES_BY_NAME_SQL = f"""
WITH names AS (
    SELECT file_id, file_name, row_number() OVER (ORDER BY arrived_at, file_id) AS place,
           count(fault) > 0 AS is_faulty, count(line_no) - count(fault) AS good
    FROM {FILES_SUBQUERY} LEFT JOIN (SELECT file_id, line_no, fault FROM {build_records_subquery("new_sales")}) USING (file_id)
    WHERE feed = 'new_sales' AND NOT is_repeat GROUP BY file_id, file_name, arrived_at),
calls AS (
    SELECT 1::BIGINT AS pass_no, *, if(is_faulty, 'refused', 'loaded') AS status FROM names
    UNION ALL SELECT 2, *, if(is_faulty, 'loaded', 'skipped') FROM names
    UNION ALL SELECT 3, *, 'loaded' FROM names WHERE place = 1)
SELECT pass_no, file_id, file_name, status, if(status = 'loaded', good, 0) AS rows_added,
       (sum(rows_added) OVER (ORDER BY pass_no, place))::BIGINT AS table_rows
FROM calls"""


def load_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new sales files individually by name, as in a manual load, and return the result of each call.

    The first pass loads only files without errors. The second loads the valid records from the refused files and
    skips the rest. The third forces a reload of the first file.
    """
    warehouse = Warehouse.temporary(spark)
    landing = land(spark, data_dir, "new_sales")
    unique_files_df = (
        landing.inventory().where("not is_repeat").orderBy("arrived_at", "file_id")
    )
    file_names = [name for (name,) in unique_files_df.select("file_name").collect()]
    passes = (
        (file_names, OnError.REFUSE_FILE, False),
        (file_names, OnError.SKIP_RECORD, False),
        (file_names[:1], OnError.SKIP_RECORD, True),
    )
    result_rows, row_count = [], 0
    for pass_no, (files_to_load, on_error, force) in enumerate(passes, start=1):
        loader = FileLoader(warehouse, "sales_staging", "new_sales", SALES, on_error)
        for name in files_to_load:
            result = loader.load_file(landing, name, force)
            row_count = (
                loader.rows().count() if result.status == "loaded" else row_count
            )
            result_rows.append(
                Row(
                    pass_no=pass_no,
                    file_name=name,
                    table_rows=row_count,
                    **result._asdict(),
                )
            )
    schema = "pass_no bigint, file_id bigint, file_name string, status string, rows_added bigint, table_rows bigint"
    return create_local_df(spark, schema, result_rows)


REPLACE_CUSTOMER_TABLE_SQL = """
SELECT customer_id, customer_name, city, membership FROM retail_customers
WHERE (length(customer_name) > 50 OR length(city) > 50 OR length(membership) > 20) IS NOT TRUE"""


def replace_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers table, replace it using a narrower schema and return the resulting rows.

    The original table is fully overwritten. Customers whose names exceed the length limit are rejected, not truncated.
    """
    warehouse = Warehouse.temporary(spark)
    customers_df = SourceTables(spark, data_dir)[CUSTOMERS]
    warehouse.table("customers").replace(customers_df)
    return validate_and_replace_table(
        warehouse, COMPACT_CUSTOMERS.named("customers"), customers_df
    )


APPEND_SALES_FACTS_SQL = f"SELECT {', '.join(FACT_SALES.columns)} FROM retail_sales"


def append_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table, append the sales to it by column name and return the stored rows.

    No cleansing is applied, so the fact table's totals match the source and audits can detect its data quality issues.
    """
    fact_table = Warehouse.temporary(spark).create(FACT_SALES)
    fact_table.append(SourceTables(spark, data_dir)[RETAIL_SALES].drop("sale_date"))
    return fact_table.read()


def _with_stored_totals(files_df: DataFrame, loader: FileLoader) -> DataFrame:
    totals_df = (
        loader.table.read()
        .groupBy("file_id")
        .agg(expr("count(*) as rows_loaded"), revenue("amount_loaded"))
    )
    return files_df.join(totals_df, "file_id", "left").fillna({"rows_loaded": 0})
