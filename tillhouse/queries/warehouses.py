"""Run the end-to-end jobs on the captured uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from tillhouse.jobs import food, incremental, mart, normalized, retail, star
from tillhouse.jobs.loading import LoadSpec
from tillhouse.plans.dimensions import FACT
from tillhouse.plans.validation import DIMENSION_NAMES_BY_KEY
from tillhouse.queries.dimensions import NORMALIZED_TABLES
from tillhouse.queries.food import CUSTOMER_SALES_VIEW_SQL
from tillhouse.queries.loads import land
from tillhouse.queries.mart import DAILY_TREND_SQL
from tillhouse.queries.retail import SALES_REPORT_VIEW_SQL
from tillhouse.queries.sql_parts import REVENUE_EXPR, UNITS_EXPR, loaded, merged
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse
from tillhouse.sources.uploads import Uploads


def _land_feeds(
    spark: SparkSession, data_dir: str, load_specs: tuple[LoadSpec, ...]
) -> LandingZone:
    return land(spark, data_dir, *(spec.feed for spec in load_specs))


FOOD_WAREHOUSE_SQL = f"""
WITH food_orders AS {loaded("food_orders")}, food_customers AS {loaded("food_customers")}
{CUSTOMER_SALES_VIEW_SQL}"""


def build_food_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the food warehouse and return its customer sales view.

    Loads the three food feeds, skipping invalid records and duplicate file names, and publishes nine reports. The view
    contains each customer's total spend.
    """
    return food.run(
        _land_feeds(spark, data_dir, food.LOADS), Warehouse.temporary(spark)
    )


RETAIL_WAREHOUSE_SQL = f"""
WITH retail_sales AS {loaded("sales_history")}, retail_customers AS {loaded("customers")},
retail_products AS {loaded("products")}, retail_branches AS {loaded("branches")}
{SALES_REPORT_VIEW_SQL}"""


def build_retail_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retail warehouse and return its sales report view.

    Loads four feeds, skipping invalid records and duplicate file names, and publishes fifteen reports. The view lists
    each sale with its customer, product and branch names.
    """
    return retail.run(
        _land_feeds(spark, data_dir, retail.LOADS), Warehouse.temporary(spark)
    )


_LANDED_SALES_SQL = merged(
    loaded("sales_history"),
    loaded("new_sales", force=True),
    newest_first="loaded_at DESC, file_id DESC, line_no DESC",
)
INCREMENTAL_WAREHOUSE_SQL = f"""
SELECT branch_name, state, total_revenue
FROM (SELECT branch_id, {REVENUE_EXPR} AS total_revenue FROM {_LANDED_SALES_SQL} GROUP BY ALL)
JOIN {loaded("branches")} USING (branch_id) ORDER BY total_revenue DESC"""


def build_incremental_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental warehouse and return its branch report.

    Loads the sales history, upserts the new sales, exercises restore and clone, runs validation and publishes ten
    reports. The branch report is served from the materialized summary.
    """
    return incremental.run(
        _land_feeds(spark, data_dir, incremental.LOADS), Warehouse.temporary(spark)
    )


SMALL_STAR_SQL = f"""
WITH retail_sales AS {loaded("fact_sales", force=True)}, retail_calendar AS {loaded("calendar", force=True)}
{DAILY_TREND_SQL}"""


def build_small_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the small star schema and return its daily trend report.

    Loads every upload from five feeds, skipping invalid records, and publishes eleven reports.
    """
    return mart.run(
        _land_feeds(spark, data_dir, mart.LOADS), Warehouse.temporary(spark)
    )


_VALID_FILE_CTES = ", ".join(
    f"retail_{feed.removeprefix('fact_')} AS {loaded(feed, force=True, whole_files=True)}"
    for feed in ("customers", "products", "branches", "calendar", "fact_sales")
)
FULL_STAR_SQL = f"""
WITH {_VALID_FILE_CTES}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, {UNITS_EXPR} AS total_quantity, {REVENUE_EXPR} AS total_revenue
FROM retail_sales
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM retail_customers
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM retail_products
UNION ALL SELECT 'dim_branch', count(*), NULL, NULL FROM retail_branches
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM retail_calendar"""


def build_full_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and return the control totals of its tables.

    Loads every error-free upload from five feeds and publishes fifteen reports. The totals are each table's row count,
    plus the fact table's units and revenue.
    """
    return star.run(
        _land_feeds(spark, data_dir, star.LOADS), Warehouse.temporary(spark)
    )


REFRESHED_STAR_SQL = FULL_STAR_SQL


def build_and_refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema without the latest arrival date's files, then load those in an incremental refresh.

    Returns the control totals, which match those of a single build from all files.
    """
    uploads = Uploads.read(spark, data_dir).of_feeds(
        *(spec.feed for spec in star.LOADS)
    )
    is_last_day = (
        to_date("arrived_at")
        == uploads.files.agg(expr("date(max(arrived_at))")).first()[0]
    )
    landing_path = Scratch(spark).path
    warehouse = Warehouse.temporary(spark)
    star.run(uploads.where(~is_last_day).deliver(landing_path), warehouse)
    return star.run(
        uploads.where(is_last_day).deliver(landing_path), warehouse, refresh=True
    )


_ROW_COUNT_SOURCES = {
    spec.name: source_sql for spec, source_sql in NORMALIZED_TABLES.items()
} | {
    f"unmatched_{DIMENSION_NAMES_BY_KEY[spec.key]}": f"retail_sales ANTI JOIN {NORMALIZED_TABLES[spec]} USING ({spec.key})"
    for spec in FACT.parents
}
NORMALIZED_WAREHOUSE_SQL = f"""
WITH {_VALID_FILE_CTES} SELECT 'fact_sales' AS item, count(*) AS row_count FROM retail_sales
{" ".join(f"UNION ALL SELECT '{item}', count(*) FROM {source_sql}" for item, source_sql in _ROW_COUNT_SOURCES.items())}"""


def build_normalized_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized model and return its row counts and unmatched foreign key counts.

    Stages every error-free upload from five feeds, derives three hierarchies and four dimensions, validates the fact
    table against them and publishes eighteen reports.
    """
    return normalized.run(
        _land_feeds(spark, data_dir, normalized.LOADS), Warehouse.temporary(spark)
    )
