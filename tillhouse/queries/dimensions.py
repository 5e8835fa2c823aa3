"""Build hierarchy level and dimension tables from the extracts. Surrogate keys are arbitrary, so the SQL omits them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.calendar_days import (
    build_calendar,
    generate_date_range,
    build_missing_calendar_rows,
)
from tillhouse.operators.hierarchy import join_ancestors
from tillhouse.operators.keys import add_members
from tillhouse.plans import dimensions as dim
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import (
    BRANCHES,
    CALENDAR,
    CUSTOMERS,
    RETAIL_SALES,
    TableSpec,
)
from tillhouse.sources.tables import Warehouse


def create_normalized_tables(
    spark: SparkSession, data_dir: str
) -> dim.NormalizedTables:
    """Create the normalized model for the extracts in `data_dir`, materialized lazily in a new warehouse."""
    return dim.NormalizedTables(
        SourceTables(spark, data_dir), Warehouse.temporary(spark)
    )


def _store_and_read_with_names(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Write a table and its ancestor levels, then read it back joined with the ancestor names."""
    tables = create_normalized_tables(spark, data_dir)
    return join_ancestors(tables[spec], spec, tables)


_LOCATIONS = """(
    SELECT region, state, city, 1 AS load FROM retail_branches
    UNION ALL SELECT NULL, state, city, 2 FROM retail_customers)"""
VALID_CUSTOMERS = """(
    SELECT * RENAME (city AS city_name, state AS state_name)
    FROM retail_customers WHERE city IS NOT NULL AND state IS NOT NULL)"""
VALID_PRODUCTS = """(
    SELECT * RENAME (brand AS brand_name, category AS category_name)
    FROM retail_products WHERE brand IS NOT NULL AND category IS NOT NULL)"""
VALID_BRANCHES = """(
    SELECT branch_id, branch_name, manager_name, city AS city_name, state AS state_name,
           coalesce(min(region) OVER (PARTITION BY state), 'Other') AS region_name
    FROM retail_branches QUALIFY city IS NOT NULL AND state IS NOT NULL)"""

REGIONS_SQL = """
SELECT coalesce(region, 'Other') AS region_name FROM retail_branches
UNION SELECT 'Other' FROM (SELECT state FROM retail_customers EXCEPT SELECT state FROM retail_branches)"""


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct branch regions, plus the default region if any branch or state has none."""
    return create_normalized_tables(spark, data_dir)[dim.REGION.spec]


STATES_SQL = f"SELECT state AS state_name, coalesce(min(region), 'Other') AS region_name FROM {_LOCATIONS} GROUP BY ALL"


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct branch and customer states, each mapped to exactly one region.

    Mapping a state to two regions would double-count its sales, so each state takes the minimum region name among its
    branches, falling back to the default region.
    """
    denormalized = _store_and_read_with_names(spark, data_dir, dim.STATE.spec)
    return denormalized.select("state_id", "state_name", "region_id", "region_name")


CITIES_SQL = f"SELECT DISTINCT city AS city_name, state AS state_name FROM {_LOCATIONS} WHERE state IS NOT NULL"


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct branch and customer cities, each with its state.

    The same city name in two states produces two rows.
    """
    denormalized = _store_and_read_with_names(spark, data_dir, dim.CITY.spec)
    return denormalized.select("city_id", "city_name", "state_id", "state_name")


CATEGORIES_SQL = "SELECT DISTINCT category AS category_name FROM retail_products"


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return create_normalized_tables(spark, data_dir)[dim.CATEGORY.spec]


BRANDS_SQL = """
SELECT DISTINCT brand AS brand_name, category AS category_name FROM retail_products WHERE category IS NOT NULL"""


def brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct brand and category pair."""
    denormalized = _store_and_read_with_names(spark, data_dir, dim.BRAND.spec)
    return denormalized.select("brand_id", "brand_name", "category_id", "category_name")


YEARS_SQL = "SELECT DISTINCT year_number FROM retail_calendar"


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct calendar years."""
    return create_normalized_tables(spark, data_dir)[dim.YEAR.spec]


QUARTERS_SQL = """
SELECT quarter_name FROM retail_calendar WHERE year_number IS NOT NULL GROUP BY year_number, quarter_name"""


def quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar quarters, each with a foreign key to its year."""
    return create_normalized_tables(spark, data_dir)[dim.QUARTER.spec]


MONTHS_SQL = """
SELECT month_name FROM retail_calendar WHERE year_number IS NOT NULL AND quarter_name IS NOT NULL
GROUP BY year_number, quarter_name, month_name"""


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar months, each with a foreign key to its quarter."""
    return create_normalized_tables(spark, data_dir)[dim.MONTH.spec]


CUSTOMERS_SQL = f"SELECT customer_id, customer_name, membership, city_name, state_name FROM {VALID_CUSTOMERS}"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with city and state names resolved from city_id.

    Customers with a null city or state are dropped. Duplicates are preserved, and a city name shared across states
    does not cause join fan-out.
    """
    denormalized = _store_and_read_with_names(spark, data_dir, dim.CUSTOMER.spec)
    return denormalized.select(*dim.CUSTOMER.columns, "city_name", "state_name")


PRODUCTS_SQL = f"SELECT product_id, product_name, price, brand_name, category_name FROM {VALID_PRODUCTS}"


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with brand and category names resolved from brand_id.

    Products with a null brand or category are dropped. Duplicates are preserved, and a brand in multiple categories
    does not cause join fan-out.
    """
    denormalized = _store_and_read_with_names(spark, data_dir, dim.PRODUCT.spec)
    return denormalized.select(*dim.PRODUCT.columns, "brand_name", "category_name")


BRANCHES_SQL = f"SELECT * FROM {VALID_BRANCHES}"


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension, with city, state and region names resolved from city_id.

    Branches with a null city or state are dropped. The region comes from the state and may differ from the region in
    the branch's source row.
    """
    denormalized = _store_and_read_with_names(spark, data_dir, dim.BRANCH.spec)
    return denormalized.select(
        *dim.BRANCH.columns, "city_name", "state_name", "region_name"
    )


DATES_SQL = """
SELECT date_id, calendar_date, day_of_month, day_name, week_no, is_weekend, month_name, quarter_name, year_number
FROM retail_calendar WHERE year_number IS NOT NULL AND quarter_name IS NOT NULL AND month_name IS NOT NULL"""


def dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with the id and name of each date's month, quarter and year."""
    date_cols = [column for column in dim.DATE.columns if column != dim.MONTH.key]
    level_cols = [
        column
        for level in (dim.MONTH, dim.QUARTER, dim.YEAR)
        for column in (level.key, level.label.name)
    ]
    return _store_and_read_with_names(spark, data_dir, dim.DATE.spec).select(
        *date_cols, *level_cols
    )


# Maps each table of the normalized model to a SQL subquery that returns its rows.
NORMALIZED_TABLES = {
    dim.REGION.spec: f"({REGIONS_SQL})",
    dim.STATE.spec: f"({STATES_SQL})",
    dim.CITY.spec: f"({CITIES_SQL})",
    dim.CATEGORY.spec: f"({CATEGORIES_SQL})",
    dim.BRAND.spec: f"({BRANDS_SQL})",
    dim.YEAR.spec: f"({YEARS_SQL})",
    dim.QUARTER.spec: f"({QUARTERS_SQL})",
    dim.MONTH.spec: f"({MONTHS_SQL})",
    dim.CUSTOMER.spec: VALID_CUSTOMERS,
    dim.PRODUCT.spec: VALID_PRODUCTS,
    dim.BRANCH.spec: VALID_BRANCHES,
    dim.DATE.spec: f"({DATES_SQL})",
}

STABLE_CITY_KEYS_SQL = f"""
SELECT state, city, min(load)::BIGINT AS first_load
FROM {_LOCATIONS} WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL"""


def stable_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to branch cities, then to customer cities in a second load.

    Other tables reference these keys, so later loads may add cities but must never change an existing key. previous_id
    is the city's key before the second load, and first_load is the load that inserted it.
    """
    sources = SourceTables(spark, data_dir)
    city_keys = Warehouse.temporary(spark).table(
        "city_keys", "city_id bigint, state string, city string, first_load bigint"
    )
    add_members(
        city_keys, sources[BRANCHES].select("state", "city").dropna(), "city_id", load=1
    )
    previous_keys = city_keys.read().selectExpr(
        "state", "city", "city_id as previous_id"
    )
    add_members(
        city_keys,
        sources[CUSTOMERS].select("state", "city").dropna(),
        "city_id",
        load=2,
    )
    joined = city_keys.read().join(previous_keys, ["state", "city"], "left")
    return joined.select("city_id", "state", "city", "first_load", "previous_id")


SALES_CALENDAR_SQL = """
SELECT row_number() OVER (ORDER BY day) AS date_id, day::DATE AS calendar_date, day(day) AS day_of_month,
       dayname(day) AS day_name, week(day) AS week_no, monthname(day) AS month_name,
       'Q' || quarter(day) AS quarter_name, year(day) AS year_number, if(isodow(day) > 5, 'Yes', 'No') AS is_weekend
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM retail_sales)"""


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering the sales date range."""
    return build_calendar(
        generate_date_range(SourceTables(spark, data_dir)[RETAIL_SALES], "sale_date")
    )


EXTEND_CALENDAR_SQL = f"""
SELECT * REPLACE (
    row_number() OVER (ORDER BY calendar_date) + (SELECT coalesce(max(date_id), 0) FROM retail_calendar) AS date_id)
FROM ({SALES_CALENDAR_SQL}) ANTI JOIN retail_calendar USING (calendar_date)"""


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append any missing dates in the sales date range to the date dimension, and return the new rows.

    Ensures that late-arriving and out-of-range sales have a date to reference. Existing dates keep their ids, and new
    ids continue from the current maximum in date order.
    """
    sources = SourceTables(spark, data_dir)
    calendar = Warehouse.temporary(spark).table("dim_date")
    initial_version = calendar.replace(sources[CALENDAR])
    calendar.append(
        build_missing_calendar_rows(
            calendar.read(), generate_date_range(sources[RETAIL_SALES], "sale_date")
        )
    )
    return calendar.read(after=initial_version)
