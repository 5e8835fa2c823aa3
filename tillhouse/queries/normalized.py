"""Reports on the normalized model built from the extracts. Surrogate keys are arbitrary, so the SQL omits them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.fact import Fact
from tillhouse.plans import normalized
from tillhouse.plans.dimensions import BRANCH, CUSTOMER, DATE, Dimension
from tillhouse.plans.model import Model
from tillhouse.queries.dimensions import (
    VALID_BRANCHES,
    VALID_CUSTOMERS,
    VALID_PRODUCTS,
    create_normalized_tables,
)
from tillhouse.queries.sql_parts import AVG_AMOUNT_EXPR, REVENUE_EXPR, UNITS_EXPR
from tillhouse.sources.schemas import RETAIL_SALES


def open_normalized(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> Model:
    """Build the normalized sales model. The given dimensions are built eagerly, the rest when a report joins them."""
    tables = create_normalized_tables(spark, data_dir)
    return Model(Fact(tables.sources[RETAIL_SALES]), tables.build(*dimensions))


PRODUCT_HIERARCHY_SQL = f"""
SELECT category_name, brand_name, product_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue by category, brand and product name."""
    return normalized.product_hierarchy(open_normalized(spark, data_dir))


GEO_HIERARCHY_SQL = f"""
SELECT region_name, state_name, city_name, branch_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def geo_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region, state, city and branch name."""
    return normalized.geo_hierarchy(open_normalized(spark, data_dir))


TIME_HIERARCHY_SQL = f"""
SELECT year_number, quarter_name, month_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY min(calendar_date)"""


def time_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, quarter and month."""
    return normalized.time_hierarchy(open_normalized(spark, data_dir))


CUSTOMER_SALES_SQL = f"""
SELECT customer_id, customer_name, membership, city_name, state_name, {UNITS_EXPR} AS total_units_bought,
       {REVENUE_EXPR} AS total_sales
FROM retail_sales JOIN {VALID_CUSTOMERS} USING (customer_id) GROUP BY ALL ORDER BY total_sales DESC"""


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units purchased and revenue per customer, with city and state."""
    return normalized.customer_sales(open_normalized(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""
SELECT product_id, product_name, brand_name, category_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product, with brand and category."""
    return normalized.product_revenue(open_normalized(spark, data_dir))


BRAND_REVENUE_SQL = f"""
SELECT brand_name, category_name, count(DISTINCT product_id) AS total_products, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold, units sold and revenue by brand and category."""
    return normalized.brand_revenue(open_normalized(spark, data_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT category_name, count(DISTINCT brand_name) AS total_brands, count(DISTINCT product_id) AS total_products,
       {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct brands and products sold, units sold and revenue per category."""
    return normalized.category_revenue(open_normalized(spark, data_dir))


CITY_SALES_SQL = f"""
SELECT city_name, state_name, region_name, count(DISTINCT sale_id) AS total_orders, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold and revenue per branch city."""
    return normalized.city_sales(open_normalized(spark, data_dir))


STATE_REVENUE_SQL = f"""
SELECT state_name, region_name, count(DISTINCT branch_id) AS total_branches, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per state."""
    return normalized.state_revenue(open_normalized(spark, data_dir))


REGION_REVENUE_SQL = f"""
SELECT region_name, count(DISTINCT state_name) AS states_covered, count(DISTINCT branch_id) AS branches_operating,
       {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and the number of states and branches with sales per region."""
    return normalized.region_revenue(open_normalized(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT year_number, quarter_name, month_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS monthly_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY min(calendar_date)"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per month."""
    return normalized.monthly_revenue(open_normalized(spark, data_dir))


QUARTERLY_REVENUE_SQL = f"""
SELECT year_number, quarter_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS quarterly_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY year_number, quarter_name"""


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per quarter."""
    return normalized.quarterly_revenue(open_normalized(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, membership, city_name, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN {VALID_CUSTOMERS} USING (customer_id)
GROUP BY ALL ORDER BY total_spent DESC, 1, 2, 3, 4 LIMIT 10"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend."""
    return normalized.top_customers(open_normalized(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, brand_name, category_name, {UNITS_EXPR} AS units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id)
GROUP BY ALL ORDER BY total_revenue DESC, 1, 2, 3, 4 LIMIT 10"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return normalized.top_products(open_normalized(spark, data_dir))


TOP_BRANCHES_SQL = f"""
SELECT branch_id, branch_name, city_name, state_name, region_name, manager_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id)
GROUP BY ALL ORDER BY total_revenue DESC, 1, 2, 3, 4, 5, 6 LIMIT 10"""


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 branches by revenue."""
    return normalized.top_branches(open_normalized(spark, data_dir))


PURCHASE_TREND_SQL = f"""
SELECT membership, month_name, count(DISTINCT customer_id) AS customer_count, count(sale_id) AS total_purchases,
       {UNITS_EXPR} AS total_units_bought, {AVG_AMOUNT_EXPR} AS avg_order_value, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_CUSTOMERS} USING (customer_id) JOIN retail_calendar USING (date_id)
GROUP BY ALL ORDER BY total_revenue DESC"""


def purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase metrics by membership tier and month name."""
    return normalized.purchase_trend(open_normalized(spark, data_dir, CUSTOMER, DATE))


PRODUCT_DASHBOARD_SQL = f"""
SELECT category_name, brand_name, product_name, price, count(sale_id) AS total_orders, {UNITS_EXPR} AS volume_sold,
       {REVENUE_EXPR} AS gross_sales
FROM retail_sales JOIN {VALID_PRODUCTS} USING (product_id) GROUP BY ALL ORDER BY gross_sales DESC"""


def product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold and revenue by category, brand, product name and list price."""
    return normalized.product_dashboard(open_normalized(spark, data_dir))


REGIONAL_DASHBOARD_SQL = f"""
SELECT region_name, state_name, city_name, branch_name, manager_name,
       count(DISTINCT customer_id) AS distinct_customers, count(sale_id) AS total_orders,
       {UNITS_EXPR} AS total_quantity_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN {VALID_BRANCHES} USING (branch_id)
JOIN (SELECT customer_id FROM {VALID_CUSTOMERS}) USING (customer_id)
GROUP BY ALL ORDER BY region_name, total_revenue DESC"""


def regional_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order counts, units sold and revenue by location, branch name and manager."""
    return normalized.regional_dashboard(
        open_normalized(spark, data_dir, BRANCH, CUSTOMER)
    )
