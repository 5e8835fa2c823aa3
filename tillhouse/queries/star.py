"""Report and dashboard queries for the full star schema, run on the source extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import star
from tillhouse.queries.retail import open_retail
from tillhouse.queries.sql_parts import AVG_AMOUNT_EXPR, REVENUE_EXPR, UNITS_EXPR

CUSTOMER_SALES_SQL = f"""
SELECT customer_id, customer_name, membership, {UNITS_EXPR} AS total_units_bought, {REVENUE_EXPR} AS total_sales
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_sales DESC"""


def get_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per customer."""
    return star.customer_sales(open_retail(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""
SELECT product_id, product_name, category, brand, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def get_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product, with its category and brand."""
    return star.product_revenue(open_retail(spark, data_dir))


BRANCH_REVENUE_SQL = f"""
SELECT branch_id, branch_name, city, state, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per branch, with its city and state."""
    return star.branch_revenue(open_retail(spark, data_dir))


STATE_REVENUE_SQL = f"""
SELECT state, count(DISTINCT branch_id) AS total_branches, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def get_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and the number of branches with sales per state."""
    return star.state_revenue(open_retail(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT year_number, month_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS monthly_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY min(calendar_date)"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per month."""
    return star.monthly_revenue(open_retail(spark, data_dir))


QUARTERLY_REVENUE_SQL = f"""
SELECT year_number, quarter_name, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS quarterly_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY year_number, quarter_name"""


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per quarter."""
    return star.quarterly_revenue(open_retail(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, city, membership, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN retail_customers USING (customer_id)
GROUP BY ALL ORDER BY total_spent DESC, 1, 2, 3, 4 LIMIT 10"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return star.top_customers(open_retail(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, {UNITS_EXPR} AS units_sold, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC, 1, 2, 3 LIMIT 10"""


def get_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return star.top_products(open_retail(spark, data_dir))


TOP_BRANCHES_SQL = f"""
SELECT branch_id, branch_name, city, state, manager_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id)
GROUP BY ALL ORDER BY total_revenue DESC, 1, 2, 3, 4, 5 LIMIT 10"""


def get_top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branches by revenue."""
    return star.top_branches(open_retail(spark, data_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT category, count(DISTINCT product_id) AS total_products, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS category_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY category_revenue DESC"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold, units and revenue per category."""
    return star.category_revenue(open_retail(spark, data_dir))


MEMBERSHIP_TREND_SQL = f"""
SELECT membership, count(DISTINCT customer_id) AS total_customers, count(sale_id) AS total_transactions,
       {UNITS_EXPR} AS total_items_purchased, {AVG_AMOUNT_EXPR} AS avg_transaction, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def get_membership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase metrics per membership tier."""
    return star.membership_trend(open_retail(spark, data_dir))


PRODUCT_DASHBOARD_SQL = f"""
SELECT category, brand, product_name, price AS unit_price, {UNITS_EXPR} AS total, {REVENUE_EXPR} AS revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY revenue DESC"""


def get_product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue by category, brand, product name and list price."""
    return star.product_dashboard(open_retail(spark, data_dir))


BRANCH_DASHBOARD_SQL = f"""
SELECT region, state, city, branch_name, manager_name, count(DISTINCT sale_id) AS total_invoices,
       {UNITS_EXPR} AS items_sold, {REVENUE_EXPR} AS total_branch_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_branch_revenue DESC"""


def get_branch_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, units and revenue by location, branch name and manager."""
    return star.branch_dashboard(open_retail(spark, data_dir))


REGIONAL_SALES_SQL = f"""
SELECT region, count(DISTINCT branch_id) AS branch_count, {UNITS_EXPR} AS total_units_sold, {REVENUE_EXPR} AS regional_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY regional_revenue DESC"""


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and the number of branches with sales per region."""
    return star.regional_sales(open_retail(spark, data_dir))


DAILY_TREND_SQL = f"""
SELECT calendar_date, day_name, is_weekend, count(sale_id) AS daily_transactions, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS daily_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY calendar_date"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, units and revenue per day, with the day name and weekend flag."""
    return star.daily_trend(open_retail(spark, data_dir))
