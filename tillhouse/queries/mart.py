"""Data mart reports over the extracts. See `star` and `retail` for the product and top customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import incremental, mart
from tillhouse.queries.retail import open_retail
from tillhouse.queries.sql_parts import REVENUE_EXPR, UNITS_EXPR

CUSTOMER_SALES_SQL = f"""
SELECT customer_id, customer_name, membership, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_spent DESC"""


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's membership tier and total spend."""
    return mart.customer_sales(open_retail(spark, data_dir))


BRANCH_REVENUE_SQL = f"""
SELECT branch_id, branch_name, state, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's state and total revenue."""
    return incremental.branch_revenue(open_retail(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT year_number, quarter_name, month_name, {REVENUE_EXPR} AS monthly_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY min(calendar_date)"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, quarter and month."""
    return mart.monthly_revenue(open_retail(spark, data_dir))


STATE_REVENUE_SQL = f"""
SELECT state, count(DISTINCT branch_id) AS total_branches, {UNITS_EXPR} AS total_quantity, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and the number of branches with sales per state."""
    return mart.state_revenue(open_retail(spark, data_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT category, count(DISTINCT product_id) AS distinct_products_sold, {UNITS_EXPR} AS total_units_sold,
       {REVENUE_EXPR} AS category_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY category_revenue DESC"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold, units sold and revenue per category."""
    return mart.category_revenue(open_retail(spark, data_dir))


TOP_CUSTOMERS_SQL = f"{CUSTOMER_SALES_SQL}, 1, 2, 3 LIMIT 10"


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend."""
    return mart.top_customers(open_retail(spark, data_dir))


BRANCH_PERFORMANCE_SQL = f"""
SELECT branch_id, branch_name, city, state, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's city, state and total revenue."""
    return mart.branch_performance(open_retail(spark, data_dir))


DAILY_TREND_SQL = f"""
SELECT calendar_date, month_name, count(sale_id) AS total_transactions, {UNITS_EXPR} AS items_sold,
       {REVENUE_EXPR} AS daily_revenue
FROM retail_sales JOIN retail_calendar USING (date_id) GROUP BY ALL ORDER BY calendar_date"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, units sold and revenue per day."""
    return mart.daily_trend(open_retail(spark, data_dir))
