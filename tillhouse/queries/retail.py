"""Retail reports and views over the extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.fact import Fact
from tillhouse.plans import retail
from tillhouse.plans.model import Model, register_view
from tillhouse.queries.sql_parts import AVG_AMOUNT_EXPR, REVENUE_EXPR
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import RETAIL_SALES


def open_retail(spark: SparkSession, data_dir: str) -> Model:
    """Build the sales model with its four denormalized dimensions, shared by the retail, mart and star reports."""
    tables = SourceTables(spark, data_dir)
    return Model(Fact(tables[RETAIL_SALES]), tables)


TOTAL_REVENUE_SQL = f"SELECT {REVENUE_EXPR} AS total_business_revenue FROM retail_sales"


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all sales."""
    return retail.total_revenue(open_retail(spark, data_dir))


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, customer_name, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer."""
    return retail.customer_totals(open_retail(spark, data_dir))


CUSTOMER_SALES_SQL = f"{CUSTOMER_TOTALS_SQL} ORDER BY customer_id"


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer, ordered by customer ID."""
    return retail.customer_sales(open_retail(spark, data_dir))


BRANCH_SALES_SQL = f"""
SELECT branch_id, branch_name, {REVENUE_EXPR} AS total_sales
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_sales"""


def branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per branch, ordered by revenue ascending."""
    return retail.branch_sales(open_retail(spark, data_dir))


PRODUCT_SALES_SQL = f"""
SELECT product_id, product_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product."""
    return retail.product_sales(open_retail(spark, data_dir))


CATEGORY_SALES_SQL = f"""
SELECT category, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category."""
    return retail.category_sales(open_retail(spark, data_dir))


TOP_BRANCH_SQL = f"""
SELECT branch_name, {REVENUE_EXPR} AS total_sales
FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_sales DESC, 1 LIMIT 1"""


def top_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch name with the highest revenue."""
    return retail.top_branch(open_retail(spark, data_dir))


TOP_CUSTOMER_SQL = f"""
SELECT customer_name, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_spent DESC, 1 LIMIT 1"""


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name with the highest total spend."""
    return retail.top_customer(open_retail(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT product_name, {REVENUE_EXPR} AS total_revenue
FROM retail_sales JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC, 1 LIMIT 3"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 product names by revenue."""
    return retail.top_products(open_retail(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {REVENUE_EXPR} DESC, customer_name) AS place, customer_name, {REVENUE_EXPR} AS total_spent
FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY customer_name ORDER BY place LIMIT 3"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 customer names by total spend."""
    return retail.top_customers(open_retail(spark, data_dir))


CUSTOMER_RANK_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY total_spent DESC) AS customer_rank
FROM (SELECT customer_name, {REVENUE_EXPR} AS total_spent
      FROM retail_sales JOIN retail_customers USING (customer_id) GROUP BY ALL)"""


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer name with its dense rank by total spend."""
    return retail.customer_rank(open_retail(spark, data_dir))


BRANCH_RANK_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY total_sales DESC) AS branch_rank
FROM (SELECT branch_name, {REVENUE_EXPR} AS total_sales
      FROM retail_sales JOIN retail_branches USING (branch_id) GROUP BY ALL)"""


def branch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch name with its dense rank by revenue."""
    return retail.branch_rank(open_retail(spark, data_dir))


CUMULATIVE_SALES_SQL = """
SELECT sale_id, sale_date, total_amount, (sum(total_amount) OVER so_far)::DECIMAL(20,2) AS cumulative_sales
FROM retail_sales WINDOW so_far AS (ORDER BY sale_date, sale_id)"""


def cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue over all sales, accumulated in sale date and ID order."""
    return retail.cumulative_sales(open_retail(spark, data_dir))


GLOBAL_AVERAGE_SQL = f"""
SELECT sale_id, customer_id, total_amount, (SELECT {AVG_AMOUNT_EXPR} FROM retail_sales) AS global_avg_sale_amount
FROM retail_sales"""


def get_sales_with_global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the average amount across all sales."""
    return retail.global_average(open_retail(spark, data_dir))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
SELECT customer_name, total_spent FROM ({CUSTOMER_TOTALS_SQL})
QUALIFY total_spent * count(total_spent) OVER () > sum(total_spent) OVER ()"""


def get_above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose total spend exceeds the per-customer average."""
    return retail.above_average_customers(open_retail(spark, data_dir))


SALES_REPORT_VIEW_SQL = """
SELECT sale_id, sale_date, customer_name, product_name, category, branch_name, quantity, total_amount
FROM retail_sales JOIN retail_customers USING (customer_id) JOIN retail_products USING (product_id)
JOIN retail_branches USING (branch_id)"""


def create_sales_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view `sales_report` and return its rows."""
    return register_view(retail.sales_report, open_retail(spark, data_dir))


CUSTOMER_TOTALS_VIEW_SQL = CUSTOMER_TOTALS_SQL


def create_customer_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view `customer_totals` and return its rows."""
    return register_view(retail.customer_totals, open_retail(spark, data_dir))
