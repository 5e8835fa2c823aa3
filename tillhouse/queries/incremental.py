"""Reports over the sales extract with the staged changes merged in."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.fact import Fact
from tillhouse.plans import incremental, retail
from tillhouse.plans.model import Model, register_view
from tillhouse.queries.sql_parts import MONTH_EXPR, REVENUE_EXPR, merged
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import RETAIL_SALES, SALES_STAGING
from tillhouse.sources.scratch import materialize


def open_merged(spark: SparkSession, data_dir: str) -> Model:
    """Build a model over the lazily merged sales, so each report reads and merges only the columns it needs."""
    tables = SourceTables(spark, data_dir)
    return Model(
        Fact(incremental.merge_sales(tables[RETAIL_SALES], tables[SALES_STAGING])),
        tables,
    )


CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, customer_name, {REVENUE_EXPR} AS total_revenue
FROM {merged()} JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer and register it as the `customer_revenue` view."""
    return register_view(incremental.customer_revenue, open_merged(spark, data_dir))


BRANCH_REVENUE_SQL = f"""
SELECT branch_id, branch_name, state, {REVENUE_EXPR} AS total_revenue
FROM {merged()} JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's state and total revenue."""
    return incremental.branch_revenue(open_merged(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""
SELECT product_id, product_name, category, {REVENUE_EXPR} AS total_revenue
FROM {merged()} JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category and total revenue."""
    return incremental.product_revenue(open_merged(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT {MONTH_EXPR} AS sales_month, {REVENUE_EXPR} AS monthly_revenue
FROM {merged()} GROUP BY ALL ORDER BY sales_month"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month."""
    return incremental.monthly_revenue(open_merged(spark, data_dir))


TOP_CUSTOMER_SQL = f"""
SELECT customer_name, {REVENUE_EXPR} AS total_spent
FROM {merged()} JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_spent DESC, 1 LIMIT 1"""


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name with the highest total spend."""
    return retail.top_customer(open_merged(spark, data_dir))


TOP_BRANCH_SQL = f"""
SELECT branch_name, {REVENUE_EXPR} AS total_revenue
FROM {merged()} JOIN retail_branches USING (branch_id) GROUP BY ALL ORDER BY total_revenue DESC, 1 LIMIT 1"""


def top_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch name with the highest revenue."""
    return incremental.top_branch(open_merged(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT product_name, {REVENUE_EXPR} AS total_revenue
FROM {merged()} JOIN retail_products USING (product_id) GROUP BY ALL ORDER BY total_revenue DESC, 1 LIMIT 5"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 product names by revenue."""
    return incremental.top_products(open_merged(spark, data_dir))


PURCHASE_FREQUENCY_SQL = f"""
SELECT customer_name, count(sale_id) AS total_purchases
FROM {merged()} JOIN retail_customers USING (customer_id) GROUP BY ALL ORDER BY total_purchases DESC"""


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer name."""
    return incremental.purchase_frequency(open_merged(spark, data_dir))


RUNNING_REVENUE_SQL = f"""
SELECT sale_id, sale_date, total_amount, (sum(total_amount) OVER so_far)::DECIMAL(20,2) AS running_revenue
FROM {merged()} WINDOW so_far AS (ORDER BY sale_date, sale_id)"""


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue by sale date and ID. This takes several passes, so the merge is materialized first."""
    sales_df = open_merged(spark, data_dir).fact.rows.select(
        "sale_id", "sale_date", "total_amount"
    )
    return incremental.running_revenue(Model(Fact(materialize(sales_df)), {}))


CUSTOMER_RANK_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY total_spent DESC) AS customer_rank
FROM (SELECT customer_name, {REVENUE_EXPR} AS total_spent
      FROM {merged()} JOIN retail_customers USING (customer_id) GROUP BY ALL)"""


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer name with its dense rank by total spend."""
    return retail.customer_rank(open_merged(spark, data_dir))


RESTATEMENT_SQL = f"""
SELECT branch_id, {MONTH_EXPR} AS sales_month,
       coalesce(sum(old_amount), 0)::DECIMAL(20,2) AS revenue_before,
       coalesce(sum(new_amount), 0)::DECIMAL(20,2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(20,2) AS revenue_change
FROM (SELECT branch_id, sale_date, total_amount AS old_amount FROM retail_sales
      UNION ALL BY NAME SELECT branch_id, sale_date, total_amount AS new_amount FROM {merged()})
GROUP BY 1, 2 HAVING revenue_change <> 0"""


def restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue change per branch and month caused by late-arriving and corrected sales."""
    tables = SourceTables(spark, data_dir)
    sales_df = tables[RETAIL_SALES]
    return incremental.restatement(
        sales_df, incremental.compute_merge_changes(sales_df, tables[SALES_STAGING])
    )
