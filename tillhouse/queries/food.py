"""Food order reports over the source extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.fact import Fact
from tillhouse.plans import food
from tillhouse.plans.model import Model, register_view
from tillhouse.queries.sql_parts import REVENUE_EXPR
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import FOOD_ORDERS


def open_food(spark: SparkSession, data_dir: str) -> Model:
    """Load the model of food orders, customers and menu items from the extracts in `data_dir`."""
    sources = SourceTables(spark, data_dir)
    return Model(Fact(sources[FOOD_ORDERS], "order_id"), sources)


_CUSTOMER_TOTALS = f"""(
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS customer_name,
           {REVENUE_EXPR} AS total_spent, count(order_id) AS order_placed
    FROM food_orders JOIN food_customers USING (customer_id) GROUP BY ALL)"""
_ORDER_BY_SPEND = "ORDER BY total_spent DESC, customer_id, first_name, last_name"

CUSTOMER_SPEND_SQL = f"SELECT customer_id, customer_name, total_spent FROM {_CUSTOMER_TOTALS} ORDER BY customer_id"


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer and register it as the view `customer_spend`."""
    return register_view(food.customer_spend, open_food(spark, data_dir))


TOP_CUSTOMER_SQL = f"SELECT customer_id, customer_name, total_spent FROM {_CUSTOMER_TOTALS} {_ORDER_BY_SPEND} LIMIT 1"


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest total spend."""
    return food.top_customer(open_food(spark, data_dir))


TOTAL_REVENUE_SQL = f"SELECT {REVENUE_EXPR} AS total_revenue FROM food_orders"


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all orders."""
    return food.total_revenue(open_food(spark, data_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT category, {REVENUE_EXPR} AS revenue
FROM food_orders JOIN food_items USING (food_id) GROUP BY ALL ORDER BY revenue DESC"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per menu category."""
    return food.category_revenue(open_food(spark, data_dir))


STATUS_REVENUE_SQL = f"SELECT status, {REVENUE_EXPR} AS revenue FROM food_orders GROUP BY ALL ORDER BY revenue DESC"


def status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order status."""
    return food.status_revenue(open_food(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER ({_ORDER_BY_SPEND}) AS place, customer_id, customer_name, total_spent
FROM {_CUSTOMER_TOTALS} ORDER BY place LIMIT 3"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by total spend."""
    return food.top_customers(open_food(spark, data_dir))


ORDER_COUNTS_SQL = f"SELECT customer_id, customer_name, order_placed FROM {_CUSTOMER_TOTALS} ORDER BY order_placed DESC"


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders placed by each customer."""
    return food.order_counts(open_food(spark, data_dir))


DELIVERED_ORDERS_SQL = "SELECT * EXCLUDE (quantity, order_date) FROM food_orders WHERE status = 'Delivered'"


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders."""
    return food.delivered_orders(open_food(spark, data_dir))


ORDERS_AFTER_DATE_SQL = """
SELECT order_id, first_name || ' ' || last_name AS customer_name, order_date, status, total_amount
FROM food_orders JOIN food_customers USING (customer_id)
WHERE order_date::DATE > DATE '2026-07-12' ORDER BY order_date"""


def orders_after_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed after the cutoff date, with the customer's name."""
    return food.orders_after_date(open_food(spark, data_dir))


CUSTOMER_SALES_VIEW_SQL = f"SELECT customer_id, customer_name, total_spent AS total_amount_spent FROM {_CUSTOMER_TOTALS}"


def customer_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view `customer_sales_report` and return its rows."""
    return register_view(food.customer_sales_report, open_food(spark, data_dir))
