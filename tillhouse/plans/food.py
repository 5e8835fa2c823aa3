"""Reports on food orders, customers and menu items."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.measures import revenue, transaction_count
from tillhouse.operators.ordering import greatest_first, skew_aware_sort, top_k
from tillhouse.operators.skew import salted_join
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import FOOD_CUSTOMERS, FOOD_ITEMS

# Default filter values for `delivered_orders` and `orders_after_date`.
DELIVERED = "Delivered"
CUT_OFF_DAY = date(2026, 7, 12)


def customer_spend(food: Model) -> DataFrame:
    """Return total spend per customer, sorted by customer ID."""
    return skew_aware_sort(
        _with_full_name(_aggregate_by_customer(food, revenue("total_spent"))),
        "customer_id",
    )


def top_customer(food: Model) -> DataFrame:
    """Return the customer with the highest total spend."""
    return _with_full_name(
        top_k(_aggregate_by_customer(food, revenue("total_spent")), "total_spent", 1)
    )


def total_revenue(food: Model) -> DataFrame:
    """Return total revenue across all orders, regardless of status."""
    return food.fact.rows.agg(revenue("total_revenue"))


def category_revenue(food: Model) -> DataFrame:
    """Return revenue per menu category, highest first."""
    return greatest_first(
        food.per(FOOD_ITEMS).groupBy("category").agg(revenue("revenue")), "revenue"
    )


def status_revenue(food: Model) -> DataFrame:
    """Return revenue per order status, highest first."""
    return greatest_first(
        food.fact.rows.groupBy("status").agg(revenue("revenue")), "revenue"
    )


def top_customers(food: Model, k: int = 3) -> DataFrame:
    """Return the top k customers by total spend, with their rank."""
    return _with_full_name(
        top_k(
            _aggregate_by_customer(food, revenue("total_spent")),
            "total_spent",
            k,
            place="place",
        )
    )


def order_counts(food: Model) -> DataFrame:
    """Return the order count per customer, highest first."""
    return greatest_first(
        _with_full_name(
            _aggregate_by_customer(food, transaction_count("order_placed"))
        ),
        "order_placed",
    )


def delivered_orders(food: Model, status: str = DELIVERED) -> DataFrame:
    """Return orders whose status exactly matches `status`."""
    orders_df = food.fact.rows.where(col("status") == status)
    return orders_df.select(
        "order_id", "customer_id", "food_id", "status", "total_amount"
    )


def orders_after_date(food: Model, after: date = CUT_OFF_DAY) -> DataFrame:
    """Return orders placed after the end of the given day, with customer names, in chronological order."""
    recent_orders_df = food.fact.rows.where(
        col("order_date") >= timestamp_literal(after + timedelta(days=1))
    )
    customers_df = food.tables[FOOD_CUSTOMERS].select(
        "customer_id", "first_name", "last_name"
    )
    joined_df = _with_full_name(
        salted_join(recent_orders_df, customers_df, "customer_id")
    )
    report_df = joined_df.select(
        "order_id", "customer_name", "order_date", "status", "total_amount"
    )
    return skew_aware_sort(report_df, "order_date", has_copies=True)


def customer_sales_report(food: Model) -> DataFrame:
    """Return total spend per customer, for use as a view."""
    return _with_full_name(_aggregate_by_customer(food, revenue("total_amount_spent")))


def _aggregate_by_customer(food: Model, measure: Column) -> DataFrame:
    return (
        food.per(FOOD_CUSTOMERS)
        .groupBy("customer_id", "first_name", "last_name")
        .agg(measure)
    )


def _with_full_name(df: DataFrame) -> DataFrame:
    """Replace `first_name` and `last_name` with `customer_name`, which is null if either is null."""
    full_name_expr = "concat(first_name, ' ', last_name) as customer_name"
    columns = [column for column in df.columns if column != "last_name"]
    return df.selectExpr(
        *(full_name_expr if column == "first_name" else column for column in columns)
    )


REPORTS = (
    customer_spend,
    top_customer,
    total_revenue,
    category_revenue,
    status_revenue,
    top_customers,
    order_counts,
    delivered_orders,
    orders_after_date,
)
