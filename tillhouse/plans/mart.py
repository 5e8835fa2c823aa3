"""Reports on the sales data mart, a small star schema with customer, product, branch and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillhouse.functions.measures import (
    distinct,
    revenue,
    transaction_count,
    net_units_sold,
)
from tillhouse.operators.ordering import greatest_first, top_k
from tillhouse.plans import incremental, retail, star
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import BRANCHES, CALENDAR, CUSTOMERS, PRODUCTS


def customer_sales(mart: Model) -> DataFrame:
    """Return total spend per customer with their membership tier, highest first."""
    return greatest_first(_aggregate_by_customer(mart), "total_spent")


def monthly_revenue(mart: Model) -> DataFrame:
    """Return revenue per month with its quarter, in chronological order."""
    by_month = mart.per(CALENDAR).groupBy("year_number", "quarter_name", "month_name")
    return star.aggregate_chronologically(by_month, revenue("monthly_revenue"))


def state_revenue(mart: Model) -> DataFrame:
    """Return the number of branches with sales, units sold and revenue per state, highest revenue first."""
    return (
        mart.per(BRANCHES)
        .groupBy("state")
        .agg(
            distinct("branch_id", "total_branches"),
            net_units_sold("total_quantity"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def category_revenue(mart: Model) -> DataFrame:
    """Return the number of distinct products sold, units sold and revenue per category, highest revenue first."""
    return (
        mart.per(PRODUCTS)
        .groupBy("category")
        .agg(
            distinct("product_id", "distinct_products_sold"),
            net_units_sold("total_units_sold"),
            revenue("category_revenue"),
        )
        .transform(greatest_first, "category_revenue")
    )


def top_customers(mart: Model, k: int = 10) -> DataFrame:
    """Return the top k customers by total spend."""
    return top_k(_aggregate_by_customer(mart), "total_spent", k)


def branch_performance(mart: Model) -> DataFrame:
    """Return revenue per branch with its city and state, highest first."""
    totals_df = (
        mart.per(BRANCHES)
        .groupBy("branch_id", "branch_name", "city", "state")
        .agg(revenue("total_revenue"))
    )
    return greatest_first(totals_df, "total_revenue")


def daily_trend(mart: Model) -> DataFrame:
    """Return transaction count, units sold and revenue for each day with sales, in chronological order."""
    return (
        mart.per(CALENDAR)
        .groupBy("calendar_date", "month_name")
        .agg(
            transaction_count("total_transactions"),
            net_units_sold("items_sold"),
            revenue("daily_revenue"),
        )
        .orderBy(asc_nulls_last("calendar_date"))
    )


def _aggregate_by_customer(mart: Model) -> DataFrame:
    return (
        mart.per(CUSTOMERS)
        .groupBy("customer_id", "customer_name", "membership")
        .agg(revenue("total_spent"))
    )


REPORTS = (
    customer_sales,
    star.product_revenue,
    incremental.branch_revenue,
    monthly_revenue,
    state_revenue,
    category_revenue,
    retail.top_customer,
    top_customers,
    star.top_products,
    branch_performance,
    daily_trend,
)
