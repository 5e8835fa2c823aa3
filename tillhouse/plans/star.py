"""Reports and dashboards on the full star schema, whose dimensions also include regions, managers and weekdays."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr

from tillhouse.functions.measures import (
    average_amount,
    distinct,
    revenue,
    transaction_count,
    net_units_sold,
)
from tillhouse.operators.keys import with_group_id
from tillhouse.operators.ordering import greatest_first, top_k
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import BRANCHES, CALENDAR, CUSTOMERS, PRODUCTS


def customer_sales(star: Model) -> DataFrame:
    """Return units and revenue per customer, sorted by revenue descending."""
    return (
        star.per(CUSTOMERS)
        .groupBy("customer_id", "customer_name", "membership")
        .agg(net_units_sold("total_units_bought"), revenue("total_sales"))
        .transform(greatest_first, "total_sales")
    )


def product_revenue(star: Model) -> DataFrame:
    """Return units and revenue per product with its category and brand, sorted by revenue descending."""
    return (
        star.per(PRODUCTS)
        .groupBy("product_id", "product_name", "category", "brand")
        .agg(net_units_sold("total_units_sold"), revenue("total_revenue"))
        .transform(greatest_first, "total_revenue")
    )


def branch_revenue(star: Model) -> DataFrame:
    """Return units and revenue per branch with its city and state, sorted by revenue descending."""
    return (
        star.per(BRANCHES)
        .groupBy("branch_id", "branch_name", "city", "state")
        .agg(net_units_sold("total_units_sold"), revenue("total_revenue"))
        .transform(greatest_first, "total_revenue")
    )


def state_revenue(star: Model) -> DataFrame:
    """Return the count of branches with sales, units and revenue per state, sorted by revenue descending."""
    return (
        star.per(BRANCHES)
        .groupBy("state")
        .agg(
            distinct("branch_id", "total_branches"),
            net_units_sold("total_units_sold"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def monthly_revenue(star: Model) -> DataFrame:
    """Return units and revenue per month, in chronological order."""
    by_month = star.per(CALENDAR).groupBy("year_number", "month_name")
    return aggregate_chronologically(
        by_month, net_units_sold("total_units_sold"), revenue("monthly_revenue")
    )


def quarterly_revenue(star: Model) -> DataFrame:
    """Return units and revenue per quarter, in chronological order."""
    return (
        star.per(CALENDAR)
        .groupBy("year_number", "quarter_name")
        .agg(net_units_sold("total_units_sold"), revenue("quarterly_revenue"))
        .orderBy(asc_nulls_last("year_number"), asc_nulls_last("quarter_name"))
    )


def top_customers(star: Model, k: int = 10) -> DataFrame:
    """Return the top k customers by total spend."""
    by_customer = star.per(CUSTOMERS).groupBy(
        "customer_id", "customer_name", "city", "membership"
    )
    return top_k(by_customer.agg(revenue("total_spent")), "total_spent", k)


def top_products(star: Model, k: int = 10) -> DataFrame:
    """Return the top k products by revenue."""
    by_product = star.per(PRODUCTS).groupBy("product_id", "product_name", "category")
    return top_k(
        by_product.agg(net_units_sold("units_sold"), revenue("total_revenue")),
        "total_revenue",
        k,
    )


def top_branches(star: Model, k: int = 10) -> DataFrame:
    """Return the top k branches by revenue, with their managers."""
    by_branch = star.per(BRANCHES).groupBy(
        "branch_id", "branch_name", "city", "state", "manager_name"
    )
    return top_k(by_branch.agg(revenue("total_revenue")), "total_revenue", k)


def category_revenue(star: Model) -> DataFrame:
    """Return distinct products sold, units and revenue per category, sorted by revenue descending."""
    return (
        star.per(PRODUCTS)
        .groupBy("category")
        .agg(
            distinct("product_id", "total_products"),
            net_units_sold("total_units_sold"),
            revenue("category_revenue"),
        )
        .transform(greatest_first, "category_revenue")
    )


def membership_trend(star: Model) -> DataFrame:
    """Return purchase metrics per membership tier, sorted by revenue descending."""
    return (
        star.per(CUSTOMERS)
        .groupBy("membership")
        .agg(
            distinct("customer_id", "total_customers"),
            transaction_count("total_transactions"),
            net_units_sold("total_items_purchased"),
            average_amount("avg_transaction"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def product_dashboard(star: Model) -> DataFrame:
    """Return units and revenue by category, brand, product name and list price, sorted by revenue descending."""
    return (
        star.per(PRODUCTS)
        .groupBy("category", "brand", "product_name", col("price").alias("unit_price"))
        .agg(net_units_sold("total"), revenue("revenue"))
        .transform(greatest_first, "revenue")
    )


def branch_dashboard(star: Model) -> DataFrame:
    """Return invoice count, units and revenue by location, branch name and manager, sorted by revenue descending."""
    group_cols = ["region", "state", "city", "branch_name", "manager_name"]
    branches = with_group_id(star.tables[BRANCHES], group_cols, "group_id")
    invoice_counts = star.fact.distinct_ids(
        branches, "branch_id", "group_id", "invoices"
    )
    branch_invoice_counts = invoice_counts.join(
        branches.select("group_id", *group_cols).distinct(), "group_id"
    )
    # The grouping columns are nullable, so combine invoice counts and subtotals with union + groupBy instead of a join.
    return (
        star.per(BRANCHES)
        .unionByName(branch_invoice_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            expr("sum(invoices) as total_invoices"),
            net_units_sold("items_sold"),
            revenue("total_branch_revenue"),
        )
        .transform(greatest_first, "total_branch_revenue")
    )


def regional_sales(star: Model) -> DataFrame:
    """Return the count of branches with sales, units and revenue per region, sorted by revenue descending."""
    return (
        star.per(BRANCHES)
        .groupBy("region")
        .agg(
            distinct("branch_id", "branch_count"),
            net_units_sold("total_units_sold"),
            revenue("regional_revenue"),
        )
        .transform(greatest_first, "regional_revenue")
    )


def daily_trend(star: Model) -> DataFrame:
    """Return daily transaction count, units and revenue with the day name and weekend flag, in chronological order."""
    return (
        star.per(CALENDAR)
        .groupBy("calendar_date", "day_name", "is_weekend")
        .agg(
            transaction_count("daily_transactions"),
            net_units_sold("total_units_sold"),
            revenue("daily_revenue"),
        )
        .orderBy(asc_nulls_last("calendar_date"))
    )


def aggregate_chronologically(periods: GroupedData, *measures: Column) -> DataFrame:
    """Aggregate each period and sort by its earliest date, since month names don't sort chronologically."""
    totals = periods.agg(*measures, F.min("calendar_date").alias("first_day"))
    return totals.orderBy(asc_nulls_last("first_day")).drop("first_day")


REPORTS = (
    customer_sales,
    product_revenue,
    branch_revenue,
    state_revenue,
    monthly_revenue,
    quarterly_revenue,
    top_customers,
    top_products,
    top_branches,
    category_revenue,
    membership_trend,
    product_dashboard,
    branch_dashboard,
    regional_sales,
    daily_trend,
)
