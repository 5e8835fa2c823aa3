"""Revenue, ranking and running-total reports on retail sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tillhouse.functions.measures import revenue
from tillhouse.operators.ordering import (
    dense_rank,
    greatest_first,
    with_running_total,
    skew_aware_sort,
    top_k,
    with_overall_average,
)
from tillhouse.operators.skew import salted_join
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import BRANCHES, CUSTOMERS, PRODUCTS
from tillhouse.sources.scratch import materialize


def total_revenue(retail: Model) -> DataFrame:
    """Return total revenue across all sales."""
    return retail.fact.rows.agg(revenue("total_business_revenue"))


def customer_totals(retail: Model) -> DataFrame:
    """Return total spend per customer, unsorted."""
    return (
        retail.per(CUSTOMERS)
        .groupBy("customer_id", "customer_name")
        .agg(revenue("total_spent"))
    )


def customer_sales(retail: Model) -> DataFrame:
    """Return total spend per customer, sorted by customer ID."""
    return skew_aware_sort(customer_totals(retail), "customer_id")


def branch_sales(retail: Model) -> DataFrame:
    """Return revenue per branch, lowest first."""
    totals_df = (
        retail.per(BRANCHES)
        .groupBy("branch_id", "branch_name")
        .agg(revenue("total_sales"))
    )
    return totals_df.orderBy(asc_nulls_last("total_sales"))


def product_sales(retail: Model) -> DataFrame:
    """Return revenue per product, highest first."""
    totals_df = (
        retail.per(PRODUCTS)
        .groupBy("product_id", "product_name")
        .agg(revenue("total_revenue"))
    )
    return greatest_first(totals_df, "total_revenue")


def category_sales(retail: Model) -> DataFrame:
    """Return revenue per product category, highest first."""
    return greatest_first(
        retail.per(PRODUCTS).groupBy("category").agg(revenue("total_revenue")),
        "total_revenue",
    )


def top_branch(retail: Model) -> DataFrame:
    """Return the branch name with the highest revenue."""
    return top_k(_aggregate_by_branch_name(retail), "total_sales", 1)


def top_customer(retail: Model) -> DataFrame:
    """Return the customer name with the highest total spend."""
    return top_k(_aggregate_by_customer_name(retail), "total_spent", 1)


def top_products(retail: Model, k: int = 3) -> DataFrame:
    """Return the top k product names by revenue."""
    return top_k(
        retail.per(PRODUCTS).groupBy("product_name").agg(revenue("total_revenue")),
        "total_revenue",
        k,
    )


def top_customers(retail: Model, k: int = 3) -> DataFrame:
    """Return the top k customer names by total spend, with their rank."""
    return top_k(_aggregate_by_customer_name(retail), "total_spent", k, place="place")


def customer_rank(retail: Model) -> DataFrame:
    """Return each customer name with its dense rank by total spend."""
    return dense_rank(
        materialize(_aggregate_by_customer_name(retail)), "total_spent", "customer_rank"
    )


def branch_rank(retail: Model) -> DataFrame:
    """Return each branch name with its dense rank by revenue."""
    return dense_rank(
        materialize(_aggregate_by_branch_name(retail)), "total_sales", "branch_rank"
    )


def cumulative_sales(retail: Model) -> DataFrame:
    """Return each sale with a running revenue total, ordered by date and sale ID."""
    sales_df = retail.fact.rows.select("sale_id", "sale_date", "total_amount")
    return with_running_total(
        sales_df, "total_amount", ["sale_date", "sale_id"], "cumulative_sales"
    )


def global_average(retail: Model) -> DataFrame:
    """Return each sale with the average amount across all sales."""
    sales_df = retail.fact.rows.select("sale_id", "customer_id", "total_amount")
    return with_overall_average(sales_df, "total_amount", "global_avg_sale_amount")


def above_average_customers(retail: Model) -> DataFrame:
    """Return customers with above-average total spend. The comparison avoids division, so it is exact."""
    totals_df = customer_totals(retail)
    overall = totals_df.agg(
        expr("struct(count(total_spent) as customers, sum(total_spent) as spent)")
    ).scalar()
    above_average_df = totals_df.where(
        col("total_spent") * overall["customers"] > overall["spent"]
    )
    return above_average_df.select("customer_name", "total_spent")


def sales_report(retail: Model) -> DataFrame:
    """Return each sale with its customer, product and branch names, for use as a view."""
    sales_df = retail.fact.rows
    dimension_cols = {
        CUSTOMERS: ["customer_name"],
        PRODUCTS: ["product_name", "category"],
        BRANCHES: ["branch_name"],
    }
    for dimension, columns in dimension_cols.items():
        lookup_df = retail.tables[dimension].select(dimension.key, *columns)
        sales_df = salted_join(
            sales_df, lookup_df, dimension.key, probe=retail.fact.rows
        )
    return sales_df.select(
        "sale_id",
        "sale_date",
        "customer_name",
        "product_name",
        "category",
        "branch_name",
        "quantity",
        "total_amount",
    )


def _aggregate_by_customer_name(retail: Model) -> DataFrame:
    return retail.per(CUSTOMERS).groupBy("customer_name").agg(revenue("total_spent"))


def _aggregate_by_branch_name(retail: Model) -> DataFrame:
    return retail.per(BRANCHES).groupBy("branch_name").agg(revenue("total_sales"))


REPORTS = (
    total_revenue,
    customer_sales,
    branch_sales,
    product_sales,
    category_sales,
    top_branch,
    top_customer,
    top_products,
    top_customers,
    customer_rank,
    branch_rank,
    cumulative_sales,
    global_average,
    customer_totals,
    above_average_customers,
)
