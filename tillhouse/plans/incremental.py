"""Incremental upserts of staged sales, and reports on the merged data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from tillhouse.functions.dates import sales_month
from tillhouse.functions.measures import MONEY_TOTAL_TYPE, revenue, transaction_count
from tillhouse.operators.merge import SIGN, compute_signed_changes, upsert
from tillhouse.operators.ordering import greatest_first
from tillhouse.plans import retail
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import BRANCHES, CUSTOMERS, PRODUCTS, SALES

# Ordering for deduplicating staged rows: the row with the highest values is the latest for its sale.
STAGING_ORDER = ("loaded_at", "staging_id")


def merge_sales(sales_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest staged row for each sale and return the result with a `merge_action` column."""
    return upsert(sales_df.select(*SALES.columns), staged_df, SALES.key, STAGING_ORDER)


def compute_merge_changes(sales_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the signed changes between `sales_df` and the result of `merge_sales`."""
    return compute_signed_changes(
        sales_df.select(*SALES.columns), staged_df, SALES.key, STAGING_ORDER
    )


def get_rejected_rows(staged_df: DataFrame) -> DataFrame:
    """Return staged rows that are excluded from the merge because `sale_id` is null."""
    return staged_df.where("sale_id is null")


def customer_revenue(merged: Model) -> DataFrame:
    """Return revenue per customer, highest first. Also exposed as a view."""
    totals_df = (
        merged.per(CUSTOMERS)
        .groupBy("customer_id", "customer_name")
        .agg(revenue("total_revenue"))
    )
    return greatest_first(totals_df, "total_revenue")


def branch_revenue(merged: Model) -> DataFrame:
    """Return revenue per branch with its state, highest first."""
    totals_df = (
        merged.per(BRANCHES)
        .groupBy("branch_id", "branch_name", "state")
        .agg(revenue("total_revenue"))
    )
    return greatest_first(totals_df, "total_revenue")


def product_revenue(merged: Model) -> DataFrame:
    """Return revenue per product with its category, highest first."""
    totals_df = (
        merged.per(PRODUCTS)
        .groupBy("product_id", "product_name", "category")
        .agg(revenue("total_revenue"))
    )
    return greatest_first(totals_df, "total_revenue")


def monthly_revenue(merged: Model) -> DataFrame:
    """Return revenue per month in chronological order, with null dates last."""
    totals_df = merged.fact.rows.groupBy(sales_month()).agg(revenue("monthly_revenue"))
    return totals_df.orderBy(asc_nulls_last("sales_month"))


def top_branch(merged: Model) -> DataFrame:
    """Return the branch name with the highest revenue."""
    return retail.top_branch(merged).withColumnRenamed("total_sales", "total_revenue")


def top_products(merged: Model, k: int = 5) -> DataFrame:
    """Return the top k product names by revenue."""
    return retail.top_products(merged, k)


def purchase_frequency(merged: Model) -> DataFrame:
    """Return the purchase count per customer name, highest first."""
    totals_df = (
        merged.per(CUSTOMERS)
        .groupBy("customer_name")
        .agg(transaction_count("total_purchases"))
    )
    return greatest_first(totals_df, "total_purchases")


def running_revenue(merged: Model) -> DataFrame:
    """Return each sale with a running revenue total, ordered by date and sale ID."""
    return retail.cumulative_sales(merged).withColumnRenamed(
        "cumulative_sales", "running_revenue"
    )


def branch_report(summary_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Join a stored revenue summary to the branches on `branch_id`, highest revenue first."""
    report_df = summary_df.join(branches_df, "branch_id").select(
        "branch_name", "state", "total_revenue"
    )
    return greatest_first(report_df, "total_revenue")


def restatement(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return revenue before and after applying signed changes, for each branch and month whose revenue differs.

    The changes can come from a pending merge or from a versioned table's history.
    """
    measures = {
        "revenue_before": (sales_df, "total_amount"),
        "revenue_change": (changes_df, f"if({SIGN} > 0, total_amount, -total_amount)"),
    }
    before_df, deltas_df = (
        df.select("branch_id", sales_month(), F.expr(expr).alias(name))
        for name, (df, expr) in measures.items()
    )
    grouped = before_df.unionByName(deltas_df, allowMissingColumns=True).groupBy(
        "branch_id", "sales_month"
    )
    totals_df = grouped.agg(
        *(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in measures)
    )
    return totals_df.where("revenue_change != 0").selectExpr(
        "branch_id",
        "sales_month",
        "revenue_before",
        f"cast(revenue_before + revenue_change as {MONEY_TOTAL_TYPE}) as revenue_after",
        "revenue_change",
    )


REPORTS = (
    customer_revenue,
    branch_revenue,
    product_revenue,
    monthly_revenue,
    retail.top_customer,
    top_branch,
    top_products,
    purchase_frequency,
    running_revenue,
    retail.customer_rank,
)
