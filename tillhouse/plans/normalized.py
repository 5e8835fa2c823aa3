"""Reports on the normalized (snowflake) schema. Names are joined from the level tables after aggregating the facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tillhouse.functions.measures import (
    average_amount,
    distinct,
    revenue,
    transaction_count,
    net_units_sold,
)
from tillhouse.operators.fact import Fact, weighted_join
from tillhouse.operators.hierarchy import join_ancestors
from tillhouse.operators.keys import with_group_id
from tillhouse.operators.ordering import greatest_first, top_k
from tillhouse.operators.skew import salted_join
from tillhouse.plans.dimensions import BRANCH, CUSTOMER, DATE, MONTH, PRODUCT
from tillhouse.plans.model import Model


def product_hierarchy(model: Model) -> DataFrame:
    """Return units sold and revenue by category, brand and product name, highest revenue first."""
    return (
        model.per(PRODUCT.spec)
        .groupBy("category_name", "brand_name", "product_name")
        .agg(net_units_sold("total_units_sold"), revenue("total_revenue"))
        .transform(greatest_first, "total_revenue")
    )


def geo_hierarchy(model: Model) -> DataFrame:
    """Return revenue by region, state, city and branch name, highest first."""
    return (
        model.per(BRANCH.spec)
        .groupBy("region_name", "state_name", "city_name", "branch_name")
        .agg(revenue("total_revenue"))
        .transform(greatest_first, "total_revenue")
    )


def time_hierarchy(model: Model) -> DataFrame:
    """Return revenue by year, quarter and month, in chronological order."""
    monthly_df = monthly_revenue(model)
    return monthly_df.selectExpr(
        "year_number", "quarter_name", "month_name", "monthly_revenue as total_revenue"
    )


def customer_sales(model: Model) -> DataFrame:
    """Return units bought and revenue per customer with city and state, highest revenue first."""
    return (
        model.per(CUSTOMER.spec)
        .groupBy(
            "customer_id", "customer_name", "membership", "city_name", "state_name"
        )
        .agg(net_units_sold("total_units_bought"), revenue("total_sales"))
        .transform(greatest_first, "total_sales")
    )


def product_revenue(model: Model) -> DataFrame:
    """Return units sold and revenue per product with brand and category, highest revenue first."""
    return greatest_first(
        _aggregate_by_product(model, "total_units_sold"), "total_revenue"
    )


def brand_revenue(model: Model) -> DataFrame:
    """Return the number of distinct products sold, units and revenue per brand and category, highest revenue first."""
    return (
        model.per(PRODUCT.spec)
        .groupBy("brand_id", "brand_name", "category_name")
        .agg(
            distinct("product_id", "total_products"),
            net_units_sold("total_units_sold"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def category_revenue(model: Model) -> DataFrame:
    """Return counts of distinct brands and products sold, units and revenue per category, highest revenue first."""
    return (
        model.per(PRODUCT.spec)
        .groupBy("category_id", "category_name")
        .agg(
            distinct("brand_id", "total_brands"),
            distinct("product_id", "total_products"),
            net_units_sold("total_units_sold"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def city_sales(model: Model) -> DataFrame:
    """Return distinct order count, units sold and revenue per branch city, highest revenue first."""
    group_cols = ("city_id", "city_name", "state_name", "region_name")
    return (
        model.per(BRANCH.spec)
        .groupBy(*group_cols)
        .agg(net_units_sold("total_units_sold"), revenue("total_revenue"))
        .join(
            model.fact.distinct_ids(
                model.tables[BRANCH.spec], "branch_id", "city_id", "total_orders"
            ),
            "city_id",
        )
        .select(*group_cols, "total_orders", "total_units_sold", "total_revenue")
        .transform(greatest_first, "total_revenue")
    )


def state_revenue(model: Model) -> DataFrame:
    """Return the number of branches with sales, units sold and revenue per state, highest revenue first."""
    return (
        model.per(BRANCH.spec)
        .groupBy("state_id", "state_name", "region_name")
        .agg(
            distinct("branch_id", "total_branches"),
            net_units_sold("total_units_sold"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def region_revenue(model: Model) -> DataFrame:
    """Return counts of states and branches with sales, units sold and revenue per region, highest revenue first."""
    return (
        model.per(BRANCH.spec)
        .groupBy("region_id", "region_name")
        .agg(
            distinct("state_id", "states_covered"),
            distinct("branch_id", "branches_operating"),
            net_units_sold("total_units_sold"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def monthly_revenue(model: Model) -> DataFrame:
    """Return units sold and revenue per month, sorted by each month's earliest date."""
    group_cols = ("year_number", "quarter_name", "month_id", "month_name")
    first_days_df = (
        model.tables[DATE.spec]
        .groupBy("month_id")
        .agg(F.min("calendar_date").alias("first_day"))
    )
    return (
        model.per(DATE.spec)
        .groupBy(*group_cols)
        .agg(net_units_sold("total_units_sold"), revenue("monthly_revenue"))
        .join(first_days_df, "month_id")
        .orderBy(asc_nulls_last("first_day"))
        .select(*group_cols, "total_units_sold", "monthly_revenue")
    )


def quarterly_revenue(model: Model) -> DataFrame:
    """Return units sold and revenue per quarter, in chronological order."""
    return (
        model.per(DATE.spec)
        .groupBy("year_number", "quarter_id", "quarter_name")
        .agg(net_units_sold("total_units_sold"), revenue("quarterly_revenue"))
        .orderBy("year_number", "quarter_name")
    )


def top_customers(model: Model, k: int = 10) -> DataFrame:
    """Return the top k customers by total spend."""
    by_customer = model.per(CUSTOMER.spec).groupBy(
        "customer_id", "customer_name", "membership", "city_name"
    )
    return top_k(by_customer.agg(revenue("total_spent")), "total_spent", k)


def top_products(model: Model, k: int = 10) -> DataFrame:
    """Return the top k products by revenue."""
    return top_k(_aggregate_by_product(model, "units_sold"), "total_revenue", k)


def top_branches(model: Model, k: int = 10) -> DataFrame:
    """Return the top k branches by revenue, with their location and manager."""
    group_cols = (
        "branch_id",
        "branch_name",
        "city_name",
        "state_name",
        "region_name",
        "manager_name",
    )
    return top_k(
        model.per(BRANCH.spec).groupBy(*group_cols).agg(revenue("total_revenue")),
        "total_revenue",
        k,
    )


def purchase_trend(model: Model) -> DataFrame:
    """Return purchase metrics per membership tier and month name across all years, highest revenue first."""
    with_month_id_df = salted_join(
        model.fact.rows,
        model.tables[DATE.spec].select("date_id", "month_id"),
        "date_id",
    )
    sales_df = salted_join(
        with_month_id_df,
        model.tables[MONTH.spec].select("month_id", "month_name"),
        "month_id",
    )
    tiers_df = model.tables[CUSTOMER.spec].select("customer_id", "membership")
    return (
        weighted_join(
            Fact(sales_df).subtotals("customer_id", "month_name"),
            tiers_df,
            "customer_id",
        )
        .groupBy("membership", "month_name")
        .agg(
            distinct("customer_id", "customer_count"),
            transaction_count("total_purchases"),
            net_units_sold("total_units_bought"),
            average_amount("avg_order_value"),
            revenue("total_revenue"),
        )
        .transform(greatest_first, "total_revenue")
    )


def product_dashboard(model: Model) -> DataFrame:
    """Return order count, units and revenue by category, brand, product name and list price, highest revenue first."""
    return (
        model.per(PRODUCT.spec)
        .groupBy("category_name", "brand_name", "product_name", "price")
        .agg(
            transaction_count("total_orders"),
            net_units_sold("volume_sold"),
            revenue("gross_sales"),
        )
        .transform(greatest_first, "gross_sales")
    )


def regional_dashboard(model: Model) -> DataFrame:
    """Return customer count, order count, units sold and revenue by location, branch name and manager.

    Only sales with a matching customer are included. Results are sorted by region, then by revenue descending.
    """
    group_cols = ["city_id", "branch_name", "manager_name"]
    branches_df = with_group_id(model.tables[BRANCH.spec], group_cols, "group_id")
    customers_df = model.tables[CUSTOMER.spec].select("customer_id")
    subtotals_df = weighted_join(
        model.fact.subtotals("customer_id", "branch_id"), customers_df, "customer_id"
    )
    totals_df = (
        weighted_join(
            subtotals_df,
            branches_df.select("branch_id", "group_id"),
            "branch_id",
            probe=model.fact.rows,
        )
        .groupBy("group_id")
        .agg(
            distinct("customer_id", "distinct_customers"),
            transaction_count("total_orders"),
            net_units_sold("total_quantity_sold"),
            revenue("total_revenue"),
        )
    )
    branch_totals_df = totals_df.join(
        branches_df.select("group_id", *group_cols).distinct(), "group_id"
    )
    return (
        join_ancestors(branch_totals_df, BRANCH.spec, model.tables)
        .select(
            "region_name",
            "state_name",
            "city_name",
            "branch_name",
            "manager_name",
            *totals_df.columns[1:]
        )
        .orderBy("region_name", desc("total_revenue"))
    )


def _aggregate_by_product(model: Model, units_alias: str) -> DataFrame:
    by_product = model.per(PRODUCT.spec).groupBy(
        "product_id", "product_name", "brand_name", "category_name"
    )
    return by_product.agg(net_units_sold(units_alias), revenue("total_revenue"))


REPORTS = (
    product_hierarchy,
    geo_hierarchy,
    time_hierarchy,
    customer_sales,
    product_revenue,
    brand_revenue,
    category_revenue,
    city_sales,
    state_revenue,
    region_revenue,
    monthly_revenue,
    quarterly_revenue,
    top_customers,
    top_products,
    top_branches,
    purchase_trend,
    product_dashboard,
    regional_dashboard,
)
