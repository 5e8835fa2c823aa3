"""Approximate aggregations using mergeable, bounded-size sketches. They scan every row but shuffle only the sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.dates import sales_month
from tillhouse.operators.skew import salted_join
from tillhouse.plans.validation import DIMENSION_NAMES_BY_KEY

# HyperLogLog sketches with 2**13 registers take at most 8 KB and have a standard error of about 1.2%.
HLL_BITS = 13

# Amounts are summarized by this many evenly spaced quantiles, each within 1 / RANK_ACCURACY of its true rank.
SUMMARY_POINTS = 500
RANK_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approximate_profile(sales: DataFrame) -> DataFrame:
    """Return one row with the exact sales row count and the approximate distinct count of each key."""
    labels_by_key = {"sale_id": "sales", **DIMENSION_NAMES_BY_KEY}
    estimate_exprs = (
        f"hll_sketch_estimate(hll_sketch_agg({key}, {HLL_BITS})) as distinct_{label}"
        for key, label in labels_by_key.items()
    )
    return sales.selectExpr("count(*) as total_sales_records", *estimate_exprs)


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customer ids per branch and month."""
    return (
        sales.dropna(subset=["customer_id", "branch_id", "sale_date"])
        .groupBy("branch_id", sales_month())
        .agg(
            expr("count(*) as sale_rows"),
            expr(f"hll_sketch_agg(customer_id, {HLL_BITS}) as buyers"),
        )
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers per branch and month, per branch, per month and overall."""
    return (
        sketches.cube("branch_id", "sales_month")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'branch_month', 'branch', 'month', 'all') as grain"
            ),
            expr("sum(sale_rows) as sale_rows"),
            expr("hll_sketch_estimate(hll_union_agg(buyers)) as distinct_customers"),
        )
        .select("grain", "branch_id", "sales_month", "sale_rows", "distinct_customers")
    )


def amount_quantiles(
    sales: DataFrame,
    products: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute the exact row count and approximate amount percentiles (rank error within 0.2%) per category.

    A sale counts once per matching product row. To avoid join fan-out, sales with the same match count are summarized
    together, and each summary's quantile points are weighted by that count.
    """
    product_counts = products.groupBy("product_id", "category").agg(
        expr("count(*) as copies")
    )
    amounts = salted_join(
        sales.select("product_id", "total_amount").dropna(),
        product_counts,
        "product_id",
    )
    ranks = ", ".join(f"{(i + 0.5) / SUMMARY_POINTS}d" for i in range(SUMMARY_POINTS))
    summaries = amounts.groupBy("category", "copies").agg(
        expr("sum(copies) as weight"),
        expr(
            f"percentile_approx(total_amount, array({ranks}), {RANK_ACCURACY}) as points"
        ),
    )
    category_window = Window.partitionBy("category")
    cumulative_share = F.sum("weight").over(category_window.orderBy("amount")) / F.sum(
        "weight"
    ).over(category_window)
    return (
        summaries.selectExpr("category", "weight", "explode(points) as amount")
        .withColumn("share", cumulative_share)
        .groupBy("category")
        .agg(
            expr(f"sum(weight) div {SUMMARY_POINTS} as sale_rows"),
            *(
                expr(f"min(amount) filter (where share >= {level}) as `{name}`")
                for name, level in percentiles.items()
            ),
        )
    )
