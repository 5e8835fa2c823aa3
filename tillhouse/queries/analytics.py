"""Approximate aggregations and machine learning models over the source extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import forecast, linking, segments, sketches
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import (
    CALENDAR,
    FOOD_CUSTOMERS,
    FOOD_ORDERS,
    PRODUCTS,
    RETAIL_SALES,
)
from tillhouse.sources.tables import Warehouse


def estimated_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each sales key, for routine post-load checks.

    Runs in a single scan and shuffles only small sketches, at the cost of about 1% error.
    """
    return sketches.approximate_profile(SourceTables(spark, data_dir)[RETAIL_SALES])


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per branch and month, and use the sketches to estimate distinct customers at four grains.

    Distinct counts are not additive, but sketches are mergeable, so the branch, month and overall rollups don't need
    to rescan the sales. sale_rows is exact.
    """
    buyer_sketches = sketches.buyer_sketches(
        SourceTables(spark, data_dir)[RETAIL_SALES]
    )
    return sketches.customer_reach(
        Warehouse.temporary(spark).replace("buyer_sketches", buyer_sketches)
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of sale amounts per product category.

    Percentiles are used because a few large sales skew the mean. Each estimate is an actual amount from the category.
    """
    sources = SourceTables(spark, data_dir)
    return sketches.amount_quantiles(sources[RETAIL_SALES], sources[PRODUCTS])


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food account with its group of linked accounts and that group's total spend.

    A household's spend is often split across several accounts. Accounts are linked, directly or transitively, by a
    shared email or phone number.
    """
    sources = SourceTables(spark, data_dir)
    return linking.linked_accounts(sources[FOOD_CUSTOMERS], sources[FOOD_ORDERS])


def branch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each branch's trend and weekly seasonality, and forecast the four weeks after the calendar ends.

    Provides a baseline for planning and for detecting underperforming branches. Calendar dates without sales count as
    zero revenue.
    """
    sources = SourceTables(spark, data_dir)
    models = forecast.fit(sources[RETAIL_SALES], sources[CALENDAR])
    return forecast.forecast_revenue(
        Warehouse.temporary(spark).replace("branch_models", models)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    Segments distinguish regular, lapsed and one-time customers, and are numbered from 0 by ascending spend. The scaling
    parameters and centroids are saved so that new customers can be assigned later.
    """
    return segments.segment_customers(
        SourceTables(spark, data_dir)[RETAIL_SALES], Warehouse.temporary(spark)
    )
