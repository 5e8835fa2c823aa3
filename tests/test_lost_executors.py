"""Test that results stay correct when shuffle output is lost mid-read and Spark recomputes it."""

import pytest

from tests.helpers import to_multiset
from tillhouse.operators.merge import upsert
from tillhouse.operators.ordering import with_running_total, skew_aware_sort
from tillhouse.operators.skew import salted_join

OPERATORS = {
    "salted join": lambda df: salted_join(df, df.groupBy("key").count(), "key", "left"),
    "merge": lambda df: upsert(
        df, df.where("value < 3").selectExpr("*", "value as age"), "key", ["age"]
    ),
    "running total": lambda df: with_running_total(df, "value", ["key"], "total"),
    "sort": lambda df: skew_aware_sort(df, "key", has_copies=True),
}


def simulate_shuffle_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("operator", OPERATORS)
def test_shuffle_loss_does_not_drop_or_duplicate_rows(spark, as_if_large, operator):
    skewed_df = spark.range(0, 1200, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 7, id) as key", "id % 50 as value"
    )
    result_df = OPERATORS[operator](skewed_df.repartition(6, "value"))
    expected = to_multiset(result_df)

    # toLocalIterator fetches one partition at a time, so later partitions read the recomputed shuffle output.
    actual_rows = []
    for row in result_df.toLocalIterator():
        actual_rows.append(row)
        if len(actual_rows) == 400:
            simulate_shuffle_loss(spark)
    assert to_multiset(actual_rows) == expected and len(actual_rows) == 1200
