import pytest

from tests.helpers import to_multiset, max_partition_fraction, get_physical_plan
from tillhouse.operators.fact import Fact, weighted_join
from tillhouse.operators.merge import get_latest_records
from tillhouse.operators.skew import find_hot_keys, salted_join


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which half of the rows are exact duplicates with the given hot key."""
    df = spark.range(0, 4000, numPartitions=6)
    return df.selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) as key", "if(id % 2 = 0, 0, id) as payload"
    )


def make_lookup_df(spark):
    keys_df = (
        spark.range(0, 6000, 7)
        .selectExpr("id as key")
        .union(spark.sql("values (14L), (14L), (null)"))
    )
    return keys_df.selectExpr("key", "concat('label ', coalesce(key, -1)) as label")


@pytest.mark.parametrize("hot", ["14", "-1", "null"])
@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_unsalted_join(spark, as_if_large, hot, how):
    skewed_df = make_skewed_df(spark, hot)
    assert to_multiset(
        salted_join(skewed_df, make_lookup_df(spark), "key", how)
    ) == to_multiset(skewed_df.join(make_lookup_df(spark), "key", how))


@pytest.mark.parametrize("hot", ["7", "null"])
def test_salted_join_splits_hot_key_across_partitions(spark, as_if_large, hot):
    skewed_df = make_skewed_df(spark, hot)
    assert (
        max_partition_fraction(skewed_df.join(make_lookup_df(spark), "key", "left"))
        > 0.5
    )
    assert (
        max_partition_fraction(
            salted_join(skewed_df, make_lookup_df(spark), "key", "left")
        )
        < 0.33
    )


def test_salted_join_supports_additional_join_keys(spark, as_if_large):
    skewed_df = make_skewed_df(spark, "14")
    lookup_df = make_lookup_df(spark).selectExpr(
        "*", "explode(array(0L, key)) as payload"
    )
    assert to_multiset(
        salted_join(skewed_df, lookup_df, "key", also_on=["payload"])
    ) == to_multiset(skewed_df.join(lookup_df, ["key", "payload"]))
    with pytest.raises(ValueError, match="one key column"):
        salted_join(skewed_df, lookup_df, "key", "full", also_on=["payload"])


def test_duplicate_dimension_rows_scale_subtotals_without_fanout(spark):
    sales_df = spark.range(300).selectExpr(
        "id as sale_id",
        "1L as key",
        "id % 100 as branch_id",
        "2L as quantity",
        "1.50 as total_amount",
    )
    joined_df = weighted_join(
        Fact(sales_df).subtotals("key", "branch_id"),
        spark.range(1000).selectExpr("1L as key"),
        "key",
    )
    assert to_multiset(
        joined_df.select("total_amount", "quantity", "id_count")
    ) == to_multiset([(4500, 6000, 3000)] * 100)


def test_find_hot_keys_returns_only_high_frequency_keys(spark, as_if_large):
    assert find_hot_keys(make_skewed_df(spark, "7"), "key") == [(7, 8)]
    assert find_hot_keys(
        spark.range(4000).selectExpr("if(id < 700, 0, id) as key"), "key"
    ) == [(0, 3)]
    assert find_hot_keys(spark.range(4000).selectExpr("id % 100 as key"), "key") == []
    assert find_hot_keys(spark.range(0), "id") == []


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        salted_join(make_skewed_df(spark, "7"), make_lookup_df(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_get_latest_records_applies_group_limit_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        get_latest_records(make_skewed_df(spark, "7"), ["key"], ["payload"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
