import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.helpers import (
    to_multiset,
    create_dataframe,
    max_partition_fraction,
    make_sale,
)
from tillhouse.operators import ordering
from tillhouse.sources.schemas import SALES, TIME, Field, TableSpec

pytestmark = pytest.mark.usefixtures("as_if_large")

DAYS = [None, date(1, 1, 1), date(2026, 1, 1), date(2026, 1, 2), date(9999, 12, 31)]


def random_sales(seed, count=600):
    rng = random.Random(seed)
    ids = [None, -(2**63), 2**63 - 1, *[5] * 30, *range(60)]
    amounts = [None, None, "0", "-3.50", "99999999.99", *map(str, range(40))]
    rows = [
        make_sale(rng.choice(ids), rng.choice(amounts), sale_date=rng.choice(DAYS))
        for _ in range(count)
    ]
    return [(*row[:-1], None) if row[5] == date(1, 1, 1) else row for row in rows]


@pytest.mark.parametrize(
    ("seed", "count"), [(1, 600), (2, 600), (3, 20), (4, 1), (5, 0)]
)
def test_running_total_sums_all_rows_up_to_current_sort_key(spark, seed, count):
    rows = random_sales(seed, count)

    def sort_key(row):
        return (row[5] is None, row[5] or date.min, row[0] is None, row[0] or 0)

    def compute_expected_total(row):
        amounts = [
            other[-1]
            for other in rows
            if sort_key(other) <= sort_key(row) and other[-1] is not None
        ]
        return sum(amounts) if amounts else None

    totals_df = ordering.with_running_total(
        create_dataframe(spark, SALES, rows),
        "total_amount",
        ["sale_date", "sale_id"],
        "total",
    )
    assert to_multiset(totals_df) == to_multiset(
        (*row, compute_expected_total(row)) for row in rows
    )


@pytest.mark.parametrize(("seed", "count"), [(1, 600), (2, 30), (3, 0)])
def test_dense_rank_is_descending_with_nulls_last(spark, seed, count):
    rows = random_sales(seed, count)
    distinct_amounts = [*sorted({row[-1] for row in rows} - {None}, reverse=True), None]
    ranked_df = ordering.dense_rank(
        create_dataframe(spark, SALES, rows), "total_amount", "rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        (*row, distinct_amounts.index(row[-1]) + 1) for row in rows
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_next_value_is_smallest_greater_value_in_group(spark, seed):
    rng = random.Random(seed)
    timestamps = [
        *[None] * 40,
        *(
            datetime(2026, 8, 1) + timedelta(microseconds=offset)
            for offset in range(100)
        ),
    ]
    rows = [
        (rng.choice([None, 1, 1, 1, rng.randrange(40)]), rng.choice(timestamps))
        for _ in range(600)
    ]

    def find_next_timestamp(group_key, timestamp):
        later_timestamps = (
            other
            for key, other in rows
            if key == group_key and other and (timestamp is None or other > timestamp)
        )
        return None if group_key is None else min(later_timestamps, default=None)

    versions_df = create_dataframe(
        spark, TableSpec("versions", (Field("owner"), Field("time", TIME))), rows
    )
    assert to_multiset(
        ordering.with_next_value(versions_df, "owner", "time", "next")
    ) == to_multiset((*row, find_next_timestamp(*row)) for row in rows)


@pytest.mark.parametrize("hot_value", ["5", "id"])
def test_ordering_operators_split_hot_key_across_partitions(spark, hot_value):
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 3, id) as owner", f"if(id % 2 = 0, {hot_value}, id) as value"
    )
    assert (
        max_partition_fraction(
            ordering.with_running_total(skewed_df, "value", ["owner", "value"], "total")
        )
        < 0.33
    )
    assert (
        max_partition_fraction(ordering.dense_rank(skewed_df, "owner", "rank")) < 0.33
    )
    assert (
        max_partition_fraction(
            ordering.with_next_value(skewed_df, "owner", "value", "next")
        )
        < 0.33
    )


@pytest.mark.parametrize(("hot_label", "has_copies"), [("id", False), ("0", True)])
def test_skew_aware_sort_splits_hot_key_across_partitions(spark, hot_label, has_copies):
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        f"if(id % 2 = 0, {hot_label}, id) as label", "if(id % 2 = 0, 3000, id) as value"
    )
    sorted_df = ordering.skew_aware_sort(skewed_df, "value", has_copies=has_copies)

    assert [row.value for row in sorted_df.collect()] == sorted(
        row.value for row in skewed_df.collect()
    )
    assert to_multiset(sorted_df) == to_multiset(skewed_df)
    assert max_partition_fraction(skewed_df.orderBy("value")) >= 0.5
    assert max_partition_fraction(sorted_df) < 0.25


def test_top_k_breaks_ties_on_remaining_columns_with_nulls_last(spark):
    scores_df = spark.sql(
        "values (null, 5), ('b', 5), ('B', 5), ('z', 9), ('a', null)"
    ).toDF("name", "score")
    assert [
        tuple(row)
        for row in ordering.top_k(scores_df, "score", 3, place="place").collect()
    ] == [
        (1, "z", 9),
        (2, "B", 5),
        (3, "b", 5),
    ]
    assert [row.name for row in ordering.top_k(scores_df, "score", 9).collect()] == [
        "z",
        "B",
        "b",
        None,
        "a",
    ]


def test_row_numbers_are_consecutive_across_buckets(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 300, 3), expr("id div 40"), ["id"], "number"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (3 * index, index + 1) for index in range(100)
    )


def test_overall_average_is_not_rounded(spark):
    sales_df = create_dataframe(
        spark,
        SALES,
        [
            make_sale(1, "0.01"),
            make_sale(2, "0"),
            make_sale(3, "0"),
            make_sale(4, None),
        ],
    )
    averages = ordering.with_overall_average(sales_df, "total_amount", "mean").collect()
    assert [row.mean for row in averages] == [float(Decimal("0.01")) / 3] * 4
