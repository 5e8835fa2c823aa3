"""Sorts, top lists, ranks and running totals over a whole table, none of which moves the table into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    count_distinct,
    desc_nulls_last,
    lead,
    lit,
)

from tillhouse.operators.ranges import (
    RANGE,
    SLICE,
    SORT_KEY,
    preceding_ranges_window,
    with_ranges,
    range_window,
)
from tillhouse.operators.skew import is_broadcastable


def skew_aware_sort(
    rows: DataFrame, *order_by: Column | str, has_copies: bool = False
) -> DataFrame:
    """Sort rows, distributing skewed sort key values across tasks.

    A plain sort sends equal keys to one task, and a third of all customers may have placed the same number of orders.
    Ties are therefore broken by a row hash. Set `has_copies` for exact duplicates to also hash the input partition ID.
    """
    salted_df = rows.selectExpr(
        "*", f"xxhash64(*{', spark_partition_id()' if has_copies else ''}) as _tie"
    )
    return salted_df.orderBy(*order_by, "_tie").drop("_tie")


def greatest_first(rows: DataFrame, measure: str) -> DataFrame:
    """Sort the rows of a report by a measure, descending with nulls last."""
    return skew_aware_sort(rows, desc_nulls_last(measure))


def top_k(rows: DataFrame, measure: str, k: int, place: str | None = None) -> DataFrame:
    """Return the top k rows by `measure`. The other columns break ties in ascending order; nulls always sort last.

    If `place` is given, prepend a column of that name with the 1-based row number.
    """
    sort_exprs = [
        desc_nulls_last(measure),
        *(asc_nulls_last(column) for column in rows.columns if column != measure),
    ]
    top_df = rows.orderBy(*sort_exprs).limit(k)
    if place is None:
        return top_df
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint").alias(place),
        "*",
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark runs this as a top-1 per key on each side of the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def dense_rank(rows: DataFrame, measure: str, output_column: str) -> DataFrame:
    """Add a 1-based dense rank by descending `measure`. Ties share a rank, no rank is skipped and nulls rank last."""
    sort_exprs = [f"`{measure}` is null", f"-`{measure}`"]
    ranged_df = with_ranges(rows, sort_exprs)
    rank_counts_df = ranged_df.groupBy(RANGE).agg(
        count_distinct(SORT_KEY).alias("count")
    )
    return _apply_range_offsets(
        ranged_df.withColumn(
            output_column, F.dense_rank().over(range_window(sort_exprs))
        ),
        rank_counts_df,
        output_column,
    )


def number_rows(
    rows: DataFrame, bucket: Column, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `bucket` and then by `order_by`.

    `bucket` must be non-null and have bounded cardinality, since one row per bucket is broadcast. An input that is
    itself small enough to broadcast is numbered in a single window.
    """
    if is_broadcastable(rows):
        return rows.withColumn(
            output_column,
            F.row_number().over(Window.orderBy(bucket, *order_by)).cast("bigint"),
        )
    ranged_df = rows.withColumn(RANGE, bucket)
    numbered_df = ranged_df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(RANGE).orderBy(*order_by))
    )
    return _apply_range_offsets(
        numbered_df, ranged_df.groupBy(RANGE).count(), output_column
    )


def with_running_total(
    rows: DataFrame, value_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the cumulative sum of `value_column`, ordered by `order_by` ascending with nulls last.

    Tied rows share a total that includes them all. The total is null until the first non-null value.
    """
    sort_exprs = [
        expr for column in order_by for expr in (f"`{column}` is null", f"`{column}`")
    ]
    ranged_df = with_ranges(rows, sort_exprs)
    range_totals_df = ranged_df.groupBy(RANGE).agg(
        F.sum(value_column).alias("_range_total")
    )
    offsets_df = range_totals_df.withColumn(
        "_carried", F.sum("_range_total").over(preceding_ranges_window())
    )
    local_total = f"if({RANGE} % 2 = 1, _range_total, _so_far)"
    running_total = F.expr(
        f"coalesce(_carried + {local_total}, _carried, {local_total})"
    ).cast(range_totals_df.schema["_range_total"].dataType)
    return (
        ranged_df.withColumn(
            "_so_far", F.sum(value_column).over(range_window(sort_exprs))
        )
        .join(broadcast(offsets_df), RANGE)
        .select(*rows.columns, running_total.alias(output_column))
    )


def with_next_value(
    rows: DataFrame, group_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the next greater value of `value_column` within the group, or null if there is none or the group is null.

    Null values sort first. Unlike a window partitioned by group, this distributes a large group across tasks.
    """
    sort_exprs = [f"`{group_column}`", f"`{value_column}`"]
    ranged_df = with_ranges(rows, sort_exprs)
    range_starts_df = ranged_df.groupBy(RANGE).agg(F.min(SORT_KEY).alias("_first"))
    next_starts_df = range_starts_df.select(
        RANGE, lead("_first").over(Window.orderBy(RANGE)).alias("_next_range_first")
    )
    window = range_window(sort_exprs)
    next_key = f"if(_after_ties > {SORT_KEY}, _after_ties, _next_range_first)"
    return (
        ranged_df.withColumn("_after_row", lead(SORT_KEY).over(window))
        .withColumn("_after_ties", F.max("_after_row").over(window))
        .join(broadcast(next_starts_df), RANGE)
        .select(
            *rows.columns,
            F.expr(
                f"if({next_key}.part0 = `{group_column}`, {next_key}.part1, null) as `{output_column}`"
            ),
        )
    )


def with_overall_average(
    rows: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add the unrounded mean of all non-null values to every row."""
    mean_df = rows.agg(
        F.expr(
            f"try_divide(cast(sum(`{value_column}`) as double), count(`{value_column}`))"
        )
    )
    return rows.withColumn(output_column, mean_df.scalar())


def _apply_range_offsets(
    numbered_df: DataFrame, counts_df: DataFrame, number_column: str
) -> DataFrame:
    """Convert per-range numbering to a global sequence by adding the counts of all preceding ranges."""
    offsets_df = counts_df.select(
        RANGE,
        coalesce(F.sum("count").over(preceding_ranges_window()), lit(0)).alias(
            "_offset"
        ),
    )
    renumbered_df = numbered_df.join(broadcast(offsets_df), RANGE).withColumn(
        number_column, F.expr(f"_offset + `{number_column}`")
    )
    return renumbered_df.drop(RANGE, SLICE, SORT_KEY, "_offset")
