"""Range-partition a table so that a global window can run as many small windows.

Bounds are sampled from the sort keys. Rows strictly between two bounds form an even-numbered range, and rows equal to
a bound form an odd-numbered range. A hot key is almost certain to be a bound, and since its rows tie they can be split
across tasks. The bounds affect only partition balance, never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, from_json, get, lit, to_json, when
from pyspark.sql.types import ArrayType

from tillhouse.session import get_shuffle_partitions

MAX_BOUNDS = 2**14 - 1
BOUNDS_PER_PARTITION = 4
MIN_ROWS_PER_BOUND = 1000
SAMPLES_PER_BOUND = 16

SORT_KEY = "_sort_key"
RANGE = "_range"
SLICE = "_slice"

_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_ranges(rows: DataFrame, sort_exprs: Sequence[str]) -> DataFrame:
    """Add SORT_KEY (a struct of the ascending SQL `sort_exprs`), RANGE (which increases with SORT_KEY) and SLICE.

    There are at most `2 * MAX_BOUNDS + 1` ranges, so a table with one row per range is safe to broadcast or to sort
    in one task. The input is scanned more than once; materialize it first if it is expensive to compute.
    """
    struct_fields = ", ".join(
        f"{expression} as part{position}"
        for position, expression in enumerate(sort_exprs)
    )
    keyed_df = rows.selectExpr(
        "*", f"struct({struct_fields}) as {SORT_KEY}", "0 as _passed"
    )
    bounds = _sample_range_bounds(keyed_df.select(SORT_KEY))
    sort_key = col(SORT_KEY)
    search_offset = col("_passed")
    array_type = ArrayType(keyed_df.schema[SORT_KEY].dataType)

    def get_bound(candidates: Sequence[str], index_expr: str) -> Column:
        return get(
            from_json(lit(f"[{','.join(candidates)}]"), array_type, _MICROSECONDS),
            expr(index_expr),
        )

    # Binary search for the number of bounds at or below the key, unrolled so that it stays in generated code. Each
    # step embeds only the bounds it can compare against, which keeps the tasks small.
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        is_at_or_above_bound = (
            get_bound(bounds[step - 1 :: 2 * step], f"int(_passed div {2 * step})")
            <= sort_key
        )
        keyed_df = keyed_df.withColumn(
            "_passed", search_offset + when(is_at_or_above_bound, step).otherwise(0)
        )
    equals_bound = get_bound(bounds, "_passed - 1").eqNullSafe(sort_key).cast("int")
    ranged_df = keyed_df.withColumn(RANGE, 2 * search_offset - equals_bound).drop(
        "_passed"
    )
    return ranged_df.withColumn(
        SLICE, expr(f"if({RANGE} % 2 = 1, spark_partition_id(), 0)")
    )


def range_window(sort_exprs: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by range, and further by slice for ranges whose rows all tie."""
    return Window.partitionBy(RANGE, SLICE).orderBy(*map(expr, sort_exprs))


def preceding_ranges_window() -> WindowSpec:
    """Return a window over all preceding ranges, for use on a table with one row per range."""
    return Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)


def _sample_range_bounds(keys_df: DataFrame) -> list[str]:
    """Sample up to MAX_BOUNDS evenly spaced sort keys, in order. They are JSON-encoded to support any Spark date."""
    row_count = keys_df.count()
    target_bound_count = BOUNDS_PER_PARTITION * get_shuffle_partitions(
        keys_df.sparkSession
    )
    sample_size = SAMPLES_PER_BOUND * min(
        MAX_BOUNDS, target_bound_count, 2 + row_count // MIN_ROWS_PER_BOUND
    )
    sample_df = keys_df.sample(sample_size / max(row_count, sample_size), seed=0)
    bounds_expr = f"filter(sort_array(collect_list({SORT_KEY})), (drawn, place) -> place % {SAMPLES_PER_BOUND} = 0)"
    bounds_df = sample_df.selectExpr(
        f"explode(slice({bounds_expr}, 1, {MAX_BOUNDS})) as bound"
    )
    return [
        bound
        for (bound,) in bounds_df.select(to_json("bound", _MICROSECONDS)).collect()
    ]
