"""Salted joins for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.session import get_shuffle_partitions

# Sampling fraction for hot key detection. Only the most frequent keys are salted; the rest are joined as usual.
PROBE_FRACTION = 0.01
MIN_SIGHTINGS = 10
MAX_SALTED_KEYS = 1000

_KEEPS_UNMATCHED_LEFT = ("left", "left_anti", "full")
_KEEPS_UNMATCHED_RIGHT = ("right", "full")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame, threshold_multiplier: int = 1) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold times `threshold_multiplier`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold_multiplier * threshold


def find_hot_keys(rows: DataFrame, key: str) -> list[tuple[object, int]]:
    """Return a (key value, salt count) pair for each hot key, most frequent first.

    A key, including null, is hot if it would fill over half of an average shuffle partition. Its salt count is the
    number of buckets needed to reduce it to that size. Detection uses a sample; a missed key affects partition
    balance but not correctness.
    """
    key_counts_df = (
        rows.select(key)
        .sample(PROBE_FRACTION, seed=0)
        .rollup(key)
        .agg(expr("count(*) as _seen"), expr("grouping_id() as _is_total"))
    )
    top_counts = key_counts_df.orderBy(desc("_is_total"), desc("_seen")).take(
        MAX_SALTED_KEYS + 1
    )
    if not top_counts:
        return []
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rows_per_salt = top_counts[0]["_seen"] / (2 * num_partitions)
    hot_key_rows = (
        row
        for row in top_counts[1:]
        if row["_seen"] >= max(MIN_SIGHTINGS, rows_per_salt)
    )
    return [
        (row[key], min(num_partitions, math.ceil(row["_seen"] / rows_per_salt)))
        for row in hot_key_rows
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `lookup_df` on `key`, salting the hot keys of `rows` to spread them across tasks.

    The salt is derived from the input partition ID, which is stable across task retries and also spreads exact
    duplicates. Each key gets salts in proportion to its frequency, about three per shuffle partition across all keys,
    and only the lookup rows of hot keys are replicated. Falls back to a regular join if one side can be broadcast, so
    pass only the required columns.

    If given, `probe` is sampled for hot keys instead of `rows`. It should be a cheaper DataFrame with a similar key
    distribution, such as the start of a join chain. For a right or full join, every key in both `probe` and `lookup_df`
    must also be in `rows`. Other join types accept additional join keys in `also_on`.
    """
    keeps_unmatched_right = how in _KEEPS_UNMATCHED_RIGHT
    if keeps_unmatched_right and also_on:
        raise ValueError(f"a salted {how} join takes one key column")
    join_keys = [key, *also_on]
    probe = rows if probe is None else probe
    if (not keeps_unmatched_right and is_broadcastable(lookup_df)) or is_broadcastable(
        probe
    ):
        return rows.join(lookup_df, join_keys, how)
    hot_keys = find_hot_keys(probe, key)
    hot_values = [value for value, _ in hot_keys if value is not None]
    if not (hot_keys if how in _KEEPS_UNMATCHED_LEFT else hot_values):
        return rows.join(lookup_df, join_keys, how)

    is_hot_key = col(key).isin(hot_values).eqNullSafe(True)
    salt_counts = lit([count for value, count in hot_keys if value is not None]).cast(
        "array<int>"
    )
    salt_count_by_key = map_from_arrays(
        lit(hot_values).cast(ArrayType(rows.schema[key].dataType)), salt_counts
    )
    num_salts = when(is_hot_key, salt_count_by_key[col(key)]).otherwise(1)
    num_null_salts = next((count for value, count in hot_keys if value is None), 1)
    salt = spark_partition_id() % when(isnull(key), num_null_salts).otherwise(num_salts)
    salted_df = rows.withColumns({"_salt": salt, "_matched": lit(True)})
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it could wrongly broadcast them.
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    joined_df = salted_df.join(replicated_df, [*join_keys, "_salt"], how)
    if keeps_unmatched_right:
        # Hot keys always exist in `rows`, so drop replicas with unused salts instead of returning them as unmatched.
        joined_df = joined_df.where(col("_matched").isNotNull() | ~is_hot_key)
    return joined_df.drop("_salt", "_matched")
