"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing.

Each group starts as a partial partition in which one subset holds the group and the others are empty. The two partial
partitions with the largest spread are merged, pairing the largest subset of one with the smallest of the other, until
only one remains.

Spark aggregates group sizes and hash-partitions the groups into blocks, and each task runs differencing on one block.
Groups too large to balance within a block are assigned first, using the same algorithm. Each block then includes its
proportional share of those loads as an extra partial partition, which compensates for their imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tillhouse.llm.corpus import (
    PassthroughColumns,
    StepMaterializer,
    stored,
    text_or_empty,
)
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.skew import salted_join
from tillhouse.session import get_shuffle_partitions

RECORD_OVERHEAD = 16
MAX_BLOCK_GROUPS = 100_000
MIN_GROUPS_PER_SUBSET = 64

# A group is considered large if it would fill more than this fraction of one subset of a block.
LARGE_GROUP_FRACTION = 0.25


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add a `shard` column, from 0 to `num_shards - 1`, that approximately balances total `size` across shards.

    Rows with the same `group_key`, including null, go to the same shard. A group larger than the average shard size
    gets its own shard. Null sizes count as 0, and duplicate rows are each counted. Ties are broken by a hash of the
    group key, so the result is independent of input order. The input is read twice.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(df)
    keyed_df = df.select(
        "*", xxhash64(group_key), coalesce(size.cast("bigint"), lit(0))
    )
    keyed_df = keyed_df.toDF(*passthrough.rows.columns, "group", "size")
    with StepMaterializer(df.sparkSession) as materializer:
        groups_df = materializer.keep(
            keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
        )
        assignments_df = stored(
            _place(groups_df, num_shards, materializer).select("group", "shard")
        )
    return passthrough.restore(
        salted_join(keyed_df, assignments_df, "group"), shard=col("shard")
    )


def assign_slots(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a `slot` column that numbers each shard's rows consecutively from 0, in deterministic pseudorandom order.

    Rows are ordered by a hash of `key_columns`, and ties get adjacent slots. Each shard is numbered in multiple hash
    buckets, so even a skewed shard holding a third of the rows is spread across tasks. The input is read twice.
    """
    passthrough = PassthroughColumns(df, "shard")
    keyed_df = df.select("*", xxhash64(*key_columns)).toDF(
        *passthrough.rows.columns, "draw"
    )
    keyed_df = keyed_df.withColumn(
        "stretch", pmod("draw", lit(get_shuffle_partitions(df.sparkSession)))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets_df = (
        keyed_df.groupBy("shard", "stretch")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("draw")
    )
    return passthrough.restore(
        keyed_df.join(offsets_df, ["shard", "stretch"]),
        slot=col("start") + row_number - 1,
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to size-balanced Parquet partitions `shard=<n>`, keeping identical texts in the same shard."""
    sharded_df = assign_shards(docs, num_shards, record_size(), text_or_empty())
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard for each size using the largest differencing method, given the existing shard `loads`."""
    num_shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Return the negated spread and the non-empty subsets, as (total, root item) pairs in descending order."""
        subsets.sort(reverse=True)
        min_total = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_total - subsets[0][0], subsets

    # Items 0 to num_shards - 1 represent the shards. A subset's root is its lowest item, so every final root is a shard.
    parent = list(range(num_shards + len(sizes)))
    heap = [
        make_heap_entry([(size, item)]) for item, size in enumerate(sizes, num_shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        num_left_unpaired = num_shards - len(right)
        num_right_unpaired = num_shards - len(left)
        merged = left[:num_left_unpaired] + right[:num_right_unpaired]
        for (total, item), (other_total, other_item) in zip(
            left[num_left_unpaired:], reversed(right[num_right_unpaired:])
        ):
            parent[max(item, other_item)] = min(item, other_item)
            merged.append((total + other_total, min(item, other_item)))
        heapq.heappush(heap, make_heap_entry(merged))
    for item in range(num_shards, len(parent)):
        parent[item] = parent[parent[item]]
    return parent[num_shards:]


def _place(
    groups_df: DataFrame, num_shards: int, materializer: StepMaterializer
) -> DataFrame:
    """Assign a shard to each (group, size) row. At most 1/16 of the groups can be large, so recursion is shallow."""
    num_groups, total = groups_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    target_blocks = max(
        get_shuffle_partitions(groups_df.sparkSession),
        math.ceil(num_groups / MAX_BLOCK_GROUPS),
    )
    num_blocks = max(
        1, min(target_blocks, num_groups // (MIN_GROUPS_PER_SUBSET * num_shards))
    )
    if num_blocks == 1:
        return _partition_blocks(groups_df, num_blocks, [0] * num_shards, total)

    is_large = col("size") > LARGE_GROUP_FRACTION * total / (num_blocks * num_shards)
    large_groups_df = materializer.keep(
        _place(groups_df.where(is_large), num_shards, materializer)
    )
    load_by_shard = dict(large_groups_df.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(num_shards)]
    return large_groups_df.union(
        _partition_blocks(
            groups_df.where(~is_large), num_blocks, loads, total - sum(loads)
        )
    )


def _partition_blocks(
    groups_df: DataFrame, num_blocks: int, loads: list[int], total: int
) -> DataFrame:
    partitioned_df = groups_df.repartition(num_blocks, "group").sortWithinPartitions(
        "group"
    )
    return map_batches(
        partitioned_df,
        partial(_partition_block, loads, total),
        "group bigint, size bigint, shard int",
    )


def _partition_block(loads: list[int], total: int, batches: Batches) -> Batches:
    if batches := list(batches):
        block = pa.concat_batches(batches)
        sizes = block["size"].to_numpy().tolist()
        block_total = sum(sizes)
        shard_ids = partition_by_differencing(
            sizes, [load * block_total // max(total, 1) for load in loads]
        )
        yield block.append_column("shard", pa.array(shard_ids, pa.int32()))
