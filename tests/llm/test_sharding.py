import heapq
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import to_multiset
from tests.llm.texts import documents, random_text
from tillhouse.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    assign_slots,
    write_shards,
)


def compute_shard_loads(sizes, initial_loads):
    totals = list(initial_loads)
    for size, shard in zip(
        sizes, partition_by_differencing(sizes, initial_loads), strict=True
    ):
        totals[shard] += size
    return totals


def test_differencing_matches_known_partitions():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]


@given(
    st.lists(st.integers(0, 1000), max_size=40),
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
)
def test_imbalance_is_bounded_by_initial_imbalance_or_largest_item(
    sizes, initial_loads
):
    totals = compute_shard_loads(sizes, initial_loads)
    assert max(totals) - min(totals) <= max(
        [max(initial_loads) - min(initial_loads), *sizes]
    )


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(1).sample(range(10**6), 400)
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + size)
    totals = compute_shard_loads(sizes, [0] * 8)
    assert 5 * (max(totals) - min(totals)) < max(greedy_loads) - min(greedy_loads)


def test_balances_skewed_weights_and_keeps_hot_key_in_one_shard(spark, as_if_large):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id % 3 = 0, null, id) as family",
        "if(id in (1, 2), 150000, 16 + pmod(hash(id), 400)) as weight",
    )
    sharded = assign_slots(
        assign_shards(df, 5, col("weight"), col("family")), ["id"]
    ).collect()
    loads, slots = Counter(), defaultdict(list)
    for row in sharded:
        loads[row.shard] += row.weight
        slots[row.shard].append(row.slot)

    (hot_shard,) = {row.shard for row in sharded if row.family is None}
    assert len(slots[hot_shard]) == 2000
    other_loads = [load for shard, load in loads.items() if shard != hot_shard]
    assert len(other_loads) == 4 and max(other_loads) - min(other_loads) < 100
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    resharded = assign_shards(df.repartition(5), 5, col("weight"), col("family"))
    assert to_multiset(resharded) == to_multiset(row[:-1] for row in sharded)


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    docs = documents(
        spark, [None, "", *(random_text(seed % 20, seed % 20) for seed in range(60))]
    )
    write_shards(docs, str(tmp_path / "shards"), 4)
    written = spark.read.parquet(str(tmp_path / "shards"))

    assert to_multiset(written.drop("shard")) == to_multiset(docs)
    assert (
        written.select("text", "shard").distinct().count()
        == docs.select("text").distinct().count()
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
