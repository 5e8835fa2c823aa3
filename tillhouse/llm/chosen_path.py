"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", ICDE 2018).

Every set starts at the root of several independent trees. Each node samples a few MinHash coordinates and, for each
one, routes a set to the child keyed by its MinHash value. Two sets follow the same edge with probability equal to their
similarity, and the branching factor is just high enough that similar pairs tend to keep sharing at least one node.

Each set's paths can be computed independently, so Spark only has to aggregate node sizes. Branching stops at

- singleton nodes, which are dropped;
- small nodes, whose members are compared pairwise by MinHash signature;
- dense nodes, whose members are so similar that branching would duplicate the node rather than split it.

The output is buckets (the `cell` column) of candidate ids for exact comparison. Pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.llm.arrays import local_indices, mix64
from tillhouse.llm.corpus import StepMaterializer
from tillhouse.llm.shingles import (
    NUM_MINHASHES,
    count_minhash_matches,
    label_components,
    minhash_matrix,
)
from tillhouse.llm.tasks import Batches, map_batches, map_groups
from tillhouse.operators.skew import salted_join

SMALL_NODE = 250
MAX_DEPTH = 16

# Depths at which node sizes are computed. Nearly all sets are resolved at the first, so the rest are widely spaced.
COUNTED_DEPTHS = (2, 8, MAX_DEPTH)

# Expected number of shared children per shared node, for a pair exactly at the threshold.
SHARED_CHILDREN = 1.2

# A node is dense if the mean similarity of its sampled members is at least this fraction of the threshold.
DENSE_SHARE = 0.7
DENSITY_SAMPLE = 48

# Fraction of the false negative budget allocated to the MinHash signature comparison.
SKETCH_MISSES = 0.001


@dataclass(frozen=True)
class ForestConfig:
    """Number of trees, mean branching factor, and minimum number of matching MinHash values for a candidate pair."""

    threshold: float
    trees: int
    branching: float
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> Self:
        """Return the config with the fewest trees that achieves `recall` at MAX_DEPTH for pairs at the threshold.

        This is the worst case. Most pairs reach a small node immediately, with a miss rate of about one in a million.
        """
        if not (0.2 <= threshold <= 1 and 0 < recall <= 0.999999):
            raise ValueError(
                "the threshold must be from 0.2 to 1, and the recall above 0 and at most 0.999999"
            )
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_MINHASHES, k) for k in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (NUM_MINHASHES - match_counts)
        )
        min_agreement = int(
            np.searchsorted(np.cumsum(match_pmf), (1 - recall) * SKETCH_MISSES)
        )

        branching = SHARED_CHILDREN / threshold
        min_children, extra_child_prob = divmod(branching, 1)
        miss_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(MAX_DEPTH):
            edge_miss_prob = 1 - match_counts / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = edge_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * edge_miss_prob
            )
        miss_prob[:min_agreement] = 1
        num_trees = next(n for n in count(1) if match_pmf @ miss_prob**n <= 1 - recall)
        return cls(threshold, num_trees, branching, min_agreement)


def find_candidate_buckets(
    signatures: DataFrame, config: ForestConfig, steps: StepMaterializer
) -> DataFrame:
    """Map (id, minhash) rows to (cell, id) rows so that similar sets share a bucket with high probability."""
    small_nodes, buckets = [], []
    frontier = signatures.withColumn(
        "nodes", sequence(lit(1).cast("bigint"), lit(config.trees))
    )
    for prev_depth, depth in pairwise((0, *COUNTED_DEPTHS)):
        expand = partial(_expand_nodes, config.branching, depth - prev_depth)
        assignments = steps.keep(
            map_batches(frontier, expand, "node bigint, id bigint")
        )
        nodes = (
            assignments.groupBy("node")
            .agg(F.count("*").alias("size"), F.min("id").alias("cell"))
            .where("size > 1")
        )
        members = steps.keep(salted_join(assignments, nodes, "node"))
        if prev_depth == 0:
            # Most sets are now singletons in every tree. Drop their signatures so later joins don't shuffle them.
            signatures = steps.keep(
                signatures.join(members.select("id").distinct().hint("merge"), "id")
            )
        small_nodes.append(members.where(col("size") <= SMALL_NODE))
        large_nodes = members.where(col("size") > SMALL_NODE)
        if depth == MAX_DEPTH or large_nodes.isEmpty():
            buckets.append(large_nodes.select("cell", "id"))
            break
        dense_nodes = steps.keep(_find_dense_nodes(large_nodes, signatures, config))
        buckets.append(
            salted_join(large_nodes, dense_nodes, "node", "left_semi").select(
                "cell", "id"
            )
        )
        sparse_nodes = salted_join(large_nodes, dense_nodes, "node", "left_anti")
        frontier = (
            sparse_nodes.groupBy("id")
            .agg(collect_list("node").alias("nodes"))
            .join(signatures, "id")
        )

    buckets.append(
        _compare_small_nodes(reduce(DataFrame.union, small_nodes), signatures, config)
    )
    return _merge_overlapping_buckets(
        steps.keep(reduce(DataFrame.union, buckets).distinct())
    )


def _expand_nodes(branching: float, levels: int, batches: Batches) -> Batches:
    """Expand each set's `nodes` to their descendants `levels` levels down. A node id is the hash of its path."""
    min_children, extra_child_prob = divmod(branching, 1)
    for batch in batches:
        minhash = minhash_matrix(batch["minhash"])
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        row_indices = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
        for _ in range(levels):
            node_hashes = mix64(nodes)
            child_counts = int(min_children) + (
                node_hashes / 2.0**64 < extra_child_prob
            )
            row_indices = np.repeat(row_indices, child_counts)
            edges = mix64(
                np.repeat(node_hashes, child_counts)
                + local_indices(child_counts).astype(np.uint64)
            )
            nodes = mix64(edges) ^ minhash[row_indices, edges % NUM_MINHASHES]
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "id": batch["id"].take(row_indices)}
        )


def _find_dense_nodes(
    large_nodes: DataFrame, signatures: DataFrame, config: ForestConfig
) -> DataFrame:
    """Find dense nodes by sampling. The sample only chooses between branching and bucketing, so it drops no pairs."""
    sample = large_nodes.where(
        pmod(xxhash64("node", "id"), col("size")) < DENSITY_SAMPLE
    ).select("node", "id")
    means = map_groups(
        sample.join(signatures, "id"),
        "node",
        "minhash",
        _mean_similarity,
        "node bigint, mean double",
    )
    return means.where(col("mean") >= DENSE_SHARE * config.threshold).select("node")


def _mean_similarity(members: pa.RecordBatch, nodes: np.ndarray) -> pa.RecordBatch:
    minhash = minhash_matrix(members["minhash"])
    sizes = np.diff(nodes)
    total_matches = np.array(
        [
            count_minhash_matches(minhash[start:end]).sum()
            for start, end in pairwise(nodes)
        ]
    )
    means = (total_matches / NUM_MINHASHES - sizes) / np.maximum(sizes * (sizes - 1), 1)
    return pa.record_batch({"node": members["node"].take(nodes[:-1]), "mean": means})


def _compare_small_nodes(
    members: DataFrame, signatures: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compare signatures within small nodes. The same members recur across trees, so nodes are deduplicated first."""
    id_lists = members.groupBy("node").agg(sort_array(collect_list("id")).alias("ids"))
    deduplicated = (
        id_lists.groupBy("ids")
        .agg(F.min("node").alias("node"))
        .select("node", explode("ids").alias("id"))
    )
    compare = partial(_group_candidates, config.min_agreement)
    return map_groups(
        deduplicated.join(signatures, "id"),
        "node",
        "minhash",
        compare,
        "cell bigint, id bigint",
    )


def _group_candidates(
    min_agreement: int, members: pa.RecordBatch, nodes: np.ndarray
) -> pa.RecordBatch:
    """Return one bucket per connected component of each node's candidate pairs, keyed by its minimum id."""
    minhash = minhash_matrix(members["minhash"])
    ids = members["id"].to_numpy()
    components = np.arange(len(ids))
    for start, end in pairwise(nodes.tolist()):
        is_candidate = count_minhash_matches(minhash[start:end]) >= min_agreement
        if np.count_nonzero(is_candidate) > end - start:
            components[start:end] = start + label_components(is_candidate)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    has_match = np.bincount(components)[components] > 1
    return pa.record_batch(
        {"cell": min_ids[components][has_match], "id": ids[has_match]}
    )


def _merge_overlapping_buckets(buckets: DataFrame) -> DataFrame:
    """Merge the slightly different subsets of a duplicate cluster found by each tree, so it is compared only once.

    Each bucket merges into the lowest-keyed bucket containing its minimum id. A single pass avoids cascading merges.
    """
    merge_targets = (
        buckets.groupBy("id")
        .agg(F.min("cell").alias("home"))
        .withColumnRenamed("id", "cell")
    )
    return (
        salted_join(buckets, merge_targets, "cell")
        .selectExpr("home as cell", "id")
        .distinct()
    )
