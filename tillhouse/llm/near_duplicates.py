"""Cluster near-duplicate documents: connected components of pairs with high Jaccard similarity over word shingles.

Exact duplicates are collapsed first. Chosen Path hashing over MinHash values then generates candidate buckets (`cell`),
and only those texts are fetched and compared on their full shingle sets. A comparison emits one edge per text, not
one per pair.

A bucket too large for one task is split into blocks that share a few pivots. In a cluster of near duplicates, most
members connect to a pivot within their block and need no cross-block comparison. Most of the others have too many
unique shingles to match anything and are pruned. Only the rest are compared with the whole bucket, block by block.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import shingles
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.chosen_path import ForestConfig, find_candidate_buckets
from tillhouse.llm.corpus import (
    PassthroughColumns,
    StepMaterializer,
    document_key,
    stored,
    text_digest,
    text_or_empty,
)
from tillhouse.llm.tasks import map_groups, apply_text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999

BLOCK_TEXTS = 512
BLOCK_BYTES = 2**22
PIVOTS = 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Edges have no false positives. A pair exactly at the threshold is found with probability at least `recall`, and more
    similar pairs with higher probability. `kept` flags the first document of each group; null ids sort last, and rows
    with the same id and text share the flag. A text that is null or has no words has no shingles and is its own group.
    """
    return _cluster_near_duplicates(
        docs, shingle_words, ForestConfig.for_recall(threshold, recall)
    ).drop("document")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Return one row per group from `near_duplicate_groups`: the first document, with all its columns."""
    retained_keys = (
        _cluster_near_duplicates(
            docs, shingle_words, ForestConfig.for_recall(threshold, recall)
        )
        .where("kept")
        .select("document")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    retained_docs = passthrough.rows.select("*", document_key()).join(
        retained_keys, "document", "left_semi"
    )
    return passthrough.restore(retained_docs.dropDuplicates(["document"]))


def _cluster_near_duplicates(
    docs: DataFrame, width: int, forest_config: ForestConfig
) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle has at least one word")
    docs = docs.select(
        document_key(), text_digest().alias("digest"), text_or_empty().alias("text")
    )
    sketch = apply_text_udf(
        docs.sparkSession,
        col("text"),
        partial(shingles.sketch, width=width),
        shingles.SKETCH_SCHEMA,
    )
    sort_key = struct(isnull("document.doc_id").alias("unnumbered"), "document")
    with StepMaterializer(docs.sparkSession) as materializer:
        sketches = materializer.keep(
            docs.withColumn("sketch", sketch).select("document", "digest", "sketch.*")
        )
        distinct_texts = (
            sketches.where("n_shingles > 0")
            .groupBy("digest", "minhash")
            .agg(F.min(sort_key).alias("first"))
        )
        distinct_texts = materializer.keep(
            distinct_texts.withColumn("id", monotonically_increasing_id())
        )

        buckets = find_candidate_buckets(
            distinct_texts.select("id", "minhash"), forest_config, materializer
        )
        candidates = buckets.groupBy("id").agg(collect_list("cell").alias("cells"))
        candidates = candidates.join(
            distinct_texts.select("id", "first.document"), "id"
        )
        # The candidate set grows with the corpus, so use a sort-merge join instead of a broadcast.
        candidate_texts = (
            docs.select("document", "text")
            .join(candidates.hint("merge"), "document")
            .dropDuplicates(["document"])
        )
        members = candidate_texts.select(
            explode("cells").alias("cell"),
            "id",
            "text",
            octet_length("text").alias("bytes"),
        )
        edges = _find_verified_edges(
            materializer.keep(members), width, forest_config.threshold, materializer
        )

        components = connected_components(edges, materializer).toDF("id", "component")
        labelled = distinct_texts.join(components, "id", "left").selectExpr(
            "digest", "first", "nvl(component, id) as component"
        )
        labelled = materializer.keep(labelled)
        representatives = labelled.groupBy("component").agg(
            F.min("first").document.alias("leader")
        )
        representative_by_digest = salted_join(
            labelled, representatives, "component"
        ).select("digest", "leader")
        representative = coalesce("leader", "document")
        return stored(
            salted_join(
                sketches.drop("minhash"), representative_by_digest, "digest", "left"
            ).select(
                "document",
                "document.doc_id",
                "n_shingles",
                representative.doc_id.alias("component_id"),
                (representative == col("document")).alias("kept"),
            )
        )


def _find_verified_edges(
    members: DataFrame, width: int, threshold: float, materializer: StepMaterializer
) -> DataFrame:
    """Return edges (one, other) that yield the same connected components as all similar pairs within each bucket."""

    def compare_within_tiles(
        df: DataFrame, tiles: Column, is_pivot: Column
    ) -> DataFrame:
        tiled = df.select(
            "cell", "id", "text", is_pivot.alias("pivot"), explode(tiles).alias("tile")
        )
        tiled = tiled.withColumn("tile", xxhash64("cell", "tile"))
        connect = partial(_connect_tiles, width, threshold)
        return materializer.keep(
            map_groups(
                tiled, "tile", "text", connect, "cell bigint, id bigint, root bigint"
            )
        )

    large_buckets = members.groupBy("cell").agg(
        count("*").alias("size"), _block_count(lit(True)).alias("blocks")
    )
    large_buckets = materializer.keep(large_buckets.where("blocks > 1"))
    with_bucket_sizes = salted_join(members, large_buckets, "cell", "left").fillna(
        1, ["size", "blocks"]
    )
    is_pivot = pmod(xxhash64("id", "cell"), col("size")) < least(
        lit(PIVOTS), expr("size / blocks")
    )
    all_blocks = expr("sequence(0, blocks - 1)")
    assigned_block = expr("array(pmod(xxhash64(id), blocks))")
    roots = compare_within_tiles(
        with_bucket_sizes,
        when(is_pivot, all_blocks).otherwise(assigned_block),
        is_pivot,
    )

    if not large_buckets.isEmpty():
        large_bucket_members = salted_join(members, large_buckets, "cell", "left_semi")
        flagged = _flag_outside_largest_component(
            salted_join(roots, large_buckets, "cell", "left_semi")
        )
        candidates = _prune_by_similarity_bound(
            large_bucket_members, width, threshold, materializer
        )
        flagged = materializer.keep(
            large_bucket_members.join(flagged, ["cell", "id"]).join(
                candidates, ["cell", "id"], "left_semi"
            )
        )
        is_outside = col("outside")
        block_counts = flagged.groupBy("cell").agg(
            _block_count(is_outside).alias("outer"),
            _block_count(~is_outside).alias("inner"),
        )
        unresolved = salted_join(flagged, block_counts.where(col("outer") > 0), "cell")
        roots = roots.union(
            compare_within_tiles(unresolved, _assign_tiles(), lit(False))
        )
    return roots.selectExpr("id as one", "root as other")


def _flag_outside_largest_component(roots: DataFrame) -> DataFrame:
    """Flag each member as `outside` if it was never assigned its bucket's most common root."""
    most_common_roots = (
        roots.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(F.max(struct("count", "root")).alias("hub"))
    )
    return (
        salted_join(roots, most_common_roots, "cell")
        .groupBy("cell", "id")
        .agg(expr("every(root != hub.root) as outside"))
    )


def _prune_by_similarity_bound(
    members: DataFrame, width: int, threshold: float, materializer: StepMaterializer
) -> DataFrame:
    """Keep members whose upper bound on similarity to any other member of their bucket meets the threshold.

    A shingle unique to one member (`private`) adds to every union but to no intersection. Potential matches are binned
    by shared shingle count in steps of one per cent, so a bucket has at most about two thousand bins.
    """
    shingle_hashes = apply_text_udf(
        members.sparkSession,
        col("text"),
        partial(shingles.shingle_lists, width=width),
        "array<bigint>",
    )
    shingle_sets = materializer.keep(
        members.select("cell", "id", shingle_hashes.alias("shingles"))
    )
    shingle_owners = shingle_sets.select(
        "cell", "id", explode("shingles").alias("shingle")
    ).groupBy("cell", "shingle")
    shingle_owners = shingle_owners.agg(
        count("*").alias("seen"), F.min("id").alias("id")
    ).where("seen = 1")
    unique_counts = shingle_owners.groupBy("cell", "id").agg(
        count("*").alias("private")
    )
    set_sizes = shingle_sets.selectExpr("cell", "id", "size(shingles) as size").join(
        unique_counts, ["cell", "id"], "left"
    )
    set_sizes = materializer.keep(
        set_sizes.fillna(0, "private").withColumn("shared", expr("size - private"))
    )

    size_bins = set_sizes.groupBy("cell", expr("floor(100 * log1p(shared))"))
    size_bins = size_bins.agg(
        expr(
            "struct(min(shared) as least, max(shared) as most, min(private) as private) as best"
        )
    )

    def can_meet_threshold(size_bin: Column) -> Column:
        max_intersection = least("shared", size_bin.most)
        min_shared_union = greatest("shared", size_bin.least)
        return (
            max_intersection / (min_shared_union + col("private") + size_bin.private)
            >= threshold
        )

    bins_by_bucket = size_bins.groupBy("cell").agg(
        collect_list("best").alias("partners")
    )
    return salted_join(set_sizes, bins_by_bucket, "cell").where(
        exists("partners", can_meet_threshold)
    )


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the bucket members that match `condition`."""
    total_bytes = F.sum(when(condition, col("bytes")))
    return ceil(greatest(count_if(condition) / BLOCK_TEXTS, total_bytes / BLOCK_BYTES))


def _assign_tiles() -> Column:
    """Return a member's tiles (block pairs). Outer blocks are numbered first and are paired with every block."""
    n_outer = col("outer")
    n_inner = col("inner")
    id_hash = xxhash64("id")
    assigned_block = when(col("outside"), pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(col("outside"), n_outer + n_inner).otherwise(n_outer) - 1
    )
    return transform(
        paired_blocks,
        lambda block: array(
            least(assigned_block, block), greatest(assigned_block, block)
        ),
    )


def _connect_tiles(
    width: int, threshold: float, members: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Assign each member the `root` of its connected component within its tile, preferring the first pivot."""
    ids_by_tile = RaggedArray(members["id"].to_numpy(), tiles)
    is_non_pivot = ~members["pivot"].to_numpy(zero_copy_only=False)
    members = members.take(
        np.lexsort((ids_by_tile.values, is_non_pivot, ids_by_tile.owners()))
    )
    hashes, offsets = shingles.shingle_sets(members["text"], width)
    roots = np.empty(len(members), np.int64)
    for start, end in pairwise(tiles.tolist()):
        shingle_sets = RaggedArray(
            hashes[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        roots[start:end] = start + shingles.label_components(
            shingles.jaccard_similarity_mask(shingle_sets, threshold)
        )
    return pa.record_batch(
        {
            "cell": members["cell"],
            "id": members["id"],
            "root": members["id"].take(roots),
        }
    )
