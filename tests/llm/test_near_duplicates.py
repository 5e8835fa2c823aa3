import random

import pytest

from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    random_words,
)
from tillhouse.llm import chosen_path, near_duplicates
from tillhouse.llm.chosen_path import ForestConfig
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.tasks import map_groups


def apply_random_edits(words, seed, n_edits):
    rng, edited = random.Random(seed), list(words)
    for word in random_words(seed, n_edits):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


def assert_equals_brute_force(spark, texts, width):
    actual = collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts), width),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = brute_force.near_duplicate_groups(texts, width)
    assert actual == [
        (size, component, component == doc_id)
        for doc_id, (size, component) in enumerate(expected)
    ]


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    # 43 words produce 40 shingles, so adding ten words gives a Jaccard similarity of exactly 0.8.
    texts = [
        " ".join(random_words(seed, n_words))
        for seed in range(150)
        for n_words in (43, 53 + seed % 2)
    ]
    chain_words = random_words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\tWORDS", "É", "é"]
    random.Random(1).shuffle(texts)
    assert_equals_brute_force(spark, texts, 4)


def test_splits_large_nodes_and_compares_large_clusters_in_blocks(
    spark, as_if_large, monkeypatch
):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 25)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 3)
    cluster = [
        apply_random_edits(random_words("family", 120), seed, seed % 6)
        for seed in range(150)
    ]
    variants = [
        apply_random_edits(cluster[5].split(), -seed, 1) for seed in range(1, 9)
    ]
    templated = [
        f"{random_text('template', 50)} {random_text(seed // 2, 50)} {seed}"
        for seed in range(160)
    ]
    assert_equals_brute_force(
        spark, [*templated, *variants, *cluster, *[random_text("copy")] * 150], 5
    )


def test_large_candidate_cluster_without_matches_skips_pairwise_block_comparison(
    spark, monkeypatch
):
    row_counts = []

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    texts = [
        f"{random_text('form letter', 85)} {random_text(seed, 15)}"
        for seed in range(3000)
    ]
    assert near_duplicate_groups(documents(spark, texts)).where("kept").count() == 3000
    assert 3000 <= sum(row_counts) < 4000


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b = random_text(1), random_text(2)
    docs = documents(
        spark,
        [text_a, text_a, text_a + " more", text_b, text_b, None, ""],
        ids=[None, 7, 3, 4, 4, 5, None],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [(3, text_a + " more"), (4, text_b), (5, None), (None, "")]
    )


def test_higher_recall_requires_more_trees():
    configs = [ForestConfig.for_recall(0.8, recall) for recall in (0.9, 0.999, 0.99999)]
    assert configs[0].trees < configs[1].trees < configs[2].trees
    assert ForestConfig.for_recall(1.0, 0.999).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ForestConfig.for_recall(0.8, 1)
