import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tillhouse.llm import repeats, suffix_sort
from tillhouse.llm.repeats import remove_repeats


def collect_dedup_results(spark, texts, min_length):
    rows = collect_by_doc_id(
        remove_repeats(documents(spark, texts), min_length), "spans", "kept"
    )
    return [
        (list(map(tuple, spans)), bytes(deduplicated)) for spans, deduplicated in rows
    ]


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=120), st.integers(1, 20))
def test_suffix_sort_returns_exactly_the_repeated_suffixes_in_order(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes = np.arange(len(windows))
    repeated_starts = suffix_sort.find_repeated_suffixes(
        data, suffixes, np.zeros_like(suffixes), depth
    )
    assert [windows[start] for start in repeated_starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=5),
    st.integers(4, 12),
    st.integers(1, 4),
)
def test_runs_cover_each_window_once_and_duplicates_share_signature_across_runs(
    texts, depth, ngram_size
):
    with patch.multiple(suffix_sort, HASHING_STEP=16, PERIODIC_RUN=8):
        runs = suffix_sort.signature_runs(
            pa.array(texts), depth, ngram_size
        ).to_pylist()
    signatures_by_window = defaultdict(list)
    run_counts = Counter(run["signature"] for doc_runs in runs for run in doc_runs)
    for text, doc_runs in zip(texts, runs):
        starts = [
            (run["start"] + offset, run["signature"])
            for run in doc_runs
            for offset in range(run["windows"])
        ]
        assert [start for start, _ in starts] == list(range(len(text) - depth + 1))
        for start, signature in starts:
            signatures_by_window[text[start : start + depth]].append(signature)
    assert all(
        len(set(signatures)) == 1
        and (len(signatures) == 1 or run_counts[signatures[0]] > 1)
        for signatures in signatures_by_window.values()
    )


def test_removes_only_repeats_of_at_least_min_length(spark):
    passage, short, left, right = (random_text(seed, 60) for seed in "abcd")
    texts = [
        *(
            f"{random_text(seed, 9)}{seed}{passage}{seed}{random_text(-seed)}"
            for seed in (1, 2, 3)
        ),
        *(f"{delimiter}{short[:199]}{delimiter}" for delimiter in "12"),
        *(
            left[:200],
            right[:200],
            left[:200] + right[:200],
            f"{left[:200]}!{right[:200]}",
        ),
        *(f"{delimiter}{'é' * 120}{delimiter}" for delimiter in "èĩ"),
        *(
            random_text("copy"),
            random_text("copy"),
            "short copy",
            "short copy",
            "z" * 200,
            "y" * 201,
        ),
        *EDGE_CASE_TEXTS,
        random_text("long", 30_000) + passage,
    ]
    assert collect_dedup_results(
        spark, texts, 200
    ) == brute_force.remove_repeated_substrings(texts, 200)


@pytest.mark.parametrize(
    "bucket_limit", [10**6, 20], ids=["whole buckets", "crowded buckets"]
)
def test_dense_overlapping_repeats_match_brute_force(
    spark, as_if_large, monkeypatch, bucket_limit
):
    monkeypatch.setattr(repeats, "MAX_BUCKET_WINDOWS", bucket_limit)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a", "b", "the same bit"], [9, 9, 1], k=rng.randrange(90)))
        for _ in range(60)
    ]
    texts += texts[:1] * 30
    assert collect_dedup_results(
        spark, texts, 16
    ) == brute_force.remove_repeated_substrings(texts, 16)
