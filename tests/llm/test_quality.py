"""All low-quality and garbled text in this module is synthetic test data."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    random_words,
)
from tillhouse.llm.quality import VOCABULARIES, judge_quality
from tillhouse.llm.text_measures import TextMetricsCalculator
from tillhouse.llm.vocabularies import read_vocabulary

TO_CYRILLIC = str.maketrans("abdefgiklmnoprstu", "абдефгиклмнопрсту")


@pytest.fixture(scope="module")
def measure():
    calculator = TextMetricsCalculator(VOCABULARIES[:1])
    return lambda texts: calculator.measure(
        pa.array([text or "" for text in texts], pa.string())
    ).to_pylist()


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(
            st.sampled_from(EDGE_CASE_TEXTS), st.text("aé# \n\r\xa0", max_size=60)
        ),
        min_size=1,
        max_size=5,
    )
)
def test_word_counts_match_brute_force(measure, texts):
    assert [tuple(metrics.values())[:5] for metrics in measure(texts)] == list(
        map(brute_force.word_counts, texts)
    )


def test_fertility_metrics_match_sentencepiece(measure):
    text = "the cat and the dog saw ᚠᚢᚦ and the owl"
    model = SentencePieceProcessor(model_proto=read_vocabulary(VOCABULARIES[0]))
    tokens = model.encode(text)
    entropy = -sum(
        count / len(tokens) * math.log2(count / len(tokens))
        for count in Counter(tokens).values()
    )

    (metrics,) = measure([text])
    assert metrics["chars_per_token"] == len(text.replace(" ", "")) / len(tokens)
    assert (
        metrics["fallback_share"] == sum(map(model.is_byte, tokens)) / len(tokens) > 0
    )
    assert metrics["token_entropy"] == pytest.approx(entropy / math.log2(len(tokens)))


def test_detects_dominant_script(measure):
    texts = ["déjà vu да", "ok привет мир", "你好世界 a", "12 34", ""]
    assert [metrics["script"] for metrics in measure(texts)] == [
        "Latin",
        "Cyrillic",
        "Han",
        "Common",
        "Common",
    ]


def test_rejects_low_quality_text_by_language_or_script_thresholds(spark):
    clean = [(random_text(seed, 150), "xx") for seed in range(40)] + [
        (random_text(0, 150), "xx")
    ] * 60
    clean += [
        (random_text(seed, 150).translate(TO_CYRILLIC), "yy") for seed in range(30)
    ]
    clean += [
        (random_text(50, 150), None),
        (random_text(51, 150), "rare"),
        (random_text(52, 9000), "xx"),
    ]
    clean += [
        (" ".join(chr(0x1200 + offset) * 2 for offset in range(60)), "without peers")
    ]
    rng = random.Random(1)
    outliers = {
        "token_entropy": (" | ".join(random_words(1, 150)), "xx"),
        "fallback_share": (
            " ".join(
                word + chr(0x16A0 + rng.randrange(70)) for word in random_words(2, 150)
            ),
            "rare",
        ),
        "chars_per_token": (" ".join(rng.randbytes(4).hex() for _ in range(150)), None),
    }
    texts, langs = zip(
        *clean,
        *outliers.values(),
        (random_text(1, 49), "xx"),
        ("la di da " * 50, "xx"),
        (None, None)
    )
    verdicts = collect_by_doc_id(
        judge_quality(documents(spark, texts, lang=langs)),
        "kept",
        "base_failed",
        "outside_bands",
    )

    assert verdicts[: len(clean)] == [(True, False, [])] * len(clean)
    for metric_name, (passed, base_failed, failed_metrics) in zip(
        outliers, verdicts[len(clean) :]
    ):
        assert not passed and not base_failed and metric_name in failed_metrics
    assert [verdict[:2] for verdict in verdicts[-3:]] == [(False, True)] * 3
