import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tillhouse.llm import bpe
from tillhouse.llm.arrays import RaggedArray, DictionaryEncodedWords
from tillhouse.llm.vocabularies import ByteLevelVocabulary, WordCache, pack_ids

PIECES = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1f",
    "'",
    "s",
    "ll",
    "the",
    "7",
    "!",
    "é",
    "<",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(PIECES)).map("".join)),
    min_size=1,
    max_size=4,
)


@pytest.fixture(
    scope="module", params=[ByteLevelVocabulary, bpe.BacktrackingVocabulary]
)
def vocabulary(request):
    return request.param()


def unpack(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library_ids, texts
):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(map(unpack, ids.to_binary().to_pylist())) == list(
        map(library_ids, texts)
    )
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = bpe.BacktrackingEncoder(
        {"vocab": {token: i for i, token in enumerate(tokens)}, "merges": merges}
    )
    pieces = ["".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(60)]

    encoded = [
        [tokens[token_id] for token_id in unpack(packed)]
        for packed in encoder.encode(pieces)
    ]
    assert encoded == [brute_force.apply_bpe_merges(piece, merges) for piece in pieces]


def test_vocabulary_without_merges_yields_one_token_per_byte():
    (packed,) = bpe.BacktrackingEncoder(
        {"vocab": {"a": 0, "b": 1}, "merges": []}
    ).encode(["abba"])
    assert unpack(packed) == [0, 1, 1, 0]


def test_truncated_utf8_decodes_to_replacement_character(vocabulary, library_ids):
    ids = np.array(library_ids("a😀")[:-1])
    assert vocabulary.decode(RaggedArray(ids, np.array([0, len(ids)]))).to_pylist() == [
        "a\ufffd"
    ]


def test_full_cache_resets_without_changing_results():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or [pack_ids([len(word)]) for word in words],
        room=300,
    )
    for text in ("a bb a", "bb ccc", "a"):
        assert cache.expand(
            DictionaryEncodedWords.of_texts(pa.array([text]))
        ).values.tolist() == list(map(len, text.split()))
    assert misses == [b"a", b"bb", b"ccc", b"a"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteLevelVocabulary("word_bpe_49k.json")


def test_documents_round_trip_without_shuffle(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 20_000).replace(" ", ""), "=" * 20_000]
    expected = [(library_ids(text), text or "") for text in texts]
    docs = documents(spark, texts)
    for df in (bpe.round_trip(docs), bpe.decode(bpe.encode(docs))):
        assert [
            (unpack(ids), decoded)
            for ids, decoded in collect_by_doc_id(df, "ids", "decoded")
        ] == expected
        assert "Exchange" not in get_physical_plan(df)
