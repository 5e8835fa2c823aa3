import sys
from itertools import pairwise, product

import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.pieces import PreTokenizer
from tillhouse.llm.vocabularies import decode_byte_level_token


def pretokenize(texts, special_tokens=()):
    words = PreTokenizer(special_tokens).split(pa.array(texts, pa.string()))
    pieces = [
        piece.decode() for piece in words.distinct.take(words.codes.values).to_pylist()
    ]
    return [pieces[start:end] for start, end in pairwise(words.codes.offsets)]


def assert_matches_reference_pretokenizer(texts):
    reference_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for text, pieces in zip(texts, pretokenize(texts), strict=True):
        assert pieces == [
            decode_byte_level_token(piece).encode("latin-1").decode()
            for piece, _ in reference_split(text)
        ]


def test_short_texts_match_reference_regardless_of_adjacent_texts():
    alphabet = " \n\u2003'sl7!é"
    assert_matches_reference_pretokenizer(
        [
            "".join(chars)
            for size in range(6)
            for chars in product(alphabet, repeat=size)
        ]
    )


def test_splits_contractions_only_when_lowercase_and_not_after_punctuation():
    assert_matches_reference_pretokenizer(
        [
            "it's don't we're I've I'm he'll she'd",
            "IT'S 'twas rock'n'roll ''s o'red",
            "'r",
        ]
    )


def test_unicode_character_classes_match_reference():
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    assert_matches_reference_pretokenizer(
        [f"a{char}1{char}!{char} {char}{char}b" for char in map(chr, code_points)]
    )


def test_special_tokens_use_longest_match_and_never_span_texts():
    texts = ["a  <s><s> b's", "x <s", "> y", "<s>s", ""]
    expected = [
        ["a", "  ", "<s>", "<s>", " b", "'s"],
        ["x", " <", "s"],
        [">", " y"],
        ["<s>s"],
        [],
    ]
    assert pretokenize(texts, [b"<s>", b"<s>s"]) == expected


def test_empty_texts_produce_no_pieces():
    assert pretokenize(["", ""]) == [[], []]
