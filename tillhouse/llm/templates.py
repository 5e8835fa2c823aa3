"""Tokenize texts into templates, where numbers, names and units are typed placeholders that retain their values."""

import unicodedata
from array import array
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    RaggedArray,
    DictionaryEncodedWords,
    lengths_to_offsets,
    mix64,
    window_hashes,
)
from tillhouse.llm.vocabularies import WordCache

# A token is encoded as the hash of its case-folded text, with its type in the two lowest bits.
WORD, NAME, NUMBER, UNIT = range(4)
TYPE_BITS = 3

WINDOWS_SCHEMA = "array<struct<position: int, template: bigint, tokens: array<bigint>>>"

# A window with fewer plain words than this is too generic as a template, so its placeholder values must also match.
MIN_PLAIN_WORDS = 3

NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    " eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)

# Units of length, weight, volume, time, currency and percentage. Spelled-out units may take a plural "s".
UNIT_WORDS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram kilogram"
    " ounce pound ton milliliter liter litre cup pint gallon second minute hour day week month year cent dollar euro"
    " rupee degree"
).split()
UNIT_SYMBOLS = "mm cm m km ft feet inches mph mg g kg oz lb lbs ml l sec min h hr $ € £ ¥ ₹ usd eur yen % percent °"
UNITS = frozenset(
    [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_SYMBOLS.split()]
)

# Words that are capitalised because they start a sentence or a question. Any other capitalised word may be a name.
SENTENCE_STARTERS = frozenset(
    "a after all an and are as at before but by calculate can did do does each every find for from given he her his"
    " how i if in is it its let no of on she so suppose that the their then there these they this to was we were what"
    " when where which while who why will with you".split()
)

_TOKEN = regex.compile(
    r"(?V1)\d+(?:[.,/:]\d+)*|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]+|[\p{L}\p{Sc}%°]"
)


class TokenWindows(NamedTuple):
    """All sliding windows of `width` tokens in a batch of texts, with their template hashes."""

    tokens: RaggedArray
    width: int
    starts: RaggedArray
    templates: np.ndarray

    @classmethod
    def of_tokens(cls, tokens: RaggedArray, width: int) -> Self:
        token_types = tokens.values & TYPE_BITS
        template_hashes = window_hashes(
            np.where(token_types == WORD, tokens.values, token_types), width
        )
        cumulative_words = lengths_to_offsets(token_types == WORD)
        needs_exact_match = (
            cumulative_words[width:] - cumulative_words[:-width] < MIN_PLAIN_WORDS
        )
        hashes = np.where(
            needs_exact_match, window_hashes(tokens.values, width), template_hashes
        )
        starts = tokens.window_starts(width)
        # Include the width in the hash; otherwise "a b c" and "a b b c" would collide.
        return cls(
            tokens, width, starts, mix64(hashes[starts.values] + np.uint64(width))
        )

    def to_arrow(self, selection: np.ndarray) -> pa.Array:
        """Return the selected windows of each text as an Arrow array matching WINDOWS_SCHEMA."""
        starts = self.starts.values[selection]
        list_offsets = np.searchsorted(starts, self.tokens.offsets)
        tokens = (
            self.tokens.values[starts[:, None] + np.arange(self.width)]
            .view(np.int64)
            .ravel()
        )
        columns = {
            "position": (
                starts - np.repeat(self.tokens.offsets[:-1], np.diff(list_offsets))
            ).astype(np.int32),
            "template": self.templates[selection].view(np.int64),
            "tokens": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1, dtype=np.int32) * self.width, tokens
            ),
        }
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.record_batch(columns).to_struct_array()
        )


class Canonicaliser:
    """Splits texts into typed tokens. Case, punctuation and spacing are ignored, except when detecting names."""

    def tokens(self, texts: pa.Array, detect_names: bool = True) -> RaggedArray:
        """Tokenize texts. If `detect_names` is false, treat names as plain words, as in all-lowercase or all-caps text."""
        tokens = self._memo.expand(DictionaryEncodedWords.of_texts(texts))
        return (
            tokens
            if detect_names
            else RaggedArray(
                tokens.values - (tokens.values & TYPE_BITS == NAME), tokens.offsets
            )
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda words: list(map(_tokenize_word, words)), np.dtype(np.uint64)
        )


def concat_windows(parts: Sequence[pa.Array]) -> pa.Array:
    """Concatenate each text's windows across `parts`. Every part must have one row per text."""
    text_ids = np.concatenate(
        [part.value_parent_indices().to_numpy() for part in parts]
    )
    windows = pa.concat_arrays([part.values for part in parts]).take(
        np.argsort(text_ids, kind="stable")
    )
    return pa.ListArray.from_arrays(
        sum(part.offsets.to_numpy() for part in parts), windows
    )


def classify_token(token: str) -> int:
    casefolded = token.casefold()
    if token[0].isdigit() or casefolded in NUMBER_WORDS:
        return NUMBER
    if casefolded in UNITS:
        return UNIT
    return (
        NAME
        if token[0].isupper()
        and not token.isupper()
        and casefolded not in SENTENCE_STARTERS
        else WORD
    )


def _tokenize_word(word: bytes) -> bytes:
    tokens = (
        [word.decode()]
        if word.isalpha()
        else _TOKEN.findall(unicodedata.normalize("NFKC", word.decode()))
    )
    encoded_tokens = [
        xxh3_64_intdigest(token.casefold().encode()) & ~TYPE_BITS
        | classify_token(token)
        for token in tokens
    ]
    return array("Q", encoded_tokens).tobytes()
