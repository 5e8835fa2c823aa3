"""Text metrics for the quality rules, computed per batch: word-level counts and statistics from public tokenizers."""

import base64
import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tillhouse.llm.arrays import (
    RaggedArray,
    DictionaryEncodedWords,
    as_bytes,
    lengths_to_offsets,
    local_indices,
)
from tillhouse.llm.vocabularies import WordCache, pack_ids, read_vocabulary

METRICS_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " script: string, chars_per_token: double, fallback_share: double, token_entropy: double>"
)
SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
ENTROPY_WINDOW = 64

# Per-worker cache budget, shared by all vocabularies. Smaller than an encoder's, to leave memory for the metrics.
CACHE_MAX_BYTES = 2**25

# Unicode scripts. The first entry is also the default for unlisted scripts.
SCRIPTS = (
    "Common",
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Ethiopic",
    "Han",
    "Hangul",
    "Katakana",
    "Hiragana",
)

# Pre-tokenization pattern used with byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SentencePieceVocabulary:
    """A SentencePiece model that falls back to byte tokens for out-of-vocabulary characters."""

    def __init__(self, contents: bytes):
        self._model = SentencePieceProcessor(model_proto=contents)
        token_ids = range(self._model.vocab_size())
        self.is_fallback = np.array(
            [
                self._model.is_byte(token) or self._model.is_unknown(token)
                for token in token_ids
            ]
        )

    def encode(self, words: list[bytes]) -> list[bytes]:
        return list(map(pack_ids, self._model.encode(words, num_threads=1)))


class ByteRankVocabulary:
    """A vocabulary loaded from a byte-level rank file. Tokens with a partial UTF-8 character count as fallback."""

    def __init__(self, contents: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, contents.splitlines())
        }
        self._encoding = Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        self.is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = 1

    def encode(self, words: list[bytes]) -> list[bytes]:
        return [
            pack_ids(self._encoding.encode_ordinary(" " + word.decode()))
            for word in words
        ]


class TextMetricsCalculator:
    """Computes text metrics. Vocabularies are sent to executors as raw bytes and loaded once per worker."""

    def __init__(self, files: Sequence[str]):
        if not files or not all(
            file.endswith((".model", ".tiktoken")) for file in files
        ):
            raise ValueError(
                "give at least one vocabulary, each a .model or a .tiktoken file"
            )
        vocab_classes = [
            SentencePieceVocabulary if file.endswith(".model") else ByteRankVocabulary
            for file in files
        ]
        self._files = list(zip(vocab_classes, map(read_vocabulary, files)))

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return a METRICS_SCHEMA struct for each text.

        Token metrics are averaged over the vocabularies, and are null for texts with no words.
        """
        words = DictionaryEncodedWords.of_texts(texts)
        text_bytes = RaggedArray.of_bytes(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        word_chars = words.codes.sums(word_lengths[words.codes.values])
        symbol_positions = np.flatnonzero(
            np.isin(np.arange(256), list(SYMBOLS))[text_bytes.values]
        )
        columns = {
            "n_words": words.codes.lengths,
            "word_chars": word_chars,
            "n_symbols": np.diff(np.searchsorted(symbol_positions, text_bytes.offsets)),
            "n_dup_lines": pa.array(
                map(_count_duplicate_lines, as_bytes(texts)), pa.int64()
            ),
            "n_repeat_words": _count_repeated_ngram_words(words.codes),
            "script": _detect_dominant_scripts(words, word_lengths),
        }
        metrics = [
            _compute_tokenizer_metrics(
                word_cache.expand(words), is_fallback, word_chars
            )
            for word_cache, is_fallback in self._loaded
        ]
        for name, values in zip(
            ("chars_per_token", "fallback_share", "token_entropy"),
            np.mean(metrics, axis=0),
        ):
            columns[name] = pa.array(values, mask=word_chars == 0)
        return pa.record_batch(columns).to_struct_array()

    @cached_property
    def _loaded(self) -> list[tuple[WordCache, np.ndarray]]:
        vocabularies = [vocab_class(contents) for vocab_class, contents in self._files]
        max_bytes = CACHE_MAX_BYTES // len(vocabularies)
        return [
            (WordCache(vocabulary.encode, room=max_bytes), vocabulary.is_fallback)
            for vocabulary in vocabularies
        ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(codes: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram (n = REPEAT_NGRAM_SIZE) repeated within that text."""
    starts = codes.window_starts(REPEAT_NGRAM_SIZE)
    ngrams = pd.DataFrame(
        {
            offset: codes.values[starts.values + offset]
            for offset in range(REPEAT_NGRAM_SIZE)
        }
    )
    repeated_starts = starts.values[
        ngrams.assign(text=starts.owners()).duplicated(keep=False).to_numpy()
    ]
    is_covered = np.zeros(len(codes.values), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return codes.sums(is_covered)


def _detect_dominant_scripts(
    words: DictionaryEncodedWords, word_lengths: np.ndarray
) -> pa.Array:
    """Return each text's dominant script by character count.

    A mixed-script word counts toward whichever of its scripts is listed last in SCRIPTS.
    """
    code_points = np.frombuffer(
        RaggedArray.of_bytes(words.distinct)
        .values.tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    word_scripts = np.maximum.reduceat(
        _build_script_table()[code_points], lengths_to_offsets(word_lengths)[:-1]
    )
    codes = words.codes
    bin_indices = codes.owners() * len(SCRIPTS) + word_scripts[codes.values]
    char_counts = np.bincount(
        bin_indices, word_lengths[codes.values], len(codes.lengths) * len(SCRIPTS)
    )
    return pa.array(SCRIPTS).take(char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1))


@cache
def _build_script_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint8)
    for script_index, script in enumerate(SCRIPTS):
        for match in regex.finditer(rf"\p{{Script={script}}}+", characters):
            table[match.start() : match.end()] = script_index
    return table


def _compute_tokenizer_metrics(
    tokens: RaggedArray, is_fallback: np.ndarray, word_chars: np.ndarray
) -> list[np.ndarray]:
    counts = np.maximum(tokens.lengths, 1)
    return [
        word_chars / counts,
        tokens.sums(is_fallback[tokens.values]) / counts,
        _compute_normalized_entropy(tokens),
    ]


def _compute_normalized_entropy(tokens: RaggedArray) -> np.ndarray:
    """Return each text's normalized token entropy, from 0 (all tokens identical) to 1 (all distinct).

    Entropy is averaged over windows of about ENTROPY_WINDOW tokens, because whole-text entropy grows with length.
    """
    window_counts = np.maximum(np.rint(tokens.lengths / ENTROPY_WINDOW), 1).astype(
        np.int64
    )
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    sizes = (
        tokens.lengths[text_indices] + local_indices(window_counts)
    ) // window_counts[text_indices]
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens.values,
        return_counts=True,
    )
    redundant_bits = np.bincount(
        keys[counts > 1] >> 32,
        counts[counts > 1] * np.log2(counts[counts > 1]),
        len(sizes),
    )
    max_bits = np.maximum(sizes, 2) * np.log2(np.maximum(sizes, 2))
    return np.bincount(text_indices, 1 - redundant_bits / max_bits) / window_counts
