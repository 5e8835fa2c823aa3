"""Load public tokenizer files and cache their output per word, since most words in a corpus are repeats."""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    RaggedArray,
    DictionaryEncodedWords,
    as_bytes,
    lengths_to_offsets,
)
from tillhouse.llm.pieces import PreTokenizer
from tillhouse.llm.tasks import iter_slice_ranges

BYTE_BPE_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# A lookup scans the whole cache, so a fixed overhead is added to each entry's size to bound the number of entries.
CACHE_MAX_BYTES = 2**27
CACHE_ENTRY_OVERHEAD = 130

# The cache is cleared once its buffers exceed this size, regardless of word length.
CACHE_BUFFER_BYTES = 2**25
CACHE_CHUNKS = 256

# Limit the input per call, because encoding a word temporarily uses many times its size in memory.
NEW_BYTES_PER_CALL = 2**16
PIECES_PER_CALL = 128

_CACHE_ENTRY_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "answer": pa.large_binary()}
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest, in order, to U+0100 onward.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_LEVEL_TO_LATIN1 = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))


def read_vocabulary(file: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against the TOKENIZER_DIR environment variable.

    The file is read on the driver and then broadcast, so executors don't need a local copy.
    """
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    ).read_bytes()


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordCache:
    """Maps words to numeric arrays, caching up to `room` bytes of entries.

    `compute` takes a list of uncached words and returns the packed array for each. Keys and values are stored
    contiguously in Arrow buffers, since Python objects would use several times the memory in every executor worker.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        dtype: np.dtype = TOKEN_ID_DTYPE,
        room: int = CACHE_MAX_BYTES,
    ):
        self._compute = compute
        self._dtype = dtype
        self._room = room
        self._known = _CACHE_ENTRY_SCHEMA.empty_table()
        self._bytes = 0

    def expand(self, words: DictionaryEncodedWords) -> RaggedArray:
        """Return the concatenated arrays of all words in each text."""
        self._make_room()
        lookup = self._answers(words.distinct.cast(pa.large_binary()))
        values, offsets = RaggedArray.of_bytes(
            lookup.take(words.codes.values), self._dtype
        )
        return RaggedArray(values, offsets[words.codes.offsets])

    def _make_room(self) -> None:
        if self._bytes > self._room or self._known.nbytes > CACHE_BUFFER_BYTES:
            self._known, self._bytes = _CACHE_ENTRY_SCHEMA.empty_table(), 0
        elif self._known["word"].num_chunks > CACHE_CHUNKS:
            self._known = self._known.combine_chunks()

    def _answers(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word, computing any cache misses.

        Cached words are looked up in the input, rather than the reverse, to avoid building a cache-sized hash table.
        """
        indices = pc.index_in(self._known["word"], distinct_words)
        values = self._known["answer"].filter(indices.is_valid()).combine_chunks()
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        if len(misses):
            values = pa.concat_arrays(
                [values, self._learn(distinct_words.take(misses))]
            )
        return values.take(np.argsort(np.concatenate((hits, misses))))

    def _learn(self, words: pa.Array) -> pa.Array:
        batches = (
            as_bytes(words[start:end])
            for start, end in iter_slice_ranges(words, size=NEW_BYTES_PER_CALL)
        )
        values = pa.concat_arrays(
            [pa.array(self._compute(batch), pa.large_binary()) for batch in batches]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([words, values], schema=_CACHE_ENTRY_SCHEMA)]
        )
        self._bytes += (
            words.total_values_length
            + values.total_values_length
            + CACHE_ENTRY_OVERHEAD * len(words)
        )
        return values


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary that uses the `tokenizers` library's file format and encoder.

    Only the file's bytes are sent to executors; each worker builds the remaining state lazily and caches it.
    """

    def __init__(self, file: str = BYTE_BPE_FILE):
        self._definition = read_vocabulary(file)
        if not _is_plain_byte_level(json.loads(self._definition)):
            raise ValueError(
                f"{file} is not a byte-level BPE tokenizer without normalizer, prefix space or dropout"
            )

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by token id, stored as one contiguous buffer with offsets."""
        definition = json.loads(self._definition)
        by_id = {
            token_id: decode_byte_level_token(token).encode("latin-1")
            for token, token_id in definition["model"]["vocab"].items()
        }
        by_id |= {token_id: token for token, token_id in self.special_tokens.items()}
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def special_tokens(self) -> dict[bytes, int]:
        return {
            token["content"].encode(): token["id"]
            for token in json.loads(self._definition)["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text without truncation. Special tokens in the text map to their ids, but none are added."""
        return self._memo.expand(self._splitter.split(texts))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = RaggedArray.of_bytes(self.tokens.take(ids.values))
        texts = as_bytes(RaggedArray(data, offsets[ids.offsets]).to_binary())
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed ids. The library concatenates them, so token lengths are used to split them."""
        words = [piece.decode() for piece in pieces]
        batches = [
            words[start : start + PIECES_PER_CALL]
            for start in range(0, len(words), PIECES_PER_CALL)
        ]
        encode = self._library.encode_batch_fast
        packed = (
            pack_ids(
                encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            )
            for batch in batches
        )
        ids = np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE)
        token_starts = lengths_to_offsets(
            RaggedArray.of_bytes(self.tokens).lengths[ids]
        )
        piece_starts = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        return as_bytes(
            RaggedArray(ids, np.searchsorted(token_starts, piece_starts)).to_binary()
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self.encode_pieces)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self.special_tokens)


def decode_byte_level_token(token: str) -> str:
    """Convert a token from its byte-level vocabulary form to a Latin-1 string with one character per byte."""
    return token.translate(BYTE_LEVEL_TO_LATIN1)


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(token["content"].split() == [token["content"]] for token in added)
    )
