"""Linear-time backtracking BPE encoder that produces the same token ids as standard merge-based BPE.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, i.e. encoding the
pair's concatenated text yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
At each position the encoder takes the longest Aho-Corasick match, falls back to shorter tokens until one is compatible
with the previous token, and backtracks if none is. Dead-end positions are never revisited.

No shuffle is needed: the vocabulary is broadcast and each partition is encoded locally.
"""

import json
import math
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.corpus import PassthroughColumns, text_or_empty
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    ByteLevelVocabulary,
    pack_ids,
    decode_byte_level_token,
)

MAX_CACHED_PAIRS = 2**19

# Text is matched with one character per byte, so this code point cannot occur in any token.
_SEPARATOR = "Ā"
_NO_TOKEN = -1


def encode(docs: DataFrame, tokenizer_file: str = BYTE_BPE_FILE) -> DataFrame:
    """Add a binary `ids` column with the token ids of the full `text`, packed as little-endian uint32.

    The ids match the `tokenizers` library without added special tokens. Null text yields no tokens. Rows are encoded
    independently, so document ids and duplicates do not affect the result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        BacktrackingVocabulary(tokenizer_file)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts).to_binary()

    return docs.withColumn(
        "ids",
        apply_text_udf(docs.sparkSession, text_or_empty(), encode_batch, "binary"),
    )


def decode(df: DataFrame, tokenizer_file: str = BYTE_BPE_FILE) -> DataFrame:
    """Decode the packed `ids`, including special tokens, into a `decoded` column. Null decodes to an empty string."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        BacktrackingVocabulary(tokenizer_file)
    )

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(
            RaggedArray.of_bytes(packed_ids, TOKEN_ID_DTYPE)
        )

    return df.withColumn(
        "decoded",
        apply_text_udf(
            df.sparkSession, coalesce("ids", lit(b"")), decode_batch, "string"
        ),
    )


def round_trip(docs: DataFrame, tokenizer_file: str = BYTE_BPE_FILE) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        BacktrackingVocabulary(tokenizer_file)
    )

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.record_batch(
            {"ids": ids.to_binary(), "decoded": broadcast_vocab.value.decode(ids)}
        ).to_struct_array()

    passthrough = PassthroughColumns(docs, "text")
    result = apply_text_udf(
        docs.sparkSession,
        text_or_empty(),
        round_trip_batch,
        "struct<ids: binary, decoded: string>",
    )
    return passthrough.restore(
        passthrough.rows.withColumn("both", result),
        ids=col("both.ids"),
        decoded=col("both.decoded"),
    )


class PairCompatibilityCache(dict[int, bool]):
    """Caches whether token `right` may follow token `left`, keyed by `left * size + right`.

    The full table would have billions of entries, so they are computed lazily from the merges.
    """

    def __init__(
        self, merges: list[tuple[int, int, int]], byte_tokens: list[int], size: int
    ):
        super().__init__()
        self.size = size
        self._ranks = {
            left * size + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        # Maps each token to the (rank, left, right) of the merge that produces it. Unreachable tokens are omitted.
        self.origins = dict.fromkeys(byte_tokens, (-1, _NO_TOKEN, _NO_TOKEN))
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self.origins
                and right in self.origins
                and self._stay_apart(left, right, rank)
            ):
                self.origins[token] = (rank, left, right)

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = compatible = self._stay_apart(
            *divmod(pair_key, self.size), math.inf
        )
        return compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it takes precedence."""
        while self._ranks.get(left * self.size + right, math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces: strings with one character per byte, within which any merge may apply."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._pairs = PairCompatibilityCache(
            merges,
            [vocab[token] for token in vocab if len(token) == 1],
            max(vocab.values()) + 1,
        )
        reachable = {
            decode_byte_level_token(token): token_id
            for token, token_id in vocab.items()
            if token_id in self._pairs.origins
        }

        self._automaton = Automaton(STORE_INTS)
        self._lengths, self._shorter = [0] * self._pairs.size, [
            _NO_TOKEN
        ] * self._pairs.size
        self._byte_tokens = np.zeros(ord(_SEPARATOR) + 1, np.int64)
        for token, token_id in reachable.items():
            if len(token) == 1:
                self._byte_tokens[ord(token)] = token_id
            else:
                self._automaton.add_word(token, token_id)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
            self._lengths[token_id] = len(token)
        self._automaton.make_automaton()

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Return the packed token ids of each piece."""
        longest = memoryview(self._longest_tokens(_SEPARATOR.join(pieces)))
        dead_end = bytearray(len(longest))
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64) + 1
        ).tolist()
        return [
            pack_ids(self._walk(longest, dead_end, start, end - 1))
            for start, end in zip(offsets, offsets[1:])
        ]

    def _longest_tokens(self, text: str) -> np.ndarray:
        """Find the longest token starting at each position in one automaton pass, defaulting to the byte token."""
        matches = self._automaton.iter(text) if self._automaton else ()
        ends, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        lengths = np.array(self._lengths)[tokens]
        longest = self._byte_tokens[
            np.frombuffer((text + _SEPARATOR).encode("utf-16-le"), "<u2")
        ]
        np.maximum.at(longest, ends + 1 - lengths, lengths << 32 | tokens)
        return longest.astype(np.int32)

    def _walk(
        self, longest: memoryview, dead_end: bytearray, position: int, end: int
    ) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._pairs
        size = self._pairs.size
        tokens: list[int] = []
        token = longest[position]
        while position < end:
            if token == _NO_TOKEN:
                dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif dead_end[position + lengths[token]] or (
                tokens and not compatible[tokens[-1] * size + token]
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest[position]
        return tokens


class BacktrackingVocabulary(ByteLevelVocabulary):
    """A byte-level vocabulary that encodes with `BacktrackingEncoder`."""

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids = self._backtracker.encode(
            [piece.decode("latin-1") for piece in pieces]
        )
        special_ids = {
            token: pack_ids([token_id])
            for token, token_id in self.special_tokens.items()
        }
        return list(map(special_ids.get, pieces, packed_ids))

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(json.loads(self._definition)["model"])
