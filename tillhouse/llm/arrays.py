"""Vectorized representations of a text batch within a task: bytes, words and sliding-window hashes."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: np.typing.DTypeLike = np.uint8) -> Self:
        """Create a zero-copy `dtype` view of the bytes of a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return local_indices(self.lengths)

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an integer array aligned with `values`."""
        return np.diff(lengths_to_offsets(numbers)[self.offsets])

    def window_starts(self, width: int) -> Self:
        """Return, for each row, the start indices into `values` of its sliding windows of size `width`."""
        window_counts = np.maximum(self.lengths - width + 1, 0)
        return RaggedArray(
            np.repeat(self.offsets[:-1], window_counts) + local_indices(window_counts),
            lengths_to_offsets(window_counts),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as rows of `codes` that index the `distinct` words, so expensive work runs once per unique word."""

    codes: RaggedArray
    distinct: pa.Array

    @classmethod
    def of_pieces(cls, tokens: pa.Array, offsets: np.ndarray) -> Self:
        encoded = tokens.dictionary_encode()
        return cls(RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D) and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls.of_pieces(
            tokens.values.filter(non_empty),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def distinct_bytes(self) -> list[bytes]:
        return as_bytes(self.distinct)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct_bytes()), np.uint64)[
            self.codes.values
        ]


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0 to n - 1 for each length n."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every window of size `width` in log(width) steps, each combining two smaller windows that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of every sliding window of size `width`."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * 0x9E3779B97F4A7C15
        mixed ^= mixed >> 32
        mixed += right
        mixed *= 0xBF58476D1CE4E5B9
        return mixed

    return reduce_sliding_windows(
        values.astype(np.uint64, copy=False), width, combine_hashes
    )
