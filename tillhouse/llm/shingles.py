"""Task-local word shingling, MinHash signatures and exact Jaccard comparison for groups of bounded size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    DictionaryEncodedWords,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    window_hashes,
)

NUM_MINHASHES = 128
SKETCH_SCHEMA = "struct<n_shingles: bigint, minhash: binary>"

# A group's incidence matrix is multiplied in chunks of at most this many cells.
MATRIX_CHUNK_CELLS = 2**22

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = DictionaryEncodedWords.of_texts(pc.ascii_lower(texts))
    word_counts = words.codes.lengths
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.codes.offsets[1:], pad_lengths), 0
    )
    starts = RaggedArray(
        padded, lengths_to_offsets(word_counts + pad_lengths)
    ).window_starts(width)
    hashes = mix64(window_hashes(padded, width)[starts.values])
    for text_hashes in np.split(hashes, starts.offsets[1:-1]):
        text_hashes.sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(starts.owners())
    return RaggedArray(
        hashes[is_distinct], lengths_to_offsets(is_distinct)[starts.offsets]
    )


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return `shingle_sets` as an array<bigint> column."""
    hashes, offsets = shingle_sets(texts, width)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct shingle count and its MinHash signature over NUM_MINHASHES permutations."""
    sets = shingle_sets(texts, width)
    is_nonempty = sets.lengths > 0
    hashes = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][is_nonempty]
    minhash = np.zeros((len(texts), NUM_MINHASHES), np.uint32)
    minhash[is_nonempty] = np.transpose(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    )
    packed = RaggedArray(
        minhash.ravel(), np.arange(len(texts) + 1) * NUM_MINHASHES
    ).to_binary()
    return pa.record_batch(
        {"n_shingles": sets.lengths, "minhash": packed}
    ).to_struct_array()


def minhash_matrix(packed: pa.Array) -> np.ndarray:
    return RaggedArray.of_bytes(packed, np.uint32).values.reshape(-1, NUM_MINHASHES)


def count_minhash_matches(minhash: np.ndarray) -> np.ndarray:
    """Count the matching MinHash values for each pair of rows."""
    return (minhash[:, None] == minhash).sum(axis=2, dtype=np.int16)


def jaccard_similarity_mask(sets: RaggedArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix marking pairs with Jaccard similarity >= `threshold`. All sets must be non-empty."""
    sizes = sets.lengths
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = sets.owners()[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    width = max(MATRIX_CHUNK_CELLS // len(sizes), 1)
    for first_column in range(0, np.count_nonzero(is_run_start[is_shared]), width):
        start, end = np.searchsorted(columns, (first_column, first_column + width))
        chunk = np.zeros((len(sizes), columns[end - 1] - first_column + 1), np.float32)
        chunk[rows[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += chunk @ chunk.T
    return (
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes) >= threshold
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given a small symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
