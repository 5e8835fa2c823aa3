"""Task-local steps of the suffix sort: computing minimizer signatures and radix sorting the remaining digits."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    reduce_sliding_windows,
    window_hashes,
)

RUNS = "array<struct<signature: bigint, start: int, windows: int>>"
DIGIT_BYTES = 8

# Number of windows hashed per chunk. Keeps the working set in the CPU cache regardless of text length.
HASHING_STEP = 2**15

# The signature of periodic text never changes, so its runs are split at roughly this interval.
PERIODIC_RUN = 1024


def signature_runs(texts: pa.Array, depth: int, gram: int) -> pa.Array:
    """Return each text's runs of consecutive `depth`-byte windows that share a signature.

    A window's signature is the minimum hash of its `gram`-byte substrings, so identical windows have the same
    signature. A run that could contain identical windows is split, which guarantees that every window in a run with a
    unique signature is itself unique.
    """
    data, offsets = RaggedArray.of_bytes(texts)
    change_positions, signatures, tie_positions = _scan(data, depth, gram)
    ends = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    starts = np.unique(np.concatenate((change_positions, offsets, ends)))
    run_ids = np.searchsorted(starts, tie_positions, "right") - 1
    is_interior = tie_positions > starts[run_ids]
    tie_positions = tie_positions[is_interior]
    run_ids = run_ids[is_interior]
    starts = np.union1d(
        starts,
        tie_positions[
            run_start_mask(run_ids)
            | run_start_mask((tie_positions - starts[run_ids]) // PERIODIC_RUN)
        ],
    )

    starts, window_counts = starts[:-1], np.diff(starts)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < ends[text_ids]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    text_ids = text_ids[in_bounds]
    columns = {
        "signature": signatures[
            np.searchsorted(change_positions, starts, "right") - 1
        ].view(np.int64),
        "start": (starts - offsets[text_ids]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    list_offsets = np.searchsorted(text_ids, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(columns).to_struct_array()
    )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` of `data` whose first `depth` bytes match another suffix in their group, in sorted order.

    `group_ids` must be ascending. Each pass reads the next digit, most significant first, then sorts and splits the
    groups in which that digit varies. Suffixes in singleton groups are unique and are dropped.
    """
    padded = np.concatenate((data, np.zeros(DIGIT_BYTES, np.uint8)))
    digits = np.ndarray(len(data), f">u{DIGIT_BYTES}", padded, strides=(1,)).astype(
        np.uint64
    )
    suffixes = suffixes.copy()
    for byte_offset in range(0, depth, DIGIT_BYTES):
        digit = digits[byte_offset:][suffixes] >> 8 * max(
            byte_offset + DIGIT_BYTES - depth, 0
        )
        is_group_start = run_start_mask(group_ids)
        groups_to_split = group_ids[run_start_mask(digit) & ~is_group_start]
        if len(groups_to_split):
            indices = np.flatnonzero(np.isin(group_ids, groups_to_split, kind="table"))
            order = indices[np.lexsort((digit[indices], group_ids[indices]))]
            suffixes[indices], digit[indices] = suffixes[order], digit[order]
            is_group_start |= run_start_mask(digit)
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_match]
        group_ids = np.cumsum(is_group_start[has_match], dtype=np.int32)
    return suffixes


def _scan(
    data: np.ndarray, depth: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the signature changes, the new signatures, and the positions of minimizer ties.

    A tie occurs when the minimizer slides out of the window and another gram with the same hash replaces it.
    """
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for chunk_start in range(0, len(data) - depth + 1, HASHING_STEP):
        hashes = window_hashes(
            data[chunk_start : chunk_start + HASHING_STEP + depth], gram
        )
        signatures = reduce_sliding_windows(hashes, depth - gram + 1, np.minimum)
        is_change = run_start_mask(signatures)
        is_change[0] = chunk_start == 0
        is_tie = (hashes[: len(signatures) - 1] == signatures[1:]) & ~is_change[1:]
        chunk_results.append(
            (
                chunk_start + np.flatnonzero(is_change),
                signatures[is_change],
                chunk_start + 1 + np.flatnonzero(is_tie),
            )
        )
    change_positions, signatures, tie_positions = map(
        np.concatenate, zip(*chunk_results)
    )
    return change_positions, signatures, tie_positions
