"""Pre-tokenization for byte-level BPE: split texts into pieces. Tokens never cross a piece boundary.

A piece is a run of letters, numbers, symbols or whitespace. The last character of a whitespace run is split off if more
text follows: a space is prepended to that text, and any other character becomes its own piece. English contractions and
special tokens are separate pieces. All rules depend only on neighbouring characters, so they vectorize over a batch.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import RaggedArray, DictionaryEncodedWords

UNSEEN, LETTER, NUMBER, SIGN, SPACE = range(5)

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SAMPLE_CHARS = {LETTER: "a", NUMBER: "1", SIGN: "!"}


class PreTokenizer:
    """Pre-tokenizer that matches the splits of the `tokenizers` library.

    Character classes are looked up in that library and cached, since Unicode versions disagree on what is a letter.
    """

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self._learn(range(0x80))

    def split(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Split each text into pieces that reproduce it when concatenated."""
        data, offsets = RaggedArray.of_bytes(texts)
        special_spans = [
            match.span()
            for text_span in pairwise(offsets.tolist())
            for match in self._special.finditer(data, *text_span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True

        is_start = _run_starts(data, self._kind_per_byte(data), is_hard_boundary)
        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            starts = _filter_followed_by(data, is_hard_boundary, apostrophes, suffix)
            is_start[starts + 1], is_start[starts + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        piece_offsets = np.flatnonzero(is_start)
        return DictionaryEncodedWords.of_pieces(
            RaggedArray(data, piece_offsets).to_binary(),
            np.searchsorted(piece_offsets, offsets),
        )

    def _kind_per_byte(self, data: np.ndarray) -> np.ndarray:
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == UNSEEN]).tolist())
        char_classes = self._kinds[data]
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _learn(self, code_points: Iterable[int]) -> None:
        """Classify each code point by the sample character it forms a single piece with, and cache the result."""
        for code_point in code_points:
            splits = {
                char_class: self._library.pre_tokenize_str(sample + chr(code_point))
                for char_class, sample in _SAMPLE_CHARS.items()
            }
            self._kinds[code_point] = next(
                (
                    char_class
                    for char_class, pieces in splits.items()
                    if len(pieces) == 1
                ),
                SPACE,
            )


def _run_starts(
    data: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts, ignoring contractions. Hard boundaries delimit texts and special tokens."""
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_space = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_start[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_start[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True
    return is_start


def _filter_followed_by(
    data: np.ndarray, is_hard_boundary: np.ndarray, positions: np.ndarray, suffix: bytes
) -> np.ndarray:
    """Return the positions that are followed by `suffix` without crossing a hard boundary."""
    for offset, byte in enumerate(suffix, 1):
        positions = positions[~is_hard_boundary[positions + offset]]
        positions = positions[data[positions + offset] == byte]
    return positions
