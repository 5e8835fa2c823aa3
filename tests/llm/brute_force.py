"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeated_substrings(texts, length):
    """Return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[start : start + length]
        for doc in encoded
        for start in range(len(doc) - length + 1)
    )
    results = []
    for doc in encoded:
        removed = [False] * len(doc)
        for start in range(len(doc) - length + 1):
            if counts[doc[start : start + length]] > 1:
                removed[start : start + length] = [True] * length
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(doc)), removed.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(doc, removed) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def shingle_set(text, width):
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def near_duplicate_groups(texts, width, threshold_pct=80):
    """Return each text's distinct shingle count and the lowest text index in its connected component."""
    shingles = [shingle_set(text, width) for text in texts]
    labels = list(range(len(shingles)))
    for i, j in combinations(range(len(shingles)), 2):
        if labels[i] != labels[j] and (overlap := len(shingles[i] & shingles[j])):
            if 100 * overlap >= threshold_pct * (
                len(shingles[i]) + len(shingles[j]) - overlap
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def word_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def apply_bpe_merges(piece, merges):
    """Run textbook BPE: apply the earliest applicable merge, leftmost first, until none applies."""
    tokens = list(piece)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens
