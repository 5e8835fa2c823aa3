"""Pseudonymize partial mentions of names that a text also gives in full, as in "Anna Schmidt ... says Schmidt".

A regex can't distinguish these from other capitalised words, so each capitalised word is looked up among the names
detected in the same text. This needs no shuffle, and binary search keeps it cheap for texts with very many names.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import let
from tillhouse.llm.entities import CAPITALISED_WORD
from tillhouse.llm.surrogates import hmac_sha256

_LOWER_CASE_WORD = r"(?<=\s)\p{Ll}++(?=\p{P}?(?:\s|$))"


def hash_name(name: Column, key: str) -> Column:
    """Return a keyed hash that identifies a name in stored rows and reveals nothing without the key."""
    return xxhash64(hmac_sha256(key, name))


def replace_bare_names(segments: Column, names: Column, key: str) -> Column:
    """Replace `names` with surrogates in the text `segments` between mentions, returning (text, n_replaced) for each.

    `names` is a sorted array of (mark, surrogate), where mark is the name's hash. A name that also appears in lower
    case in the segments is treated as a common word and left unchanged, like "Dog" in the headline "Paul And His Dog".
    """

    def lookup_surrogate(word: Column, common_words: Column) -> Column:
        name_entry = let(
            hash_name(word, key),
            lambda name_hash: _lookup_sorted(
                names, name_hash, lambda entry: entry.mark
            ),
        )
        return when(
            isnull(_lookup_sorted(common_words, lower(word))), name_entry.surrogate
        )

    def rewrite_segments(texts: Column) -> Column:
        def replace_names(common_words: Column) -> Column:
            return transform(
                texts,
                lambda segment: _replace_capitalised_words(
                    segment, lambda word: lookup_surrogate(word, common_words)
                ),
            )

        lowercase_words = regexp_extract_all(
            array_join(texts, " "), lit(_LOWER_CASE_WORD), 0
        )
        unchanged = transform(
            texts, lambda segment: _replacement_result(segment, lit(0))
        )
        return when(
            size(names) > 0,
            let(sort_array(array_distinct(lowercase_words)), replace_names),
        ).otherwise(unchanged)

    return let(segments, rewrite_segments)


def _replace_capitalised_words(
    segment: Column, lookup_surrogate: Callable[[Column], Column]
) -> Column:
    """Replace each capitalised word for which `lookup_surrogate` returns a non-null value."""

    def rebuild_segment(words: Column, surrogates: Column) -> Column:
        output_words = zip_with(
            surrogates, words, lambda surrogate, original: coalesce(surrogate, original)
        )
        parts = zip_with(
            split(segment, CAPITALISED_WORD),
            output_words,
            lambda prefix, word: concat_ws("", prefix, word),
        )
        return _replacement_result(
            array_join(parts, ""), size(array_compact(surrogates))
        )

    capitalised_words = regexp_extract_all(segment, lit(CAPITALISED_WORD), 0)
    return let(
        capitalised_words,
        lambda words: let(
            transform(words, lookup_surrogate),
            lambda surrogates: rebuild_segment(words, surrogates),
        ),
    )


def _lookup_sorted(
    entries: Column,
    target: Column,
    sort_key: Callable[[Column], Column] = lambda entry: entry,
) -> Column:
    """Binary search a sorted array for the entry whose sort key equals `target`, returning null if there is none."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return when(sort_key(get(entries, next_index)) <= target, next_index).otherwise(
            index
        )

    bits = sequence(log2(size(entries) + 1).cast("int"), lit(0))
    candidate = get(entries, aggregate(bits, lit(0), advance))
    return let(candidate, lambda entry: when(sort_key(entry) == target, entry))


def _replacement_result(text: Column, n_replaced: Column) -> Column:
    return struct(text.alias("text"), n_replaced.alias("n_replaced"))
