"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are normalized to templates with typed slots, and their token windows are joined by hash. Matches
with the same relative offset form an alignment, which is valid if its slots are substituted consistently, as when a
question is repeated with different values. An item has leaked if valid alignments cover enough of it; an inserted word
just starts a new alignment. An item shorter than a window forms one window, and documents are scanned at its width too.

A fixed-size bitmap of the benchmark's windows filters out nearly all corpus windows before the shuffle. It has no false
negatives, and the join runs in Spark, so there is no limit on benchmark size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    StepMaterializer,
    document_key,
    stored,
    text_or_empty,
    exclude_documents,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.templates import (
    NAME,
    NUMBER,
    TYPE_BITS,
    UNIT,
    WINDOWS_SCHEMA,
    Canonicaliser,
    TokenWindows,
    concat_windows,
)
from tillhouse.operators.skew import salted_join

WINDOW_TOKENS = 8
MIN_TOKENS = 13
BITMAP_BITS = 2**27

# In a partial match, changed slots must not outnumber unchanged tokens. Near-complete matches are exempt.
MIN_UNCHANGED_SHARE = 0.5
NEARLY_WHOLE_SHARE = 0.9

# Equal numbers or units may be separate parameters, so each may map to this many values on average. Names must map 1:1.
MAX_VALUES_PER_QUANTITY = 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `matched_tokens`, `item_tokens` and `changed_slots` per document and leaked item.

    `benchmark` needs `item_id` and `text`. Alignments must cover `min_tokens` tokens, or all of any shorter item.
    Texts that are null or have no tokens never match. Rows are deduplicated by id and text; ids may be null.
    """
    return _match_benchmark_items(docs, benchmark, window_size, min_tokens).select(
        "document.doc_id", "item_id", "best.*"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and leak totals: `n_items`, `matched_tokens`, `changed_slots`."""
    leaks_by_doc = _match_benchmark_items(
        docs, benchmark, window_size, min_tokens
    ).groupBy("document")
    sum_exprs = (
        F.sum(f"best.{name}").alias(name)
        for name in ("matched_tokens", "changed_slots")
    )
    totals = leaks_by_doc.agg(count("*").alias("n_items"), *sum_exprs)
    count_columns = totals.columns[1:]
    flagged = (
        docs.select(document_key())
        .join(totals, "document", "left")
        .fillna(0, count_columns)
    )
    return flagged.selectExpr(
        "document.doc_id", "n_items > 0 as contaminated", *count_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Drop the documents reported by `find_leaks`, preserving all input columns."""
    return exclude_documents(
        docs, _match_benchmark_items(docs, benchmark, window_size, min_tokens)
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, width: int, min_tokens: int
) -> DataFrame:
    if width < 1:
        raise ValueError("a window has at least one token")
    with StepMaterializer(docs.sparkSession) as steps:
        item_windows = steps.keep(_item_windows(benchmark, width))
        (widths,) = item_windows.selectExpr("collect_set(size(wanted))").first()
        doc_windows = steps.keep(
            _document_windows(
                docs, sorted(widths) or [width], _build_template_bitmap(item_windows)
            )
        )
        pairs_sql = "transform(wanted, (token, i) -> struct(item_position + i as place, token as old, tokens[i] as new))"
        # Every grouping key below includes `document`, so a single shuffle covers all the aggregations.
        matches = salted_join(doc_windows, item_windows, "template").repartition(
            "document"
        )
        group_keys = "document", "item_id", "form", "item_tokens"
        alignments = matches.groupBy(*group_keys, expr("position - item_position"))
        alignments = alignments.agg(
            array_distinct(flatten(collect_list(expr(pairs_sql)))).alias("pairs")
        )
        aligned = alignments.where(_slots_are_consistent(col("pairs")))
        aligned = aligned.select(
            *group_keys, _is_mostly_unchanged(col("pairs")).alias("firm"), "pairs"
        )
        aligned = aligned.select(*group_keys, "firm", inline("pairs"))

        changed_flags = expr("every(old != new) as in_all"), expr(
            "every(old != new) filter (where firm) as in_firm"
        )
        grouped_positions = (
            aligned.groupBy(*group_keys, "place")
            .agg(*changed_flags)
            .groupBy(*group_keys)
        )
        is_near_complete = count("*") / col("item_tokens") >= NEARLY_WHOLE_SHARE
        coverage_expr = when(is_near_complete, _coverage_counts("in_all")).otherwise(
            _coverage_counts("in_firm")
        )
        coverage = grouped_positions.agg(coverage_expr.alias("cover")).select(
            *group_keys, "cover.*"
        )
        leaks = coverage.where(
            col("matched_tokens") >= least("item_tokens", lit(min_tokens))
        )
        best_match = F.max(
            struct("matched_tokens", "item_tokens", "changed_slots")
        ).alias("best")
        return stored(leaks.groupBy("document", "item_id").agg(best_match))


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's windows in two variants: with name slots, and without them to match single-case text."""

    def extract_windows(with_names: bool, texts: pa.Array) -> pa.Array:
        tokens = Canonicaliser().tokens(texts, with_names)
        widths = np.clip(tokens.lengths, 1, width)
        groups = (
            TokenWindows.of_tokens(tokens, window_size)
            for window_size in np.unique(widths).tolist()
        )
        return concat_windows(
            [
                group.to_arrow(widths[group.starts.owners()] == group.width)
                for group in groups
            ]
        )

    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    variants = [
        apply_text_udf(
            items.sparkSession,
            items.text,
            partial(extract_windows, with_names),
            WINDOWS_SCHEMA,
        )
        for with_names in (True, False)
    ]
    items = items.select(
        "item_id", xxhash64("text").alias("form"), array(*variants).alias("forms")
    )
    items = items.select(
        "item_id",
        "form",
        posexplode(array_distinct("forms")).alias("variant", "windows"),
    )
    windows = items.select(
        "item_id",
        xxhash64("form", "variant").alias("form"),
        expr("size(windows) + size(get(windows, 0).tokens) - 1 as item_tokens"),
        inline("windows"),
    )
    return windows.withColumnsRenamed({"position": "item_position", "tokens": "wanted"})


def _build_template_bitmap(item_windows: DataFrame) -> np.ndarray:
    """Set one bit per template hash. Bits are aggregated in Spark, so at most BITMAP_BITS / 64 rows are collected."""
    bits = item_windows.selectExpr(f"int(template & {BITMAP_BITS - 1}) as bit")
    bitmap_words = (
        bits.groupBy(expr("bit >> 6 as cell"))
        .agg(expr("bit_or(1L << (bit & 63)) as bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _document_windows(
    docs: DataFrame, widths: list[int], bitmap: np.ndarray
) -> DataFrame:
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Canonicaliser(), bitmap)
    )

    def extract_candidate_windows(texts: pa.Array) -> pa.Array:
        canonicaliser, bitmap_words = broadcast_state.value
        tokens, parts = canonicaliser.tokens(texts), []
        for width in widths:
            windows = TokenWindows.of_tokens(tokens, width)
            bits = windows.templates & (64 * len(bitmap_words) - 1)
            parts.append(
                windows.to_arrow(bitmap_words[bits >> 6] >> (bits & 63) & 1 == 1)
            )
        return concat_windows(parts)

    windows = apply_text_udf(
        docs.sparkSession, text_or_empty(), extract_candidate_windows, WINDOWS_SCHEMA
    )
    candidates = docs.select(document_key(), windows.alias("windows")).where(
        "size(windows) > 0"
    )
    return candidates.dropDuplicates(["document"]).select("document", inline("windows"))


def _slots_are_consistent(pairs: Column) -> Column:
    """Check that names map one-to-one and that repeated numbers and units are mostly substituted consistently."""

    def count_distinct(slot_types: list[int], *fields: str) -> Column:
        slots = F.filter(
            pairs, lambda pair: pair.old.bitwiseAND(TYPE_BITS).isin(slot_types)
        )
        return size(
            array_distinct(
                transform(
                    slots, lambda pair: xxhash64(*(pair[field] for field in fields))
                )
            )
        )

    name_pair_count = count_distinct([NAME], "old", "new")
    names_consistent = (name_pair_count == count_distinct([NAME], "old")) & (
        name_pair_count == count_distinct([NAME], "new")
    )
    quantity_types = [NUMBER, UNIT]
    quantities_consistent = count_distinct(
        quantity_types, "old", "new"
    ) <= MAX_VALUES_PER_QUANTITY * count_distinct(quantity_types, "old")
    return names_consistent & quantities_consistent


def _is_mostly_unchanged(pairs: Column) -> Column:
    return size(
        F.filter(pairs, lambda pair: pair.old == pair.new)
    ) >= MIN_UNCHANGED_SHARE * size(pairs)


def _coverage_counts(changed_col: str) -> Column:
    """Count an item's matched and changed positions from the boolean `changed_col`, ignoring nulls."""
    return struct(
        count(changed_col).alias("matched_tokens"),
        count_if(changed_col).alias("changed_slots"),
    )
