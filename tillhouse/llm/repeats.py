"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted most significant digit first, and only on their first `length` bytes (the window). A suffix in a
singleton group after a pass is unique and is dropped. The remaining groups are exactly the repeated windows.

Using the leading bytes as the first digit would require shuffling every suffix. The first digit is instead the window's
minimizer signature (Deorowicz et al., "KMC 2", 2015), which about eighty consecutive suffixes share:

1. Spark groups runs of suffixes by signature, without their bytes. Most have a unique signature and need no more work.
2. The remaining runs are joined to their bytes. Identical segments are deduplicated before the shuffle, so very
   frequent passages stay cheap.
3. A bucket too large for one task is repartitioned by a longer signature, and finally by the whole window.
4. Tasks sort their buckets by window bytes, eight bytes per digit. Hashes are only used for partitioning; equality is
   checked on the bytes.

The sort emits the unique windows, since each maps to exactly one source position. All other windows are repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.corpus import (
    PassthroughColumns,
    StepMaterializer,
    document_key,
    let,
    stored,
    text_digest,
    text_or_empty,
)
from tillhouse.llm.suffix_sort import RUNS, find_repeated_suffixes, signature_runs
from tillhouse.llm.tasks import map_groups, apply_text_udf
from tillhouse.operators.skew import salted_join

REPEAT_BYTES = 200
MAX_BUCKET_WINDOWS = 2**17


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Add `spans`, the maximal byte ranges [start, end) covered by repeats, and `kept`, the remaining bytes.

    A repeat is a string of `length` UTF-8 bytes that also occurs at another position in any text, including overlapping
    positions. Every occurrence is removed. `kept` is binary because a span may end inside a character. Null text is
    treated as empty, and text shorter than `length` has no repeats. IDs are ignored, so duplicate rows count as copies.
    """
    if length < 1:
        raise ValueError("a repeat is at least one byte long")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = passthrough.rows.select("*", document_key())
    with StepMaterializer(docs.sparkSession) as materializer:
        spans_df = stored(_find_repeated_spans(keyed_df, length, materializer))
    spans = coalesce("spans", array().cast(spans_df.schema["spans"].dataType))
    remaining_bytes = let(
        _text_bytes(),
        lambda data: let(spans, lambda byte_ranges: _remove_spans(data, byte_ranges)),
    )
    return passthrough.restore(
        keyed_df.join(spans_df, "document", "left"), spans=spans, kept=remaining_bytes
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, materializer: StepMaterializer
) -> DataFrame:
    """Return (document, spans) for documents that contain repeats. Identical texts are sorted only once."""
    runs = _signature_runs_column(docs, _text_bytes(), length, gram=max(1, length // 4))
    size = octet_length(_text_bytes()).alias("size")
    scanned_df = materializer.keep(
        docs.where(size >= length).select(
            "document", text_digest().alias("digest"), size, runs
        )
    )
    first_aggs = (first(name).alias(name) for name in ("document", "size", "runs"))
    texts_df = scanned_df.groupBy("digest").agg(count("*").alias("copies"), *first_aggs)
    texts_df = materializer.keep(
        texts_df.withColumn("text_id", monotonically_increasing_id())
    )

    runs_df = texts_df.select("text_id", inline("runs"))
    shared_signatures_df = materializer.keep(
        runs_df.groupBy("signature").count().where("count > 1").select("signature")
    )
    candidates = salted_join(
        runs_df, shared_signatures_df, "signature", "left_semi"
    ).groupBy("text_id")
    candidates = materializer.keep(
        candidates.agg(
            collect_list(struct("signature", "start", "windows")).alias("runs")
        )
    )

    candidate_docs_df = texts_df.select("text_id", "document").join(
        candidates, "text_id"
    )
    source_df = docs.select("document", _text_bytes().alias("bytes")).join(
        candidate_docs_df, "document"
    )
    segments_df = _extract_distinct_segments(
        source_df.withColumns({"start": lit(0), "copies": lit(1)}), length
    )
    buckets = _split_oversized_buckets(
        materializer.keep(segments_df), length, materializer
    )
    unique_edges_df = map_groups(
        buckets,
        "signature",
        "bytes",
        partial(_find_unique_window_boundaries, length),
        "text_id bigint, edge int",
    )

    # Unique ranges lie within candidate ranges, so boundaries with an odd count delimit the repeated ranges.
    candidate_edges_df = candidates.select("text_id", inline("runs")).selectExpr(
        "text_id", "explode(array(start, start + windows))"
    )
    edges = (
        unique_edges_df.union(candidate_edges_df)
        .groupBy("text_id", "edge")
        .count()
        .where("count % 2 = 1")
    )
    edges = edges.groupBy("text_id").agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    repeat_edges = when(
        col("copies") > 1, array(lit(0), col("size") - length + 1)
    ).otherwise(col("edges"))
    spans = texts_df.join(edges, "text_id", "left").where(repeat_edges.isNotNull())
    spans = spans.select(
        "digest", let(repeat_edges, partial(_covered_spans, length)).alias("spans")
    )
    doc_spans_df = salted_join(scanned_df.select("document", "digest"), spans, "digest")
    return doc_spans_df.select("document", "spans").dropDuplicates(["document"])


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _signature_runs_column(
    rows: DataFrame, data: Column, length: int, gram: int
) -> Column:
    return apply_text_udf(
        rows.sparkSession, data, partial(signature_runs, depth=length, gram=gram), RUNS
    ).alias("runs")


def _extract_distinct_segments(source_df: DataFrame, length: int) -> DataFrame:
    """Return one row per distinct segment of `bytes` referenced by `runs`.

    `text_id` and `start` are only meaningful when `copies` is 1.
    """

    def slice_segments(data: Column) -> Column:
        return transform(
            "runs",
            lambda run: struct(
                run.signature.alias("signature"),
                data.substr(run.start + 1, run.windows + length - 1).alias("bytes"),
                (col("start") + run.start).alias("start"),
            ),
        )

    segments_df = source_df.select(
        "text_id", "copies", inline(let(col("bytes"), slice_segments))
    )
    location_aggs = (F.min(name).alias(name) for name in ("text_id", "start"))
    return segments_df.groupBy("signature", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_oversized_buckets(
    pieces: DataFrame, length: int, materializer: StepMaterializer
) -> DataFrame:
    """Redistribute the windows into buckets of at most MAX_BUCKET_WINDOWS.

    Every window in an oversized bucket is rekeyed, so identical windows still share a bucket.
    """
    within_limit_df = pieces.limit(0)
    for gram in (length - length // 8, length):
        window_counts_df = pieces.groupBy("signature").agg(
            F.sum(octet_length("bytes") - length + 1).alias("windows")
        )
        oversized_df = materializer.keep(
            window_counts_df.where(col("windows") > MAX_BUCKET_WINDOWS).select(
                "signature"
            )
        )
        if oversized_df.isEmpty():
            break
        within_limit_df = within_limit_df.unionByName(
            salted_join(pieces, oversized_df, "signature", "left_anti")
        )
        to_split_df = salted_join(pieces, oversized_df, "signature", "left_semi")
        pieces = materializer.keep(
            _extract_distinct_segments(
                to_split_df.select(
                    "*", _signature_runs_column(to_split_df, col("bytes"), length, gram)
                ),
                length,
            )
        )
    return within_limit_df.unionByName(pieces)


def _find_unique_window_boundaries(
    length: int, pieces: pa.RecordBatch, buckets: np.ndarray
) -> pa.RecordBatch:
    """Sort a batch of buckets and return the start and end offsets of unique window ranges in their source texts."""
    data = RaggedArray.of_bytes(pieces["bytes"])
    is_single_copy = pieces["copies"].to_numpy() == 1
    by_bucket = RaggedArray(is_single_copy, buckets)
    windows = data.window_starts(length)
    segment_ids = windows.owners()
    bucket_ids = by_bucket.owners()[segment_ids]
    needs_sort = (by_bucket.sums(is_single_copy) > 0)[bucket_ids]

    # One padding element after each segment prevents the ranges of adjacent segments from merging.
    is_repeated = np.zeros(len(data.values), bool)
    is_repeated[
        find_repeated_suffixes(
            data.values, windows.values[needs_sort], bucket_ids[needs_sort], length
        )
    ] = True
    is_unique = np.zeros(len(data.values) + len(is_single_copy), bool)
    is_unique[windows.values + segment_ids] = (
        is_single_copy[segment_ids] & ~is_repeated[windows.values]
    )
    edges = np.flatnonzero(np.diff(is_unique, prepend=False))
    padded_starts = data.offsets[:-1] + np.arange(len(is_single_copy))
    segment_ids = np.searchsorted(padded_starts, edges, "right") - 1
    text_offsets = (
        edges - padded_starts[segment_ids] + pieces["start"].to_numpy()[segment_ids]
    )
    return pa.record_batch(
        {
            "text_id": pieces["text_id"].take(segment_ids),
            "edge": text_offsets.astype(np.int32),
        }
    )


def _covered_spans(length: int, edges: Column) -> Column:
    """Convert sorted window range boundaries to byte spans, merging spans that touch or overlap."""

    def is_span_boundary(edge: Column, index: Column) -> Column:
        gap = when(index % 2 == 0, edge - get(edges, index - 1)).otherwise(
            get(edges, index + 1) - edge
        )
        return coalesce(gap >= length, lit(True))

    def to_spans(boundaries: Column) -> Column:
        return transform(
            sequence(lit(0), F.size(boundaries) - 2, lit(2)),
            lambda index: struct(
                boundaries[index].alias("start"),
                (boundaries[index + 1] + length - 1).alias("end"),
            ),
        )

    return let(F.filter(edges, is_span_boundary), to_spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    def slice_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        return data.substr(
            start + 1, coalesce(get(spans, index).start, octet_length(data)) - start
        )

    # array_join requires strings. The casts leave the underlying bytes unchanged.
    gaps = transform(
        sequence(lit(0), F.size(spans)), lambda index: slice_gap(index).cast("string")
    )
    return array_join(gaps, "").cast("binary")
