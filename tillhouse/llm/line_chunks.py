"""Remove repeated line sequences using content-defined chunking. Uses only built-in Spark functions.

Each line is hashed, and a rolling hash is computed over the last few line hashes. A chunk ends at a local minimum of
that hash. Boundaries therefore depend on nearby content rather than position, so a passage is chunked the same way
wherever it appears. Chunks have at least two lines and three on average. Blank lines attach to the preceding line.

A short passage may contain no such boundary, so chunks also end where a repeat begins or ends. Every rolling window and
every long line is a match seed. Overlapping repeated seeds extend the match line by line, covering the whole passage.

Only seed hashes are shuffled to find duplicate candidates, and only the candidates' bytes are shuffled to verify them.
Both steps are aggregations that return the seeds to retain, so a seed present in every document costs one row per task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import PassthroughColumns, document_key, let, text_or_empty

ROLLING_LINES = 2

# Lines this long are deduplicated individually. Covers any line over 50 words; bytes also work for text without spaces.
LONG_LINE_BYTES = 100

_BEFORE_FILLED_LINE = r"\n(?=[ \t\r]*+[^\n])"


def remove_repeated_chunks(
    docs: DataFrame, window: int = ROLLING_LINES, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate chunks from `text`, and add `n_chunks_removed` and `n_bytes_removed`.

    Removes every repeated run of at least `window` lines and every repeated long line. Lines are compared byte for
    byte, ignoring trailing blank lines. A short line whose neighbours differ, such as a heading, is retained.

    With `keep_first`, the occurrence with the smallest `doc_id` and position is retained; null ids sort last.
    Duplicates may be within one document. Every row is returned, even if all of its text is removed. Null and empty
    texts are unchanged, and rows with the same id and text are treated as one document and get the same result.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.rows.select("*", document_key())
    lines = _lines(text_or_empty(), window)

    # Both uses of `texts` reuse the same shuffle, which is the only shuffle of the full corpus.
    texts = keyed_docs.select("document", "text").dropDuplicates(["document"])
    with_unique = texts.join(
        _find_unique_seeds(
            keyed_docs, let(lines, lambda doc_lines: _extract_seeds(doc_lines, window))
        ),
        "document",
        "left",
    )
    candidates = with_unique.select(
        "document",
        inline(let(lines, lambda doc_lines: _extract_seeds(doc_lines, window, "lone"))),
    )
    with_retained = with_unique.join(
        _find_retained_candidates(candidates, keep_first), "document", "left"
    )

    deduplicated = with_retained.select(
        "document",
        inline(
            transform(
                array(lines),
                lambda doc_lines: _remove_repeated_lines(doc_lines, window),
            )
        ),
    )
    result_columns = {
        name: col(name) for name in ("text", "n_chunks_removed", "n_bytes_removed")
    }
    return passthrough.restore(
        keyed_docs.drop("text").join(deduplicated, "document"), **result_columns
    )


def split_into_chunks(text: Column, window: int = ROLLING_LINES) -> Column:
    """Split a text into chunks that reproduce it when joined with newlines. A single-line text has no chunks."""

    def build_chunks(lines: Column, boundaries: Column) -> Column:
        def build_chunk(start: Column, place: Column) -> Column:
            return array_join(
                transform(
                    sequence(start, boundaries[place + 1] - 1), lambda line: lines[line]
                ),
                "\n",
            )

        return transform(
            F.slice(
                boundaries, 1, when(size(lines) > 1, size(boundaries) - 1).otherwise(0)
            ),
            build_chunk,
        )

    return let(
        _lines(text, window),
        lambda lines: let(
            _chunk_boundaries(lines, window),
            lambda boundaries: build_chunks(lines, boundaries),
        ),
    )


def fingerprint(chunk: Column) -> Column:
    return xxhash64(chunk)


def _lines(text: Column, window: int) -> Column:
    if not 1 <= window <= 64:
        raise ValueError("the rolling hash covers 1 to 64 lines")
    return split(text, _BEFORE_FILLED_LINE)


def _chunk_boundaries(lines: Column, window: int) -> Column:
    rolling = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    return let(rolling, _boundaries_from_hashes)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash per line: XOR of the last `window` line hashes, each rotated by its lag."""

    def rotate_hash(line: Column, lag: int) -> Column:
        line_hash = coalesce(get(hashes, line - lag), lit(0))
        return shiftleft(line_hash, lag).bitwiseOR(
            shiftrightunsigned(line_hash, 64 - lag)
        )

    return transform(
        hashes,
        lambda _, line: reduce(
            Column.bitwiseXOR, (rotate_hash(line, lag) for lag in range(window))
        ),
    )


def _boundaries_from_hashes(rolling: Column) -> Column:
    """Return the starting line index of each chunk, followed by the line count."""
    n_lines = size(rolling)

    def is_boundary(line: Column) -> Column:
        prev_hash, end_hash, next_hash = (
            get(rolling, line + offset) for offset in (-2, -1, 0)
        )
        return (
            (line == 0)
            | (line == n_lines)
            | (
                line.between(2, n_lines - 2)
                & (end_hash < prev_hash)
                & (end_hash <= next_hash)
            )
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def _seed_positions(lines: Column, window: int, *exclude_columns: str) -> Column:
    """Return the seed positions not listed in `exclude_columns`: 2i for line i, 2i + 1 for the window starting there.

    Windows containing only long lines are skipped, since they can't repeat unless each of their lines does.
    """

    def find_positions(is_long: Column) -> Column:
        def is_seed(place: Column) -> Column:
            first_line = shiftright(place, 1)
            has_short_line = exists(
                _seed_line_indices(place, window), lambda line: ~get(is_long, line)
            )
            return when(place % 2 == 0, is_long[first_line]).otherwise(
                (first_line + window <= size(is_long)) & has_short_line
            )

        return F.filter(sequence(lit(0), 2 * size(is_long) - 1), is_seed)

    all_positions = let(
        transform(
            lines,
            lambda line: octet_length(_strip_trailing_blank_lines(line))
            >= LONG_LINE_BYTES,
        ),
        find_positions,
    )
    return reduce(
        array_except, map(_positions_or_empty, exclude_columns), all_positions
    )


def _seed_line_indices(place: Column, window: int) -> Column:
    first_line = shiftright(place, 1)
    return sequence(first_line, first_line + place % 2 * (window - 1))


def _strip_trailing_blank_lines(line: Column) -> Column:
    return substring_index(line, "\n", 1)


def _extract_seeds(lines: Column, window: int, *exclude_columns: str) -> Column:
    def build_seed(stripped_lines: Column, place: Column) -> Column:
        content = array_join(
            transform(
                _seed_line_indices(place, window), lambda line: stripped_lines[line]
            ),
            "\n",
        )
        return struct(place.alias("place"), content.alias("seed"))

    positions = _seed_positions(lines, window, *exclude_columns)
    return let(
        transform(lines, _strip_trailing_blank_lines),
        lambda stripped_lines: transform(
            positions, lambda place: build_seed(stripped_lines, place)
        ),
    )


def _find_unique_seeds(keyed_docs: DataFrame, seeds: Column) -> DataFrame:
    """Return, per document, the positions of seeds whose hash occurs exactly once in the corpus."""
    hashed_seeds = keyed_docs.select("document.*", inline(seeds)).withColumn(
        "hash", fingerprint(col("seed"))
    )
    location_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "place")
    )
    unique_seeds = (
        hashed_seeds.groupBy("hash")
        .agg(count("*").alias("seen"), *location_aggs)
        .where("seen = 1")
    )
    return unique_seeds.groupBy(struct("doc_id", "text_hash").alias("document")).agg(
        collect_list("place").alias("lone")
    )


def _find_retained_candidates(candidates: DataFrame, keep_first: bool) -> DataFrame:
    """Return, per document, the positions of candidates to retain. Grouping by seed content compares exact bytes."""
    location = struct(
        isnull("document.doc_id").alias("unnumbered"), "document", "place"
    )
    occurrences = candidates.groupBy("seed").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    retained = occurrences if keep_first else occurrences.where("first = last")
    return retained.groupBy("first.document").agg(
        collect_list("first.place").alias("spared")
    )


def _remove_repeated_lines(lines: Column, window: int) -> Column:
    """Return the text without the lines covered by repeated seeds, plus the counts of chunks and bytes removed."""

    def remove_lines(removed_indices: Column) -> Column:
        continuation_indices = array_except(
            transform(removed_indices, lambda line: line + 1),
            _chunk_boundaries(lines, window),
        )
        n_chunks_removed = (
            when(
                size(removed_indices) > 0,
                size(array_except(removed_indices, continuation_indices)),
            )
            .otherwise(0)
            .cast("bigint")
        )
        retained_indices = array_except(
            transform(lines, lambda _, line: line), removed_indices
        )
        remaining_text = array_join(
            transform(retained_indices, lambda line: lines[line]), "\n"
        )

        def build_result(text: Column) -> Column:
            n_bytes_removed = coalesce(
                octet_length("text") - octet_length(text), lit(0)
            ).cast("bigint")
            return struct(
                text.alias("text"),
                n_chunks_removed.alias("n_chunks_removed"),
                n_bytes_removed.alias("n_bytes_removed"),
            )

        return let(
            when(size(removed_indices) > 0, remaining_text).otherwise(col("text")),
            build_result,
        )

    repeated_positions = _seed_positions(lines, window, "lone", "spared")
    return let(
        flatten(
            transform(
                repeated_positions, lambda place: _seed_line_indices(place, window)
            )
        ),
        remove_lines,
    )


def _positions_or_empty(places: str) -> Column:
    return coalesce(places, array().cast("array<int>"))
