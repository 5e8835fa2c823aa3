"""The landing zone for incoming CSV files.

    <landing>/<delivery>/feed=<feed>/<name>.csv        a single-part file; its modification time is its arrival time
    <landing>/<delivery>/feed=<feed>/file_id=<id>/...  a multipart upload, with parts ordered by name
    <landing>/<delivery>/receipts/                     the file names and arrival times of the multipart uploads

Delivery directories can have any name. Single-part files are identified by their relative path, so the landing zone can
be moved or copied. Files of any size are read in parallel splits, and their valid records are never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    expr,
    lit,
    regexp_extract,
    row_number,
    split,
    struct,
    when,
)

from tillhouse.operators.skew import is_broadcastable
from tillhouse.sources import filesystem
from tillhouse.sources.records import (
    FileValidationResult,
    CsvFormat,
    is_blank,
    parse_lines,
)
from tillhouse.sources.schemas import LANDING_FILES, TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import create_empty_df, create_local_df

RECEIPTS_DIR = "receipts"
PART_LINE_END = "\r\n"

# Inventory columns that hold a file's storage location.
LOCATION_COLUMNS = ("path", "first_part")

# Broadcast threshold multiplier for the split offsets table, since the alternative is to shuffle every line.
SPLITS_ALLOWANCE = 8

_SPLIT_KEY_COLUMNS = ["file_id", "part", "split_start"]
_ERROR_COLUMNS = ("reason", "column_name", "line_text")

# Captures a file's path relative to the landing zone. The path is URI-encoded, so it contains no spaces.
_RELATIVE_PATH_PATTERN = r".*/([^/]+/feed=[^/]+/.+)"

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_PARTITION_ROW_INDEX_EXPR = f"monotonically_increasing_id() & {2**33 - 1}"


class LandingZone:
    """A directory of deliveries whose files share a CSV format."""

    def __init__(
        self, spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.csv_format = csv_format

    @property
    def exists(self) -> bool:
        return bool(filesystem.glob(self.spark, filesystem.escape(self.path)))

    def receive(self, delivery: str) -> None:
        """Move a completed delivery into the landing zone under a unique name, using a single rename for atomicity."""
        filesystem.rename(self.spark, delivery, f"{self.path}/delivery-{uuid4().hex}")

    def inventory(self, feed: str | None = None) -> DataFrame:
        """List all landed files, including empty ones: file_id, file_name, feed, arrived_at, size_bytes and is_repeat.

        `is_repeat` is true if the feed already received a file with that name. `LOCATION_COLUMNS` are used by `check`.
        """
        receipts_df = (
            self._receipts()
            if feed is None
            else self._receipts().where(col("feed") == feed)
        )
        schema = (
            "path string, first_part string, listed_bytes bigint, modified_ms bigint"
        )
        listing_df = create_local_df(
            self.spark, schema, list(self._list(self._folders(feed or "*")))
        )
        listing_df = listing_df.withColumn("file_id", _extract_file_id("first_part"))
        modified_at_expr = (
            "timestampadd(millisecond, modified_ms, timestamp_ntz '1970-01-01')"
        )
        # Part files terminate every line, including the last. That final terminator was not in the original upload.
        added_bytes_expr = f"if(file_name is null, 0, {len(PART_LINE_END)})"
        # With one row per file, the data is as small as the listing above, so use one partition to avoid three shuffles.
        joined_df = (
            receipts_df.coalesce(1)
            .join(listing_df.coalesce(1), "file_id", "full")
            .coalesce(1)
        )
        files_df = joined_df.selectExpr(
            "file_id",
            "coalesce(file_name, regexp_extract(path, '.*/feed=[^/]+/(.+)')) as file_name",
            "coalesce(feed, regexp_extract(path, '.*/feed=([^/]+)/')) as feed",
            f"coalesce(arrived_at, {modified_at_expr}) as arrived_at",
            f"coalesce(listed_bytes - {added_bytes_expr}, 0) as size_bytes",
            *LOCATION_COLUMNS,
        )
        file_name_window = Window.partitionBy("feed", "file_name").orderBy(
            "arrived_at", "file_id"
        )
        return files_df.withColumn("is_repeat", row_number().over(file_name_window) > 1)

    def line_stream(self, feed: str) -> DataFrame:
        """Read a feed's files as a stream of lines. Deliveries must appear atomically, for example via a rename."""
        reader = filesystem.create_file_stream_reader(
            _create_task_per_split_session(self.spark), "value string"
        )
        return _add_line_location(
            reader.text(
                self._folders(feed),
                lineSep=self.csv_format.line_end,
                recursiveFileLookup=True,
            )
        )

    def scan(self, feed: str, spec: TableSpec) -> DataFrame:
        """Read all of a feed's valid records with their file_id, in one pass with no materialization or shuffle."""
        files = list(self._list(self._folders(feed)))
        records_df = parse_lines(
            self._marked(self._lines(files), files).where("is_record"),
            spec,
            self.csv_format,
        )
        return records_df.where("reason is null").select("file_id", *spec.columns)

    def check(
        self,
        files_df: DataFrame,
        spec: TableSpec,
        scratch: Scratch,
        lines_df: DataFrame | None = None,
    ) -> FileValidationResult:
        """Parse the given inventory files into valid and invalid records, each with its file_id and line_no.

        A task reads one split and cannot know how many lines precede it, so a first pass counts the lines per split and
        materializes the invalid records. Valid records are re-read on use. `lines_df` may be a micro-batch from
        `line_stream`.
        """
        locations = files_df.select(*LOCATION_COLUMNS).dropna().collect()
        lines_df = self._marked(
            (
                self._lines(locations)
                if lines_df is None
                else _rebind_to_session(self.spark, lines_df)
            ),
            locations,
        )
        error_col = when(
            expr("is_record and reason is not null"),
            struct("line_in_split", *_ERROR_COLUMNS),
        ).alias("fault")
        split_stats = parse_lines(lines_df, spec, self.csv_format).groupBy(
            *_SPLIT_KEY_COLUMNS, error_col
        )
        split_stats = scratch.keep(
            split_stats.agg(
                expr("count(*) as lines"), expr("count_if(is_record) as records")
            )
        )

        splits_df = scratch.keep(
            _compute_split_offsets(split_stats.join(files_df, "file_id", "left_semi"))
        )
        offsets_df = splits_df.select(*_SPLIT_KEY_COLUMNS, "lines_before")
        if is_broadcastable(offsets_df, SPLITS_ALLOWANCE):
            offsets_df = broadcast(offsets_df)

        def add_line_numbers(df: DataFrame, *columns: str) -> DataFrame:
            line_no = expr("lines_before + line_in_split + 1 as line_no")
            return df.join(offsets_df, _SPLIT_KEY_COLUMNS).select(
                "file_id", line_no, *columns
            )

        records_df = parse_lines(
            add_line_numbers(lines_df.where("is_record"), "line_text"),
            spec,
            self.csv_format,
        )
        invalid_df = add_line_numbers(
            split_stats.dropna(subset="fault").select(*_SPLIT_KEY_COLUMNS, "fault.*"),
            *_ERROR_COLUMNS,
        )
        counts_df = splits_df.where("lines_before = 0").select(
            "file_id", "rows_parsed", "errors_seen"
        )
        return FileValidationResult(
            files_df, records_df.where("reason is null"), invalid_df, counts_df
        )

    def _lines(self, files: Sequence[Row]) -> DataFrame:
        """Read the lines of the given files without opening any others."""
        if not files:
            return create_empty_df(
                self.spark,
                "file_id bigint, part string, split_start bigint, line_text string",
            )
        reader = _create_task_per_split_session(self.spark).read
        paths = [filesystem.escape(file.path) for file in files]
        text_df = reader.text(
            paths, lineSep=self.csv_format.line_end, recursiveFileLookup=True
        )
        return _rebind_to_session(self.spark, _add_line_location(text_df))

    def _marked(self, lines_df: DataFrame, files: Sequence[Row]) -> DataFrame:
        """Add `line_in_split` and an `is_record` flag that is false for blank lines and file headers."""
        first_parts = (
            [file.first_part for file in files] if self.csv_format.has_header else []
        )
        in_first_part = array_contains(
            split(lit(" ".join(first_parts)), " "), col("part")
        )
        is_header = expr("split_start = 0 and line_in_split = 0") & in_first_part
        return lines_df.withColumn(
            "line_in_split", expr(_PARTITION_ROW_INDEX_EXPR)
        ).withColumn("is_record", ~is_blank() & ~is_header)

    def _list(self, dir_pattern: str) -> Iterator[Row]:
        """Recursively yield one row per file, treating a multipart upload as a single file."""
        for status in filesystem.list_children(self.spark, dir_pattern):
            path = status.getPath().toString()
            if status.isFile():
                yield _build_listing_row(path, status, status.getLen())
            elif re.search(r"/file_id=-?\d+$", path):
                non_empty_parts = (
                    part
                    for part in filesystem.list_children(
                        self.spark, filesystem.escape(path)
                    )
                    if part.getLen()
                )
                if (first_part := next(non_empty_parts, None)) is not None:
                    yield _build_listing_row(
                        path, first_part, filesystem.get_total_bytes(self.spark, path)
                    )
            else:
                yield from self._list(filesystem.escape(path))

    def _folders(self, feed: str) -> str:
        return f"{filesystem.escape(self.path)}/*/feed={feed}"

    def _receipts(self) -> DataFrame:
        receipt_dirs = filesystem.glob(
            self.spark, f"{filesystem.escape(self.path)}/*/{RECEIPTS_DIR}"
        )
        if not receipt_dirs:
            return create_empty_df(self.spark, LANDING_FILES.ddl)
        return self.spark.read.schema(LANDING_FILES.ddl).parquet(
            *map(filesystem.escape, receipt_dirs)
        )


def _build_listing_row(
    path: str, first_part: filesystem.FileStatus, size_bytes: int
) -> Row:
    relative_path = re.fullmatch(
        _RELATIVE_PATH_PATTERN, first_part.getPath().toUri().toString()
    )[1]
    return Row(
        path=path,
        first_part=relative_path,
        listed_bytes=size_bytes,
        modified_ms=first_part.getModificationTime(),
    )


def _extract_file_id(path_col: str) -> Column:
    return expr(
        f"coalesce(try_cast(regexp_extract({path_col}, '/file_id=([^/]+)/[^/]+$') as bigint), xxhash64({path_col}))"
    )


def _create_task_per_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session to scan one split per task, so that a task's n-th row is its split's n-th line.

    Split boundaries are also independent of the executor count, so they stay the same across passes over a file.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`. Its scan keeps the original session's settings."""
    return create_empty_df(spark, df.schema).union(df)


def _add_line_location(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        regexp_extract("_metadata.file_path", _RELATIVE_PATH_PATTERN, 1).alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    return lines_df.select(_extract_file_id("part").alias("file_id"), "*")


def _compute_split_offsets(split_stats_df: DataFrame) -> DataFrame:
    """Return one row per split, with its line offset in the file and the file's total record and error counts."""
    splits_df = split_stats_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        expr("sum(lines) as lines"),
        expr("sum(records) as records"),
        expr("count(fault) as faults"),
    )
    return splits_df.selectExpr(
        *_SPLIT_KEY_COLUMNS,
        "sum(lines) over (partition by file_id order by part, split_start) - lines as lines_before",
        "sum(records) over (partition by file_id) as rows_parsed",
        "sum(faults) over (partition by file_id) as errors_seen",
    )
