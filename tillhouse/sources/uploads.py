"""Uploads captured in two tables: one with a row per file and one with a row per line."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from posixpath import basename
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from tillhouse.operators.skew import salted_join
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.landing import PART_LINE_END, RECEIPTS_DIR, LandingZone
from tillhouse.sources.records import (
    FileValidationResult,
    CsvFormat,
    is_blank,
    parse_lines,
)
from tillhouse.sources.schemas import LANDING_FILES, LANDING_LINES, FeedSchemas
from tillhouse.sources.scratch import Scratch

UPLOAD_FORMAT = CsvFormat(line_end=PART_LINE_END)

# Spark pads part file numbers to five digits, so file names would sort incorrectly beyond this limit.
MAX_PARTS = 100_000

# Feeds whose names are not path-safe share one partition. Their receipts retain the original name.
_FEED_PARTITION_EXPR = r"if(feed rlike r'\A[\w-]{1,100}\z', feed, '.other')"


@dataclass(frozen=True)
class Uploads:
    """Metadata of uploaded files (name, feed and arrival time) and their numbered lines."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the uploads from a directory of extracts."""
        tables = SourceTables(spark, data_dir)
        return cls(tables[LANDING_FILES], tables[LANDING_LINES])

    def where(self, condition: Column) -> Self:
        """Filter the uploads by a condition on their file metadata."""
        return replace(self, files=self.files.where(condition))

    def of_feeds(self, *feeds: str) -> Self:
        return self.where(col("feed").isin(*feeds))

    def deliver(self, landing_path: str) -> LandingZone:
        """Publish the uploads to a landing zone as one new delivery of CSV files."""
        landing_zone = LandingZone(self.files.sparkSession, landing_path, UPLOAD_FORMAT)
        _publish_uploads(landing_zone, *self._assemble(landing_zone))
        return landing_zone

    def deliver_by_day(self, landing_zone: LandingZone) -> Iterator[LandingZone]:
        """Publish the uploads to a landing zone that uses UPLOAD_FORMAT, yielding after each arrival date."""
        dated_uploads = replace(
            self, files=self.files.withColumn("day", to_date("arrived_at"))
        )
        files_dir, receipts_dir = dated_uploads._assemble(landing_zone, "day")
        for day_partition in sorted(
            map(
                basename,
                filesystem.glob(
                    landing_zone.spark, f"{filesystem.escape(receipts_dir)}/day=*"
                ),
            )
        ):
            _publish_uploads(
                landing_zone,
                f"{files_dir}/{day_partition}",
                f"{receipts_dir}/{day_partition}",
            )
            yield landing_zone

    def check(
        self, feed_schemas: FeedSchemas, scratch: Scratch
    ) -> dict[str, FileValidationResult]:
        """Validate each feed's records without writing them to a landing zone, preserving the original line numbers."""
        lines_df = self.of_feeds(*feed_schemas)._record_lines(scratch)

        def validate_feed(feed: str) -> FileValidationResult:
            feed_lines_df = lines_df.where(col("feed") == feed).drop("feed")
            records_df = scratch.keep(
                parse_lines(feed_lines_df, feed_schemas[feed], UPLOAD_FORMAT)
            )
            counts_df = records_df.groupBy("file_id").agg(
                expr("count(*) as rows_parsed"), expr("count(reason) as errors_seen")
            )
            valid_df = records_df.where("reason is null")
            invalid_df = records_df.where("reason is not null")
            return FileValidationResult(
                self.of_feeds(feed).files, valid_df, invalid_df, counts_df
            )

        return dict(
            zip(
                feed_schemas,
                run_concurrently(
                    scratch.spark,
                    [partial(validate_feed, feed) for feed in feed_schemas],
                ),
            )
        )

    def _assemble(
        self, landing_zone: LandingZone, *partition_cols: str
    ) -> tuple[str, str]:
        """Write the files and receipts in one pass to two staging directories that loads ignore, and return the paths.

        Lines are evenly range-partitioned, so a large file is written in parallel as consecutive part files.
        """
        staging_dir = f"{landing_zone.path}/_incoming/{uuid4().hex}"
        files_dir = f"{staging_dir}/files"
        receipts_dir = f"{staging_dir}/{RECEIPTS_DIR}"
        partitions_df = self.files.selectExpr(
            *partition_cols, f"{_FEED_PARTITION_EXPR} as feed", "file_id"
        )
        num_partitions_args = (
            [MAX_PARTS]
            if get_shuffle_partitions(landing_zone.spark) > MAX_PARTS
            else []
        )
        # The writer preserves this sort order only if it starts with the partition columns and none is a constant.
        sorted_df = (
            salted_join(self.lines, partitions_df, "file_id")
            .repartitionByRange(*num_partitions_args, "file_id", "line_no")
            .sortWithinPartitions(*partitions_df.columns, "line_no")
        )
        writer = sorted_df.select(
            *partitions_df.columns, "line_text"
        ).write.partitionBy(partitions_df.columns)
        writes = [
            partial(writer.text, files_dir, compression="none", lineSep=PART_LINE_END),
            partial(self.files.write.partitionBy(partition_cols).parquet, receipts_dir),
        ]
        run_concurrently(landing_zone.spark, writes)
        return files_dir, receipts_dir

    def _record_lines(self, scratch: Scratch) -> DataFrame:
        """Return the non-header, non-blank lines with their original line_no, partitioned by feed to allow pruning."""
        headers_df = self.lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_no")
        )
        files_df = scratch.keep(
            self.files.select("file_id", "feed").join(headers_df, "file_id")
        )
        records_df = salted_join(self.lines, files_df, "file_id").where(
            expr("line_no > header_no") & ~is_blank()
        )
        return scratch.keep(
            records_df.select("file_id", "line_no", "line_text", "feed"),
            partition_by="feed",
        )


def _publish_uploads(
    landing_zone: LandingZone, files_dir: str, receipts_dir: str
) -> None:
    """Move the receipts into `files_dir` and publish it. The directory may not exist yet if all uploads were empty."""
    filesystem.make_directory(landing_zone.spark, files_dir)
    filesystem.rename(landing_zone.spark, receipts_dir, f"{files_dir}/{RECEIPTS_DIR}")
    landing_zone.receive(files_dir)
