"""Tables stored as directories of numbered Parquet batches.

Each write goes to a new directory, `<table>/<number>-<attempt>-<kind>`, and is committed once Spark writes its
`_SUCCESS` marker. As a result, a failed write has no effect, a table can be replaced by a query that reads it, and
rewriting a batch number supersedes the previous attempt instead of duplicating its rows. Files are never overwritten
or deleted. Each table supports only one writer at a time.
"""

import json
import logging
import re
import time
from collections.abc import Sequence
from posixpath import basename
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from tillhouse.functions.values import sql_literal
from tillhouse.sources import filesystem, views
from tillhouse.sources.buckets import estimate_bucket_count, write_buckets
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.scratch import Scratch

REPLACE = "replace"
APPEND = "append"
NO_BATCH = -1

_log = logging.getLogger(__name__)

_COMMITTED_BATCH_PATTERN = re.compile(
    r"(.*/(\d+)-(\d+)-([a-z]+)(?:-(\d+)buckets)?(?:\.(\w+))?)/_SUCCESS"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Batch(NamedTuple):
    """A committed write. `kind` defines how it combines with earlier batches, and `label` identifies it on retry."""

    number: int
    attempt: int
    kind: str
    path: str
    buckets: int
    label: str


def get_batches_from_last(batches: Sequence[Batch], *kinds: str) -> list[Batch]:
    """Return the batches starting at the last one whose kind is in `kinds`, or all batches if none matches."""
    start = max(
        (index for index, batch in enumerate(batches) if batch.kind in kinds), default=0
    )
    return list(batches[start:])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    select_list = ", ".join(
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in fields
    )
    return spark.sql(f"select {select_list} where false")


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, matching values by position and casting them to the column types."""
    if not rows:
        return create_empty_df(spark, spec.ddl)
    values_sql = ", ".join(
        "("
        + ", ".join(
            sql_literal(value, field.type)
            for value, field in zip(row, spec.fields, strict=True)
        )
        + ")"
        for row in rows
    )
    return spark.sql(f"values {values_sql}").toDF(*spec.columns)


def create_local_df(spark: SparkSession, ddl: str, rows: Sequence[Row]) -> DataFrame:
    """Create a DataFrame from driver-side rows of strings and numbers.

    Unlike `createDataFrame`, this does not start a Python worker.
    """
    rows_json = lit(json.dumps([row.asDict() for row in rows]))
    return spark.sql("select 1").select(
        inline(from_json(rows_json, f"array<struct<{ddl}>>"))
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Match columns by name and cast them to the schema's types. Missing columns are filled with nulls."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_cols = {column.lower() for column in df.columns}
    if unknown_cols := input_cols - {field.name.lower() for field in fields}:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")
    source_exprs = [
        f"`{field.name}`" if field.name.lower() in input_cols else "null"
        for field in fields
    ]
    return df.selectExpr(
        *(
            f"cast({expr} as {field.dataType.simpleString()}) as `{field.name}`"
            for expr, field in zip(source_exprs, fields)
        )
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after filtering a large scan to avoid writing one small file per task."""
    return df.hint("rebalance")


class Table:
    """A table that supports replace and append. With a declared schema, it reads as empty before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[Batch]:
        """Return the latest committed attempt of each batch, oldest batch first."""
        markers = filesystem.glob(
            self.spark, f"{filesystem.escape(self.path)}/*/_SUCCESS"
        )
        parsed_markers = (
            match.groups("")
            for marker in markers
            if (match := _COMMITTED_BATCH_PATTERN.fullmatch(marker))
        )
        committed_batches = sorted(
            Batch(
                int(batch_id), int(attempt), kind, path, int(bucket_count or 0), label
            )
            for path, batch_id, attempt, kind, bucket_count, label in parsed_markers
        )
        return list({batch.number: batch for batch in committed_batches}.values())

    def last_batch(self) -> int:
        """Return the latest committed batch number, or NO_BATCH if there is none."""
        return max((batch.number for batch in self.batches()), default=NO_BATCH)

    def read(self, after: int = NO_BATCH, through: int | None = None) -> DataFrame:
        """Read the table, optionally as of batch `through` and limited to rows added after batch `after`."""
        batches = [
            batch
            for batch in self.batches()
            if through is None or batch.number <= through
        ]
        if self.schema is None and batches:
            self.schema = self.scan(batches[-1:]).schema
        return self.scan(
            [
                batch
                for batch in get_batches_from_last(batches, REPLACE)
                if batch.number > after
            ]
        )

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read exactly the given batches using this table's schema."""
        if batches:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*(filesystem.escape(batch.path) for batch in batches))
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return create_empty_df(self.spark, self.schema)

    def replace(self, rows: DataFrame, batch: int | None = None) -> int:
        """Replace the table's data and schema with those of `rows`."""
        batch_id = self.write(rows, REPLACE, batch)
        self.schema = rows.schema
        return batch_id

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append rows, matching columns by name. Idempotent for a given `batch` number."""
        return self.write(
            conform_to_schema(rows, self.schema or self.read().schema), APPEND, batch
        )

    def follow(self, source: "Table") -> None:
        """Incrementally copy this table's columns from `source`, with a full refresh if the source was replaced."""
        last_synced_id = self.last_batch()
        if new_batches := get_batches_from_last(
            [batch for batch in source.batches() if batch.number > last_synced_id],
            REPLACE,
        ):
            self.write(
                self.scan(new_batches), new_batches[0].kind, new_batches[-1].number
            )

    def write(
        self,
        rows: DataFrame,
        kind: str,
        batch: int | None = None,
        label: str = "",
        bucketed: bool = False,
    ) -> int:
        """Write rows as the given batch (the next one by default) and return its number.

        With `bucketed`, the output is bucketed by its first column.
        """
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label has only letters, digits and underscores, unlike {label!r}"
            )
        batch_id = self.last_batch() + 1 if batch is None else batch
        attempt_paths = filesystem.glob(
            self.spark, f"{filesystem.escape(self.path)}/{batch_id:06d}-*-*"
        )
        attempt = (
            max(
                (int(basename(path).split("-")[1]) for path in attempt_paths), default=0
            )
            + 1
        )
        bucket_count = estimate_bucket_count(rows) if bucketed else 0
        suffix = (f"-{bucket_count}buckets" if bucketed else "") + (
            f".{label}" if label else ""
        )
        path = f"{self.path}/{batch_id:06d}-{attempt}-{kind}{suffix}"
        start_time = time.monotonic()
        if bucketed:
            write_buckets(rows, path, bucket_count, **_SUCCESS_MARKER_OPTIONS)
        else:
            rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
        if (
            bucketed
            and next(
                filesystem.list_children(self.spark, filesystem.escape(path)), None
            )
            is None
        ):
            # For empty input, only a non-bucketed write produces a file from which the schema can be read.
            return self.write(rows.limit(0), kind, batch_id, label)
        _log.info("stored %s in %.1f s", path, time.monotonic() - start_time)
        views.refresh_dependent_views(self.spark, self.path)
        return batch_id


class Warehouse:
    """A directory of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse on shared storage that is deleted when the application exits."""
        return cls(spark, Scratch(spark).path)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", schema)

    def table_names(self) -> list[str]:
        """List the tables with committed batches, including those in a subdirectory such as `reports/`."""
        names = set()
        for depth in (1, 2):
            markers = filesystem.glob(
                self.spark,
                f"{filesystem.escape(self.path)}{'/[!_]*' * depth}/*-*-*/_SUCCESS",
            )
            names.update(
                "/".join(marker.split("/")[-2 - depth : -2]) for marker in markers
            )
        return sorted(names)

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table from `spec`, replacing any existing one."""
        table = self.table(spec.name)
        table.replace(create_empty_df(self.spark, spec.ddl))
        return table

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table from a query, and return the stored rows."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read a non-versioned table."""
        return self.table(name).read()
