"""Shared helpers for corpus operators: document keys, passthrough columns and materialization of intermediate steps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tillhouse.sources.scratch import Scratch

# Each Arrow batch sent to Python is held in several copies, all outside the executor's heap.
BATCH_BYTES = 2**21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return `text` as valid UTF-8, treating null as an empty string."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `text`, for matching duplicates without shuffling the text itself."""
    return unhex(sha2(text_or_empty(), 256))


def document_key() -> Column:
    """Return a non-null join key. Rows with equal `doc_id` and `text` (null-safe) are treated as one document.

    The type is explicit because keys that differ even in nullability get cast, which causes an extra shuffle.
    """
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("document")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Catalyst would otherwise recompute it per lambda call."""
    return transform(array(value), lambda x: body(x))[0]


class PassthroughColumns:
    """Temporarily renames the caller's columns so they cannot collide with an operator's intermediate columns.

    `rows` is the input DataFrame with all columns except `used_columns` renamed to internal aliases.
    """

    def __init__(self, rows: DataFrame, *used_columns: str):
        self._names = rows.columns
        self._private = [
            name.lower() if name.lower() in used_columns else f"_own{i}"
            for i, name in enumerate(rows.columns)
        ]
        self.rows = rows.toDF(*self._private)

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original columns and append `results`. A result replaces any column with the same name."""
        columns = [
            results.pop(name.lower(), col(alias)).alias(name)
            for name, alias in zip(self._names, self._private)
        ]
        return rows.select(
            *columns, *(result.alias(name) for name, result in results.items())
        )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in the `document` column of `excluded`."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.rows.select("*", document_key())
    return passthrough.restore(
        keyed_docs.join(excluded.select("document"), "document", "left_anti")
    )


class StepMaterializer(Scratch):
    """Materializes the steps of a long job, deleting each step's shuffle files afterwards to limit disk usage.

    While a step runs, Arrow batches sent to Python are capped at about BATCH_BYTES. Larger rows are not split.
    """

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        with (
            _override_conf(self.spark, _SHUFFLE_CLEANUP_CONF, "true"),
            _override_conf(self.spark, _MAX_BATCH_BYTES_CONF, str(BATCH_BYTES)),
        ):
            return super().keep(rows, partition_by)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage for the lifetime of the application."""
    return StepMaterializer(rows.sparkSession).keep(rows)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. Only the caller that changed it restores it, so threads can't leak the value."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
