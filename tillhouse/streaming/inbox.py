"""The staged sales inbox and shared helpers for running streaming tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.sources import filesystem
from tillhouse.sources.schemas import SALES_STAGING
from tillhouse.sources.tables import Warehouse


class Inbox:
    """An append-only directory of Parquet files containing staged sales.

    A backlog is read in micro-batches of about `batch_bytes`, so a failure late in a long run replays only one batch.
    """

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = 2**40):
        self.spark = spark
        self.path = path
        self.batch_bytes = batch_bytes

    def deliver(self, staged_df: DataFrame) -> None:
        """Append staged sales to the inbox, as an upstream producer would."""
        staged_df.select(*SALES_STAGING.columns).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Return the staged sales as a streaming DataFrame with their declared schema."""
        filesystem.make_directory(self.spark, self.path)
        reader = filesystem.create_file_stream_reader(
            self.spark, SALES_STAGING.ddl
        ).option("maxBytesPerTrigger", self.batch_bytes)
        return reader.parquet(self.path)


def filter_new_records(staged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the staged rows by staging_id and drop those already in `existing_df`."""
    return staged_df.dropDuplicates(["staging_id"]).join(
        existing_df, "staging_id", "left_anti"
    )


def filter_to_staging_id_range(
    existing_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Filter `existing_df` to the staging_id range of `staged_df`, so that files outside the range are skipped."""
    min_id, max_id = staged_df.agg(F.min("staging_id"), F.max("staging_id")).first()
    return existing_df.where(col("staging_id").between(min_id, max_id))


def get_batch_label(spark: SparkSession, batch_id: int) -> str:
    """Return a label for the current `process_available_batches` micro-batch that is stable across replays.

    The label includes the query ID stored in the checkpoint, because batch IDs restart at 0 with a new checkpoint.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId').replace('-', '')}_{batch_id}"


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    task_name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass all data that has arrived since the task's last run to `batch_handler`, then stop.

    Progress is committed to `checkpoints/<task_name>` only after the handler returns. A micro-batch may therefore be
    replayed with the same ID, so the handler must be idempotent. It isn't called if there is no new data.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.path}/checkpoints/{task_name}"
    )
    writer.foreachBatch(batch_handler).trigger(
        availableNow=True
    ).start().awaitTermination()
