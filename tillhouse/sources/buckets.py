"""Read and write bucketed Parquet directories, which can be joined on the bucket column without a shuffle.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an external table while
it is written or opened. Dropping an external table keeps its files, so no persistent metastore is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.values import text_literal
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem

TARGET_BUCKET_BYTES = 2**27


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count from the data size and default parallelism, capped at the shuffle partition count."""
    spark = rows.sparkSession
    desired_buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // TARGET_BUCKET_BYTES,
    )
    return min(desired_buckets, get_shuffle_partitions(spark))


def write_buckets(rows: DataFrame, path: str, num_buckets: int, **options: str) -> None:
    """Write the rows bucketed and sorted by the first column, with one file per bucket."""
    bucket_col = rows.columns[0]
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = (
            rows.repartition(num_buckets, bucket_col)
            .write.bucketBy(num_buckets, bucket_col)
            .sortBy(bucket_col)
        )
        # Spark opens the path after writing, and would otherwise treat any brackets or braces in it as a glob pattern.
        writer.option("__globPaths__", "false")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=filesystem.qualify_path(rows.sparkSession, path).toString(),
            **options,
        )


def read_buckets(
    spark: SparkSession, path: str, schema_ddl: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`. The schema and bucket count must match those used to write it."""
    bucket_clause = f"clustered by ({schema_ddl.split()[0]}) into {num_buckets} buckets"
    location = text_literal(filesystem.escape(path))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema_ddl}) using parquet {bucket_clause} location {location}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
