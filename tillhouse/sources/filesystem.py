"""File and directory operations using the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

FileStatus = JavaObject


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that includes old files. By default Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "100000d")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_children(spark: SparkSession, pattern: str) -> Iterator[FileStatus]:
    """List the entries of directories matching a glob, sorted by name, excluding names that Spark's readers ignore."""
    file_system, hadoop_path = resolve_path(spark, f"{pattern}/[!_.]*")
    statuses = file_system.globStatus(hadoop_path) or []
    return (
        status
        for status in statuses
        if not status.getPath().getName().endswith("._COPYING_")
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> JavaObject:
    """Return the fully qualified Hadoop path, using Spark's default scheme if none is given."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target path must not already exist."""
    file_system, source_path = resolve_path(spark, source)
    if not file_system.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
