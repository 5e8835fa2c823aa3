"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique subdirectory of the checkpoint directory, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{get_checkpoint_dir(spark)}/tillhouse-{uuid4().hex}"
        self._file_system, self._folder = filesystem.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` and read it back to truncate its lineage and give the optimizer accurate size statistics."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(filesystem.escape(path))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.cancelDeleteOnExit(self._folder)
        self._file_system.delete(self._folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store the result until the application exits."""
    return Scratch(df.sparkSession).keep(df)
