"""Typed Parquet extracts of the source systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import TableSpec

Tables = Mapping[TableSpec, DataFrame]


class SourceTables(dict[TableSpec, DataFrame]):
    """Lazily loaded source tables, each read from the file or directory `<data_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir

    def __missing__(self, spec: TableSpec) -> DataFrame:
        self[spec] = self.spark.read.schema(spec.ddl).parquet(
            f"{self.data_dir}/{spec.name}.parquet"
        )
        return self[spec]
