"""Run Arrow code in Spark tasks on small slices, so memory usage is independent of partition size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tillhouse
from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import Scratch

SLICE_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column, which must not contain nulls."""
    _distribute_package(spark.sparkContext)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in iter_slice_ranges(texts):
                yield func(texts[start:end])

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from duplicating it in downstream filters.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` after distributing this package to the executors."""
    _distribute_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key_column: str,
    payload_column: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and call `func(batch, group_offsets)` on batches of complete groups.

    Unlike `applyInArrow`, this processes thousands of small groups per call. Batches are sized by the bytes in
    `payload_column`. Each group is held in memory, so the caller must bound its size.
    """

    def process_complete_groups(batch: pa.RecordBatch) -> Batches:
        is_group_start = run_start_mask(batch[key_column].to_numpy())
        for start, end in iter_slice_ranges(
            batch[payload_column], np.flatnonzero(is_group_start)
        ):
            yield func(
                batch[start:end],
                np.append(np.flatnonzero(is_group_start[start:end]), end - start),
            )

    def process_batches(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key_column].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            yield from process_complete_groups(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from process_complete_groups(batch)

    return map_batches(
        df.repartition(key_column).sortWithinPartitions(key_column),
        process_batches,
        schema,
    )


def iter_slice_ranges(
    strings: pa.Array, split_points: np.ndarray | None = None, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about `size` bytes each. If `split_points` is given, ranges start only at those rows."""
    split_points = np.arange(len(strings)) if split_points is None else split_points
    byte_offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())[
        split_points
    ]
    return pairwise(
        [*split_points[run_start_mask(byte_offsets // size)].tolist(), len(strings)]
    )


@cache
def _distribute_package(context: SparkContext) -> None:
    """Distribute this package to the executors once per application, so it doesn't need to be installed on them."""
    spark = SparkSession.active()
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from a --py-files archive, which Spark already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    file_system, path = filesystem.resolve_path(
        spark, f"{Scratch(spark).path}/{uuid4().hex}.zip"
    )
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    context.addPyFile(file_system.makeQualified(path).toUri().toString())
