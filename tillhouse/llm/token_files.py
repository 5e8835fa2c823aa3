"""Read and write training token ids as Arrow stream files of fixed-length sequences.

Documents are tokenized in `doc_id` order, each followed by an end-of-document id, and packed into sequences. A
document may span sequences but not files; the last sequence of each file is padded. Each row has these columns:

    input_ids        fixed_size_list<uint16>   uint32 if the vocabulary needs it
    attention_mask   fixed_size_list<bool>     false for padding
    document_start   fixed_size_list<bool>     true at the first token of a document
    doc_ids          list<int64>               the documents that start in this sequence

Fixed-size lists have no offsets and the files are uncompressed, so a trainer can memory-map a file for zero-copy
access to any sequence. Each task writes one file under a unique temporary name and then renames it, so retries are
idempotent. The Parquet table `manifest` is committed last, and only the files it lists are part of the dataset.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.tasks import Batches, map_batches, iter_slice_ranges
from tillhouse.llm.vocabularies import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    ByteLevelVocabulary,
)
from tillhouse.sources import filesystem

SEQUENCE_LENGTH = 2048
MANIFEST_SCHEMA = "file string, documents bigint, sequences bigint, tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str = BYTE_BPE_FILE,
) -> None:
    """Tokenize documents with the `tokenizers` library and write them to a new directory accessible to PyArrow.

    Null or empty text is encoded as just `end_id`. Null document ids sort last, and ties are broken by a hash of the
    text. Rows are not deduplicated. Empty input produces no token files and an empty manifest.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "the sequence length must be positive, and the end id not negative"
        )
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(ByteLevelVocabulary(tokenizer_file))
    df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    write = partial(
        _write_file, _resolve_uri(spark, path), vocabulary, end_id, sequence_length
    )
    manifest = map_batches(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write,
        MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its counts and its global offsets `first_sequence` and `first_token`."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        filesystem.escape(f"{path}/manifest")
    )

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(Window.orderBy("file")) - col(col_name)

    return manifest.withColumns(
        {
            "first_sequence": sum_preceding("sequences"),
            "first_token": sum_preceding("tokens"),
        }
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with `doc_id`, `start` (its global token offset) and `ids`.

    `ids` includes the end-of-document id, and is packed as little-endian unsigned 32-bit integers.
    """
    files = read_manifest(spark, path).select("file", "first_token")
    partitioned = files.repartitionByRange(max(files.count(), 1), "file")
    return map_batches(
        partitioned,
        partial(_read_files, _resolve_uri(spark, path)),
        "doc_id bigint, start bigint, ids binary",
    )


class TokenFile:
    """Random access to the sequences of a local, memory-mapped file. Does not require a Spark session."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._starts = lengths_to_offsets(
            [len(batch) for batch in self._batches]
        ).tolist()

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of a sequence as zero-copy views of the file."""
        index = range(len(self))[index]
        batch_index = bisect_right(self._starts, index) - 1
        batch = self._batches[batch_index]
        return {
            name: batch[name][index - self._starts[batch_index]].values
            for name in batch.column_names
        }


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, with the scheme that Spark would use."""
    return filesystem.qualify_path(spark, path).toUri().toASCIIString()


def _write_file(
    uri: str, vocabulary: Broadcast, end_id: int, length: int, docs: Batches
) -> Batches:
    batches = _pack_sequences(docs, vocabulary.value, end_id, length)
    if (first_batch := next(batches, None)) is None:
        return
    arrow_fs, directory = fs.FileSystem.from_uri(uri)
    arrow_fs.create_dir(directory)
    file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
    temp_path = f"{directory}/.{file_name}.{uuid4().hex}"
    entry = {"file": file_name, "documents": 0, "sequences": 0, "tokens": 0}
    with arrow_fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["documents"] += len(batch["doc_ids"].values)
            entry["sequences"] += len(batch)
            entry["tokens"] += batch["attention_mask"].values.true_count
    arrow_fs.move(temp_path, f"{directory}/{file_name}")
    yield pa.RecordBatch.from_pylist([entry])


def _pack_sequences(
    docs: Batches, vocabulary: ByteLevelVocabulary, end_id: int, length: int
) -> Batches:
    """Yield batches of fixed-length sequences, buffering leftover tokens until more documents arrive."""
    dtype = np.uint16 if max(len(vocabulary.tokens) - 1, end_id) < 2**16 else np.uint32
    ids = np.empty(0, dtype)
    start_mask = np.empty(0, bool)
    doc_ids = pa.array([], pa.int64())
    for batch in docs:
        for start, end in iter_slice_ranges(batch["text"]):
            new_ids, offsets = vocabulary.encode(batch["text"][start:end])
            new_start_mask = np.zeros(len(new_ids) + end - start, bool)
            new_start_mask[offsets[:-1] + np.arange(end - start)] = True
            ids = np.concatenate(
                (ids, np.insert(new_ids.astype(dtype), offsets[1:], end_id))
            )
            start_mask = np.concatenate((start_mask, new_start_mask))
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][start:end]])
            if num_tokens := len(ids) - len(ids) % length:
                num_docs = np.count_nonzero(start_mask[:num_tokens])
                yield _build_sequence_batch(
                    ids[:num_tokens],
                    start_mask[:num_tokens],
                    doc_ids[:num_docs],
                    length,
                )
                ids = ids[num_tokens:]
                start_mask = start_mask[num_tokens:]
                doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, start_mask, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, start_mask: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    flat = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_start": start_mask,
    }
    padded = {
        name: np.pad(values, (0, -len(ids) % length)) for name, values in flat.items()
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(values, length)
        for name, values in padded.items()
    }
    doc_offsets = lengths_to_offsets(
        padded["document_start"].reshape(-1, length).sum(axis=1)
    )
    return pa.record_batch(
        columns
        | {"doc_ids": pa.ListArray.from_arrays(doc_offsets.astype(np.int32), doc_ids)}
    )


def _read_files(uri: str, files: Batches) -> Batches:
    arrow_fs, directory = fs.FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in files):
        with arrow_fs.open_input_stream(f"{directory}/{entry['file']}") as source:
            yield from _unpack_documents(
                pa.ipc.open_stream(source), entry["first_token"]
            )


def _unpack_documents(
    sequences: Iterator[pa.RecordBatch], token_offset: int
) -> Batches:
    """Split sequences back into documents, buffering the last one until the next starts or the file ends."""

    def build_document_batch(bounds: np.ndarray) -> pa.RecordBatch:
        packed = RaggedArray(ids, bounds).to_binary()
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(packed)],
                "start": token_offset + bounds[:-1],
                "ids": packed,
            }
        )

    ids, doc_ids = np.empty(0, TOKEN_ID_DTYPE), pa.array([], pa.int64())
    for batch in sequences:
        starts_in_batch = np.flatnonzero(
            batch["document_start"].values.to_numpy(zero_copy_only=False)
        )
        starts = np.union1d([0], len(ids) + starts_in_batch)
        unpadded_ids = batch["input_ids"].values.to_numpy()[
            : batch["attention_mask"].values.true_count
        ]
        ids, doc_ids = np.concatenate((ids, unpadded_ids)), pa.concat_arrays(
            [doc_ids, batch["doc_ids"].flatten()]
        )
        yield build_document_batch(starts)
        ids, doc_ids, token_offset = (
            ids[starts[-1] :],
            doc_ids[-1:],
            token_offset + starts[-1],
        )
    yield build_document_batch(np.array([0, len(ids)]))
