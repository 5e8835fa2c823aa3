import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tillhouse.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(seed, seed) for seed in range(40)),
    "so long " * 300_000,
    "last",
]


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_token_files_round_trip_documents_and_sequences(
    spark, as_if_large, tmp_path, library_ids, end_id, id_type
):
    shuffled = random.Random(1).sample(range(len(TEXTS)), len(TEXTS))
    doc_ids = [None if index == len(TEXTS) - 1 else 10 * index for index in shuffled]
    path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, [TEXTS[index] for index in shuffled], doc_ids),
        path,
        end_id,
        sequence_length=64,
    )

    expected = [[*library_ids(text), end_id] for text in TEXTS]
    actual = collect_by_doc_id(read_documents(spark, path), "start", "ids")
    assert [np.frombuffer(packed, "<u4").tolist() for _, packed in actual] == expected
    assert [start for start, _ in actual] == [0, *accumulate(map(len, expected[:-1]))]

    manifest = read_manifest(spark, path).orderBy("file").collect()
    stream = []
    assert len(manifest) > 1
    for entry in manifest:
        assert entry.first_token == len(stream)
        for sequence in TokenFile(f"{path}/{entry.file}"):
            assert (sequence["input_ids"].type, len(sequence["input_ids"])) == (
                id_type,
                64,
            )
            assert sequence["document_start"].true_count == len(sequence["doc_ids"])
            stream += (
                sequence["input_ids"]
                .filter(sequence["attention_mask"])
                .to_numpy()
                .tolist()
            )
    assert stream == [token for tokens in expected for token in tokens]


def test_reads_are_zero_copy_and_unaffected_by_failed_task_output(spark, tmp_path):
    # Simulate partial files left by a failed task attempt.
    for name in ("part-00000000.arrows", "part-00000099.arrows"):
        (tmp_path / name).write_bytes(b"cut short")
    docs = documents(spark, [random_text(1, 500)])
    write_token_files(docs, str(tmp_path), 2, sequence_length=32)
    assert collect_by_doc_id(
        read_documents(spark, str(tmp_path)), "doc_id", "start"
    ) == [(0, 0)]

    baseline_bytes = pa.total_allocated_bytes()
    last_sequence = TokenFile(str(tmp_path / "part-00000000.arrows"))[-1]
    assert (
        last_sequence["input_ids"].to_numpy(zero_copy_only=True)[
            last_sequence["attention_mask"].true_count - 1
        ]
        == 2
    )
    assert pa.total_allocated_bytes() <= baseline_bytes
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), 2)
