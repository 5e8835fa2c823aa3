import re
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, length

from tests.helpers import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tillhouse.llm import line_chunks
from tillhouse.llm.line_chunks import remove_repeated_chunks, split_into_chunks


def lines(seed, n_lines):
    return "\n".join(random_text(f"{seed} {i}", 5) for i in range(n_lines))


PASSAGE = lines("passage", 40)
TEXTS = [
    *(
        f"{lines(f'before {shift}', shift)}\n{PASSAGE}\n\n{lines(f'after {shift}', 3)}"
        for shift in range(1, 5)
    ),
    *[lines("copied", 7) + "\n"] * 3,
    "\n".join([lines("refrain", 15)] * 3),
    lines("alone", 9),
    *EDGE_CASE_TEXTS,
    "one",
]


def collect_chunks(spark, texts):
    return collect_by_doc_id(
        documents(spark, texts).withColumn("chunks", split_into_chunks(col("text"))),
        "chunks",
    )


def test_chunks_are_multiline_and_reconstruct_original_text(spark):
    for text, chunks in zip(TEXTS, collect_chunks(spark, TEXTS)):
        assert not chunks or "\n".join(chunks) == text
        assert all("\n" in chunk for chunk in chunks or [])


def test_chunk_boundaries_are_shift_resistant(spark):
    shared_chunks = set.intersection(*map(set, collect_chunks(spark, TEXTS[:4])))
    assert sum(chunk.count("\n") + 1 for chunk in shared_chunks) >= 28


def split_lines(text):
    return re.split(r"\n(?=[ \t\r]*+[^\n])", text or "")


def find_repeated_lines(texts, keep_first):
    """Return the indices of lines in duplicate passages for each text, by comparing line spans of every length."""
    occurrences = defaultdict(list)
    duplicate_lines = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        doc_lines = [line.split("\n")[0] for line in split_lines(text)]
        for start, line in enumerate(doc_lines):
            for end in range(
                start + (1 if len(line.encode()) >= 100 else 2), len(doc_lines) + 1
            ):
                occurrences[tuple(doc_lines[start:end])].append(
                    (doc_id, range(start, end))
                )
    for matches in occurrences.values():
        for doc_id, span in matches[1:] if keep_first or len(matches) == 1 else matches:
            duplicate_lines[doc_id].update(span)
    return duplicate_lines


def test_fully_removes_short_duplicate_passage_in_any_context(spark):
    texts, expected = [], []
    for count in (1, 2, 3, 4, 5, 6, 8):
        for trial in range(100):
            passage = "\n".join(
                random_text(f"{count} {trial} {line}", 50 // count + 1)
                for line in range(count)
            )
            for copy in range(2):
                before, after = (
                    lines(f"{side} {count} {trial} {copy}", 1 + (trial + copy) % 4)
                    for side in "ab"
                )
                texts.append(
                    f"{before}\n{passage}\n" + "\n" * (copy * trial % 2) + after
                )
                expected.append(f"{before}\n{after}" if copy else texts[-1])
    assert (
        collect_by_doc_id(remove_repeated_chunks(documents(spark, texts)), "text")
        == expected
    )


def test_removes_single_duplicate_line_only_if_long(spark):
    with_heading = [
        f"{random_text(seed)}\nSummary\n{random_text(seed + 2)}" for seed in range(2)
    ]
    long_lines = [" ".join("a" * 51), "你好世界" * 20]
    assert collect_by_doc_id(
        remove_repeated_chunks(documents(spark, with_heading + long_lines * 2)), "text"
    ) == [*with_heading, *long_lines, "", ""]


@pytest.mark.parametrize(("keep_first", "colliding"), [(True, False), (False, True)])
def test_removes_exactly_the_byte_identical_chunks(
    spark, monkeypatch, keep_first, colliding
):
    if colliding:
        monkeypatch.setattr(line_chunks, "fingerprint", lambda chunk: length(chunk) % 7)
    expected = []
    for text, chunks, duplicates in zip(
        TEXTS, collect_chunks(spark, TEXTS), find_repeated_lines(TEXTS, keep_first)
    ):
        boundaries = set(accumulate(len(split_lines(chunk)) for chunk in chunks or []))
        n_chunks_removed = sum(
            i in boundaries or i - 1 not in duplicates for i in duplicates
        )
        remaining = (
            "\n".join(
                line for i, line in enumerate(split_lines(text)) if i not in duplicates
            )
            if duplicates
            else text
        )
        expected.append(
            (
                remaining,
                n_chunks_removed,
                len((text or "").encode()) - len((remaining or "").encode()),
            )
        )

    deduped = remove_repeated_chunks(documents(spark, TEXTS), keep_first=keep_first)
    assert (
        collect_by_doc_id(deduped, "text", "n_chunks_removed", "n_bytes_removed")
        == expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    deduped = remove_repeated_chunks(
        documents(spark, [PASSAGE] * 4, ids=[None, 5, 5, 6])
    )
    assert collect_by_doc_id(deduped, "text") == [PASSAGE, PASSAGE, "", ""]


def test_deduplicates_text_with_many_lines_in_linear_time(spark):
    half = "\n".join(map(str, range(60_000)))
    (text,) = collect_by_doc_id(
        remove_repeated_chunks(documents(spark, [f"{half}\n{half}"])), "text"
    )
    assert text.startswith(half) and len(text) < len(half) + 200


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark, as_if_large, sample_dir):
    deduped = remove_repeated_chunks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped.collect()
    final_plan = get_physical_plan(deduped).split("== Initial Plan ==")[0]

    assert re.search(r"ReusedExchange \[document#\d+, first#", final_plan)
    assert "hashpartitioning(cast(" not in final_plan
    assert not re.search(r"Exchange .*\n(.* Project .*\n)?.* SortMergeJoin", final_plan)
    assert not re.search("Python|Pandas|Arrow", final_plan)
