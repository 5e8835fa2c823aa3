"""Test the predefined queries on the sample corpus and the pipeline on synthetic cases."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.texts import documents, collect_by_doc_id, random_text, random_words
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield connection.sql


@pytest.fixture(scope="module")
def texts(sql):
    return [
        text or ""
        for (text,) in sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    ]


def packed(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.SITE_RULE_MATCHES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.quality_verdicts, queries.WORD_COUNTS_SQL),
    ],
    ids=["urls", "near duplicates", "quality"],
)
def test_query_matches_reference_sql(spark, sample_dir, sql, query, statement):
    expected = sql(statement)
    actual = query(spark, sample_dir)
    assert actual.columns[: len(expected.columns)] == expected.columns
    assert to_multiset(actual.select(*expected.columns)) == to_multiset(
        expected.fetchall()
    )


def test_shards_report_sizes_and_checksums(spark, sample_dir, texts):
    rows = collect_by_doc_id(
        queries.balanced_shards(spark, sample_dir),
        "size",
        "text_crc32",
        "law",
        "grown_shard",
        "shard",
    )
    encoded = map(str.encode, texts)
    assert [row[:4] for row in rows] == [
        (len(data) + 16, zlib.crc32(data), "bytes", None) for data in encoded
    ]
    assert {row[4] for row in rows} == set(range(40))


def test_repeated_bytes_match_brute_force(spark, sample_dir, texts):
    rows = collect_by_doc_id(
        queries.repeated_bytes(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = zip(
        map(str.encode, texts), brute_force.remove_repeated_substrings(texts, 200)
    )
    assert rows == [
        (len(data), len(data) - len(deduplicated), len(spans), sha256(deduplicated))
        for data, (spans, deduplicated) in expected
    ]


def test_stored_token_ids_match_reference_tokenizer(
    spark, sample_dir, texts, library_ids
):
    ids_per_doc = [[*library_ids(text), 2] for text in texts]
    rows = collect_by_doc_id(
        queries.stored_token_ids(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    )
    starts = accumulate(map(len, ids_per_doc), initial=0)
    assert rows == [
        (start, len(token_ids), zlib.crc32(packed(token_ids)))
        for start, token_ids in zip(starts, ids_per_doc)
    ]


def test_flags_exactly_the_documents_containing_benchmark_text(spark, sample_dir, sql):
    contaminated = sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    )
    flagged = (
        queries.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .select("doc_id")
    )
    assert (
        to_multiset(flagged) == to_multiset(contaminated.fetchall()) != to_multiset([])
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    clean = [
        "\n".join(random_text(f"{seed} {line}", 40) for line in range(4))
        for seed in range(30)
    ]
    footer = "\n".join(random_text(line, 4) for line in range(30))
    benchmark_text = random_text("item", 20)
    single_line = random_text("line", 200)
    cases = {
        "first footer": f"{random_text('a')}\n{footer}",
        "second footer": f"{random_text('b', 200)}\n{footer}",
        "original": single_line,
        "near copy": f"{single_line} and more",
        "exact copy": clean[0],
        "junk": " | ".join(random_words("junk", 150)),
        "short": "too short",
        "leak": f"{random_text('c')} {benchmark_text} {random_text('d')}",
    }
    docs = documents(spark, [*clean, *cases.values()]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path)),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    deduplicated = (
        corpus_pipeline.line_dedup(spark, docs, str(tmp_path))
        .where("doc_id = 31")
        .first()
    )
    assert (
        deduplicated.n_chars
        == len(deduplicated.text)
        < len(cases["second footer"]) - len(footer) / 2
    )
    expected_docs = enumerate(
        [*clean, cases["first footer"], deduplicated.text, single_line]
    )
    assert rows == [
        (
            doc_id,
            len(library_ids(text)),
            sha256(packed(library_ids(text))),
            sha256(text.encode()),
        )
        for doc_id, text in expected_docs
    ]
