"""Test every operator and stage against nulls, duplicate rows, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.helpers import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tillhouse.llm import (
    bpe,
    decontamination,
    line_chunks,
    near_duplicates,
    privacy,
    quality,
    repeats,
    sharding,
)
from tillhouse.llm.token_files import read_documents, write_token_files
from tillhouse.llm.url_rules import classify_urls, mine_rules
from tillhouse.sources.scratch import Scratch

CONFLICTING_COLUMNS = [
    "document",
    "group",
    "size",
    "count",
    "draw",
    "digest",
    "id",
    "both",
    "lone",
    "_own0",
    "_salt",
    "a.b `c`",
]
OUTPUT_COLUMNS = [
    "SHARD",
    "slot",
    "n_chunks_removed",
    "n_replaced",
    "verdict",
    "spans",
    "kept",
    "ids",
    "decoded",
]
PARAGRAPHS = "\n".join(random_text(seed, 30) for seed in range(6))

# The email address is synthetic.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[PARAGRAPHS + " to jo@example.org"] * 3,
    random_text(7),
    random_text(8),
    None,
]
IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 60, 60, None]


def shards(docs):
    return sharding.assign_slots(
        sharding.assign_shards(docs, 40, sharding.record_size(), col("text")),
        ["doc_id"],
    )


def url_verdicts(docs):
    return classify_urls(
        docs, mine_rules(docs.withColumn("unwanted", col("doc_id") > 1))
    )


def token_files(docs):
    path = Scratch(docs.sparkSession).path
    write_token_files(docs, path, 2)
    return read_documents(docs.sparkSession, path)


def leak_flags(docs):
    benchmark = docs.withColumnRenamed("doc_id", "item_id").where("length(text) < 2000")
    return decontamination.flag_contaminated(docs, benchmark)


COLUMN_ADDING_OPERATORS = {
    "shards": shards,
    "line chunks": line_chunks.remove_repeated_chunks,
    "surrogates": lambda docs: privacy.replace_personal_data(docs, "key"),
    "url verdicts": url_verdicts,
    "repeats": repeats.remove_repeats,
    "round trip": bpe.round_trip,
}
REPORTING_OPERATORS = {
    "near duplicates": near_duplicates.near_duplicate_groups,
    "token files": token_files,
    "quality": quality.judge_quality,
    "leak flags": leak_flags,
}
OPERATORS = COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, application):
    df = documents(application, TEXTS, IDS).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS}
    )
    df = df.selectExpr(
        "*",
        "concat('http://', text) as url",
        "string(null) as lang",
        "bigint(null) as n_chars",
    )
    return df if request.param == "odd" else Scratch(application).keep(df.limit(0))


@pytest.fixture(scope="module")
def results(application, docs, sample_dir):
    """Yield a future per operator and stage. They run concurrently, as such small jobs leave most cores idle."""

    def run_and_collect(name):
        df = (
            STAGES[name](application, docs, sample_dir)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return df.dtypes, df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_and_collect, name) for name in OPERATORS | STAGES}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row(docs, results, name):
    _, rows = results[name].result()
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        docs.select("doc_id")
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_passthrough_columns_and_overwrites_existing_output_columns(
    docs, results, name
):
    dtypes, rows = results[name].result()
    columns = [column for column, _ in dtypes]

    assert columns[: len(docs.columns)] == docs.columns
    assert len({column.lower() for column in columns}) == len(columns)
    assert all(
        {row[column] for column in CONFLICTING_COLUMNS} == {"mine"} for row in rows
    )
    assert all(any(row[column] != "mine" for column in OUTPUT_COLUMNS) for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_clean_documents_and_all_but_last_preserve_schema(
    docs, results, name
):
    dtypes, rows = results[name].result()
    assert sum(row.doc_id == 60 for row in rows) == docs.where("doc_id = 60").count()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert dtypes == docs.dtypes
        assert all(
            {row[column] for column in CONFLICTING_COLUMNS + OUTPUT_COLUMNS} == {"mine"}
            for row in rows
        )
