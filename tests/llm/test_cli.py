"""Test the CLI on a corpus with one case per command. The email address, key and URLs are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.texts import documents, collect_by_doc_id, random_text
from tillhouse.llm import cli
from tillhouse.llm.token_files import read_documents
from tillhouse.llm.vocabularies import pack_ids

LINES = "\n".join(random_text(seed, 30) for seed in range(4))
BENCHMARK_ITEM = random_text("item", 20)
TEXTS = [
    LINES,
    LINES,
    f"{random_text(7)} {BENCHMARK_ITEM}",
    f"{random_text(8)} jo@example.org",
    "too short",
]
URLS = ["http://example.com/bets", *["http://example.com/maps"] * 4]


@pytest.fixture(scope="module")
def folder(application, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")
    documents(application, TEXTS, url=URLS).write.parquet(f"{base_dir}/raw")
    documents(application, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{base_dir}/items"
    )
    urls = [f"{url}/{i}" for i in range(6) for url in URLS[:2]]
    documents(application, urls, url=urls, unwanted=[True, False] * 6).write.parquet(
        f"{base_dir}/labelled"
    )
    (base_dir / "key").write_text("key for the test\n")
    return base_dir


@pytest.fixture(scope="module")
def written(folder):
    """Yield a lookup from command to output directory. Commands run concurrently, as each leaves most cores idle."""
    options = {
        "dedup-near": [],
        "filter-urls": ["--labelled", f"{folder}/labelled"],
        "replace-pii": ["--key-file", f"{folder}/key"],
        "dedup-strings": [],
        "filter-quality": [],
        "dedup-lines": ["--every-copy"],
        "decontaminate": ["--benchmark", f"{folder}/items"],
        "shard": ["--shards", "2"],
        "encode": [],
        "write-tokens": ["--end-id", "2", "--sequence-length", "64"],
    }

    def run_command(command):
        cli.main([command, f"{folder}/raw", f"{folder}/{command}", *options[command]])
        return f"{folder}/{command}"

    with ThreadPoolExecutor(4) as pool:
        futures = {command: pool.submit(run_command, command) for command in options}
        yield lambda command: futures[command].result()


@pytest.mark.parametrize(
    ("command", "dropped"),
    [
        ("filter-urls", 0),
        ("dedup-near", 1),
        ("decontaminate", 2),
        ("filter-quality", 4),
    ],
)
def test_filter_drops_only_matching_document(spark, written, command, dropped):
    assert collect_by_doc_id(spark.read.parquet(written(command)), "doc_id") == [
        i for i in range(5) if i != dropped
    ]


def test_dedup_removes_duplicates_and_preserves_unique_text(spark, written):
    expected = ["", "", *TEXTS[2:]]
    assert (
        collect_by_doc_id(spark.read.parquet(written("dedup-lines")), "text")
        == expected
    )
    assert collect_by_doc_id(spark.read.parquet(written("dedup-strings")), "kept") == [
        text.encode() for text in expected
    ]


def test_replaces_email_address(spark, written):
    texts = collect_by_doc_id(spark.read.parquet(written("replace-pii")), "text")
    assert [text == original for text, original in zip(texts, TEXTS)] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert "@" in texts[3] and "jo@example.org" not in texts[3]


def test_assigns_duplicates_to_same_shard(spark, written):
    shards = collect_by_doc_id(spark.read.parquet(written("shard")), "shard")
    assert (
        len(shards) == len(TEXTS) and set(shards) == {0, 1} and shards[0] == shards[1]
    )


def test_both_encoders_match_reference_tokenizer(spark, written, library_ids):
    expected = [pack_ids(library_ids(text)) for text in TEXTS]
    assert collect_by_doc_id(spark.read.parquet(written("encode")), "ids") == expected
    assert collect_by_doc_id(read_documents(spark, written("write-tokens")), "ids") == [
        ids + pack_ids([2]) for ids in expected
    ]


def test_rejects_existing_output_path(spark, folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["encode", f"{folder}/raw", f"{folder}/items"])
    assert "exists" in capsys.readouterr().err
    assert spark.read.parquet(f"{folder}/items").count() == 1
