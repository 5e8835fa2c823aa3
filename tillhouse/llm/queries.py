"""Queries that run each operator with its production settings, as functions of `(spark, data_dir)`.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, ...), `benchmark` (item_id, text), `pages`
(page_id, url, ...) and `labels` (doc_id, quality, toxic). Large outputs are reported as sizes and digests. Constants
ending in `_SQL` are DuckDB reference queries for the columns that plain SQL can express; the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tillhouse.llm import bpe, sharding, token_files
from tillhouse.llm.corpus import stored, text_or_empty
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.line_chunks import remove_repeated_chunks
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.privacy import replace_personal_data
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.url_rules import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from tillhouse.llm.vocabularies import TOKEN_ID_DTYPE
from tillhouse.sources.scratch import Scratch

SHARDS = 40
END_OF_DOCUMENT = 2
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Set this in the session config for real data. The fallback key is public and only suitable for demos.
SURROGATE_KEY_CONF = "spark.tillhouse.surrogates.secret"
DEMO_KEY = "trial key, not a secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes per shard and co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = stored(
        sharding.assign_shards(stored(records), SHARDS, col("size"), col("text_hash"))
    )
    return sharding.assign_slots(sharded, ["doc_id", "text_hash"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in each text with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SURROGATE_KEY_CONF, DEMO_KEY))


SITE_RULE_MATCHES_SQL = """
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
rests AS (SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest FROM pages),
parts AS (
    SELECT page_id,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests
)
SELECT page_id, host, path, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
) AS rule
FROM parts p
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Rules are mined from labelled pages, treating low-quality or toxic ones as unwanted."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").groupBy(
        col("doc_id").alias("page_id")
    )
    labelled_pages = pages.join(
        labels.agg(expr("any(quality = 0 or toxic = 1) as unwanted")), "page_id"
    )
    return classify_urls(pages, mine_rules(labelled_pages), SITE_RULES).drop("url")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings and report, per document, the bytes removed and a digest of the remainder."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (so_far, span) -> so_far + span.end - span.start) as n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS (
    SELECT x, y FROM common c JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, y FROM reach JOIN links ON x = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and report each document's offset and checksum."""
    output_dir = Scratch(spark).path
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    stored_docs = token_files.read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


WORD_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i, unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS three
    FROM texts
),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, range(3) AS steps(k) GROUP BY doc_id),
lines AS (SELECT doc_id, [l FOR l IN split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS filled FROM texts)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts, tokenizer fertility and the quality filter result for each document."""
    evaluated = judge_quality(read_table(spark, data_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    evaluated = evaluated.withColumn("outside_bands", array_join("outside_bands", ","))
    return evaluated.select(*leading_columns, *evaluated.drop(*leading_columns).columns)


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode documents, returning the token count, digests of the ids and decoded text, and the `ids`."""
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id", _token_count(), *digests, "ids"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and round-trip digests for each document."""
    return tokens_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with its values changed."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _token_count() -> Column:
    return expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} as n_tokens")
