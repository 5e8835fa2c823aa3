"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and BPE tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the Parquet tables `documents` and `benchmark`.
Every stage except the last preserves the input schema. Nulls and duplicates are handled as documented by each stage's
operator, other columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.llm.corpus import PassthroughColumns, StepMaterializer, stored
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_chunks import remove_repeated_chunks
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import read_table, tokens_with_digests


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or whose tokenization is atypical for their language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and update `n_chars`. Drop documents this empties."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped = remove_repeated_chunks(passthrough.rows).where(
        "n_chunks_removed = 0 or text != ''"
    )
    if "n_chars" in deduped.columns:
        length = F.length("text").cast(deduped.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars",
            when(col("n_chunks_removed") > 0, length).otherwise(col("n_chars")),
        )
    return passthrough.restore(deduped)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of the ids and the decoded text."""
    return stored(tokens_with_digests(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with StepMaterializer(spark) as materializer:
        for _, stage in upstream_stages:
            docs = materializer.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
