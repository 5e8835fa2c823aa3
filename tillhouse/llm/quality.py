"""Quality filtering by tokenizer fertility: low-quality text tokenizes differently from prose in the same language.

Three metrics are computed per document using public vocabularies. `chars_per_token` is low for noise, markup and
all-caps text. `fallback_share` is high for broken encodings and binary data. `token_entropy` is low for repetition and
tables.

Normal ranges vary by language, so outlier bounds are fitted on the corpus from the median and interquartile range (IQR)
of each language and script. Quartiles are exact, computed over all distinct texts that pass the base rules, and robust
to outliers. Texts are read once and never shuffled; only their metrics are.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    struct,
    when,
)

from tillhouse.llm.corpus import document_key, stored, text_or_empty, exclude_documents
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.text_measures import METRICS_SCHEMA, TextMetricsCalculator
from tillhouse.operators.skew import salted_join

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MAX_DEVIATIONS = 4.0
MIN_PEER_GROUP_SIZE = 20

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class Tolerance(NamedTuple):
    """Minimum margins below and above a metric's median. None leaves that side unbounded."""

    below: float | None
    above: float | None
    relative: bool = True


MIN_TOLERANCES = {
    "chars_per_token": Tolerance(below=0.15, above=0.30),
    "fallback_share": Tolerance(below=None, above=0.05, relative=False),
    "token_entropy": Tolerance(below=0.05, above=None),
}


def judge_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Return `doc_id`, metrics, `base_failed`, `kept` and `outside_bands` (the out-of-bounds metrics) for each row.

    `base_failed` means fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of them in repeated windows; null
    and empty texts always fail. Otherwise a document is kept if each metric is within `deviations` standard deviations
    of its peer group's median. The peer group is the texts with the same `lang` and script, falling back to script
    alone if `lang` is null, absent or has fewer than MIN_PEER_GROUP_SIZE texts. If that group is also too small, only
    the base rules apply. Duplicates are counted once and get the same result.
    """
    return _evaluate_quality(docs, vocabularies, deviations).drop("document")


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Return the full rows that pass `judge_quality`. Rows with the same id and text are all dropped if any fails."""
    return exclude_documents(
        docs, _evaluate_quality(docs, vocabularies, deviations).where("not kept")
    )


def _evaluate_quality(
    docs: DataFrame, vocabularies: Sequence[str], deviations: float
) -> DataFrame:
    doc_metrics = _compute_metrics(docs, vocabularies)
    group_bounds = stored(_fit_outlier_bounds(doc_metrics, deviations))
    with_bounds = doc_metrics.withColumn("peers", _language_and_script())
    with_bounds = salted_join(
        with_bounds, group_bounds.toDF("peers", "own"), "peers", "left"
    )
    with_bounds = salted_join(
        with_bounds,
        group_bounds.toDF("script", "wider"),
        "script",
        "left",
        probe=doc_metrics,
    )

    bounds = coalesce("own", "wider")
    violations = (
        when((col(name) < bounds[name].low) | (col(name) > bounds[name].high), name)
        for name in MIN_TOLERANCES
    )
    failed_metrics = array_compact(array(*violations)).alias("outside_bands")
    evaluated = with_bounds.select(
        "document.doc_id", *doc_metrics.columns, failed_metrics
    )
    return evaluated.withColumn(
        "kept", expr("not base_failed and size(outside_bands) = 0")
    ).drop("lang")


def _compute_metrics(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    calculator = docs.sparkSession.sparkContext.broadcast(
        TextMetricsCalculator(vocabularies)
    )
    metrics = apply_text_udf(
        docs.sparkSession,
        text_or_empty(),
        lambda texts: calculator.value.measure(texts),
        METRICS_SCHEMA,
    )
    lang = col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)
    doc_metrics = docs.select(
        document_key(), lang.cast("string").alias("lang"), metrics.alias("measures")
    )
    base_failed_sql = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return stored(doc_metrics.select("document", "lang", "measures.*")).withColumn(
        "base_failed", expr(base_failed_sql)
    )


def _language_and_script() -> Column:
    return concat("lang", lit("/"), "script")


def _fit_outlier_bounds(doc_metrics: DataFrame, deviations: float) -> DataFrame:
    """Return outlier bounds as (peers, band) for each script and each language/script pair with enough texts.

    An exact percentile stores a count per distinct value, so metrics are rounded to bound its state at any corpus size.
    """

    def compute_bounds(name: str, tolerance: Tolerance) -> Column:
        quartiles = percentile(F.round(name, 3), [0.25, 0.5, 0.75])
        median = quartiles[1]
        spread = deviations * (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV

        def compute_margin(min_margin: float | None) -> Column:
            return (
                lit(None)
                if min_margin is None
                else greatest(
                    spread, min_margin * (median if tolerance.relative else lit(1))
                )
            )

        return struct(
            (median - compute_margin(tolerance.below)).alias("low"),
            (median + compute_margin(tolerance.above)).alias("high"),
        ).alias(name)

    distinct_texts = (
        doc_metrics.where("not base_failed")
        .select("document.text_hash", "lang", "script", *MIN_TOLERANCES)
        .distinct()
    )
    with_peer_group = distinct_texts.withColumn(
        "peers", explode(array_compact(array(_language_and_script(), "script")))
    )
    metric_bounds = struct(
        *(compute_bounds(name, tolerance) for name, tolerance in MIN_TOLERANCES.items())
    )
    group_bounds = with_peer_group.groupBy("peers").agg(
        count("*").alias("texts"), metric_bounds.alias("band")
    )
    return group_bounds.where(col("texts") >= MIN_PEER_GROUP_SIZE).drop("texts")
