"""Pseudonymize personal data (PII) with realistic surrogates. Uses only built-in Spark functions.

Each entity maps to one surrogate across the corpus regardless of formatting, so references stay consistent. Surrogates
are unique per entity and never equal a real value from the corpus: a candidate that collides is regenerated.

Only mentions are shuffled to assign surrogates. Texts are shuffled once, for the join with their replacements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillhouse.llm import surrogates
from tillhouse.llm.bare_names import hash_name, replace_bare_names
from tillhouse.llm.corpus import (
    PassthroughColumns,
    StepMaterializer,
    document_key,
    stored,
)
from tillhouse.llm.entities import NAMES, SCRIPTS, Detector, Script, identity
from tillhouse.operators.skew import salted_join

# Each pass doubles the number of candidates generated for entities that still have no surrogate.
MAX_PASSES = 9


def replace_personal_data(
    docs: DataFrame, key: str, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Replace personal data in `text` with surrogates, and add `n_replaced`, the number of mentions replaced.

    Covers names, email and IPv4 addresses, phone, card, IBAN and social security numbers, and access tokens. Once a
    name is detected in a text, its standalone occurrences in that text are also replaced.

    The result is deterministic for a given key and corpus. The key is visible in query plans, and mentions are stored
    in the shared directory while the job runs. Every row is returned; texts that are null or have no mentions are
    unchanged. Document ids do not affect the result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    detector = Detector(scripts)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.rows.select("*", document_key())
    kind = col("kind")
    surface_form = col("written")
    with StepMaterializer(docs.sparkSession) as materializer:
        mentions = keyed_docs.select(
            "document",
            posexplode(detector.mentions(col("text"))).alias("place", "mention"),
        )
        parts = mentions.distinct().select(
            "document", "place", posexplode(detector.parts(col("mention")))
        )
        parts = parts.select("document", "place", "pos", "col.*")
        parts = materializer.keep(
            parts.withColumn("value", identity(kind, surface_form))
        )
        entity_parts = parts.where(kind.isNotNull())
        assignments = _assign_surrogates(
            materializer.keep(entity_parts.select("kind", "value").distinct()),
            key,
            scripts,
            materializer,
        )

        replaced = salted_join(entity_parts, assignments, "value", also_on=["kind"])
        replaced = replaced.withColumn(
            "surrogate",
            surrogates.apply_mention_format(kind, surface_form, col("surrogate")),
        )
        all_parts = replaced.unionByName(
            parts.where(kind.isNull()), allowMissingColumns=True
        )
        replacements = stored(_group_replacements_by_document(all_parts, key))

    # The replacements grow with the corpus, so use a sort-merge join instead of a broadcast.
    joined = keyed_docs.join(replacements.hint("merge"), "document", "left")
    gaps = when(
        isnotnull("replacements"),
        replace_bare_names(detector.gaps(col("text")), col("names"), key),
    )
    segments = zip_with(
        "gaps.text",
        "replacements",
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    replacement_count = aggregate(
        "gaps.n_replaced",
        array_size("replacements"),
        lambda acc, n_bare_names: acc + n_bare_names,
    )
    return passthrough.restore(
        joined.withColumn("gaps", gaps),
        text=coalesce(array_join(segments, ""), "text"),
        n_replaced=coalesce(replacement_count, lit(0)).cast("bigint"),
    )


def _group_replacements_by_document(parts: DataFrame, key: str) -> DataFrame:
    """Collect each document's `replacements` in mention order, and its hashed `names` with their surrogates."""
    name_mapping = when(
        col("kind").isin(*NAMES),
        struct(hash_name(col("written"), key).alias("mark"), "surrogate"),
    )
    parts = parts.withColumn("name", name_mapping).withColumn(
        "written", coalesce("surrogate", "written")
    )
    mentions = parts.repartition("document").groupBy("document", "place")
    mentions = mentions.agg(
        array_join(_collect_ordered_replacements("pos"), "").alias("written"),
        collect_list("name").alias("names"),
    )
    names = sort_array(flatten(collect_set("names")))
    return mentions.groupBy("document").agg(
        _collect_ordered_replacements("place").alias("replacements"),
        names.alias("names"),
    )


def _assign_surrogates(
    entities: DataFrame,
    key: str,
    scripts: Sequence[Script],
    materializer: StepMaterializer,
) -> DataFrame:
    """Return (kind, value, surrogate) per entity. If entities collide on a surrogate, the smallest value gets it."""
    seed = surrogates.hmac_sha256(key, concat_ws(" ", "kind", "attempt", "value"))
    candidate = surrogates.generate_surrogate(
        *map(col, ("kind", "value", "seed", "attempt")), scripts
    )
    unassigned = entities
    assignments = entities.withColumn("surrogate", col("value")).limit(0)
    for pass_index in range(MAX_PASSES):
        attempts = explode(
            sequence(lit(2**pass_index - 1), lit(2 ** (pass_index + 1) - 2))
        )
        candidates = unassigned.withColumn("attempt", attempts).withColumn("seed", seed)
        candidates = materializer.keep(
            candidates.select("kind", "value", "attempt", candidate.alias("surrogate"))
        )
        used_values = assignments.select("surrogate").union(entities.select("value"))
        available = candidates.join(used_values, "surrogate", "left_anti")
        proposals = available.groupBy("kind", "value").agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted = proposals.groupBy("surrogate").agg(
            F.min(struct("value", "kind")).alias("winner")
        )
        assignments = assignments.unionByName(
            materializer.keep(accepted.select("winner.*", "surrogate"))
        )
        unassigned = materializer.keep(
            unassigned.join(assignments, ["kind", "value"], "left_anti")
        )
        if unassigned.isEmpty():
            return assignments
    raise RuntimeError(f"no free surrogate was found for {unassigned.count()} entities")


def _collect_ordered_replacements(order_by: str) -> Column:
    return sort_array(collect_list(struct(order_by, "written"))).written
