"""Allow or block URLs using a site list, falling back to association rules mined from labelled URLs.

An itemset of URL tokens becomes a rule if it meets the minimum support and confidence for a label, and has higher
confidence than its subsets. Itemsets grow from conditional pattern bases, as in FP-growth, but level by level. This
lets an itemset be pruned as soon as one of its tokens excludes no URL of the opposite label: that token cannot improve
the confidence of the itemset or of any superset. Pruning loses no rules, and keeps correlated tokens from causing a
combinatorial explosion.

Each rule is indexed by its rarest token, so a URL is tested only against the rules indexed by one of its tokens.
The matching rule with the highest confidence determines the verdict.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.corpus import PassthroughColumns, StepMaterializer, stored
from tillhouse.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.001
MIN_URLS = 5
MIN_CONFIDENCE = 0.8

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
) -> DataFrame:
    """Mine rules (tokens, verdict, confidence, support, anchor) from rows with a `url` and a boolean `unwanted`.

    All labelled URLs are used. They are deduplicated, and a URL is unwanted if any of its rows is. Null URLs and labels
    are ignored. A rule must be supported by at least a `min_support` fraction of the URLs and at least `min_urls` URLs.
    There is no limit on the number of tokens per URL or per rule.
    """
    labels = (
        labelled_urls.select("url", "unwanted")
        .dropna()
        .groupBy("url")
        .agg(F.max("unwanted").alias("unwanted"))
    )
    sorted_tokens = sort_array(url_tokens(col("url")))
    examples = labels.select(
        lit(None).cast("string"), sorted_tokens, lit(1), col("unwanted").cast("int")
    )
    with StepMaterializer(labelled_urls.sparkSession) as steps:
        bases = steps.keep(
            _merge_prefix_groups(examples.toDF("prefix", "rest", "urls", "unwanted"))
        )
        (total_urls,) = bases.selectExpr("nvl(sum(urls), 0)").first()
        min_count = max(min_urls, min_support * total_urls, 1) - 1e-6

        levels = [
            steps.keep(
                _find_frequent_itemsets(bases, min_count).withColumn(
                    "simpler", lit(0.0)
                )
            )
        ]
        while not (frontier := levels[-1].where("against > 0")).isEmpty():
            bases = steps.keep(_extend_prefixes(bases, frontier))
            levels.append(
                steps.keep(
                    _prune_redundant_itemsets(
                        _find_frequent_itemsets(bases, min_count), frontier
                    )
                )
            )

        rules = reduce(lambda acc, df: acc.unionByName(df), levels)
        rules = rules.where(
            (col("confidence") >= min_confidence) & (col("confidence") > col("simpler"))
        )
        rules = rules.select(
            split("combination", " ").alias("tokens"),
            "verdict",
            "confidence",
            "support",
        )
        token_counts = (
            levels[0]
            .selectExpr("combination as token", "support + against as urls")
            .distinct()
        )
        indexed = salted_join(
            rules.withColumn("token", explode("tokens")), token_counts, "token"
        )
        return stored(
            indexed.groupBy(*rules.columns).agg(
                F.min(struct("urls", "token")).token.alias("anchor")
            )
        )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule` (the longest matching site rule), `verdict`, `mined_rule` and `confidence`.

    Site rules take precedence over mined rules, and the default verdict is allow. Confidence ties between mined rules
    are broken by higher support, then block over allow. A `url` that is null or has no `://` has an empty host and path
    and no tokens, so it is allowed. Every row is returned, and each distinct URL is matched once.
    """
    passthrough = PassthroughColumns(pages, "url")
    urls = (
        passthrough.rows.select("url")
        .distinct()
        .withColumn("own", url_tokens(col("url")))
    )
    rule_priority = struct("confidence", "support", "verdict", "tokens")
    best_matches = (
        _join_matching_rules(urls, mined_rules)
        .groupBy("url")
        .agg(F.max(rule_priority).alias("mined"))
    )

    classified = salted_join(passthrough.rows, stored(best_matches), "url", "left")
    classified = classified.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return passthrough.restore(
        classified.withColumn("site", _match_longest_site_rule(site_rules)),
        host=col("host"),
        path=col("path"),
        rule=col("site.rule"),
        verdict=coalesce("site.verdict", "mined.verdict", lit(ALLOW)),
        mined_rule=concat(
            array_join("mined.tokens", " & "), lit(" => "), "mined.verdict"
        ),
        confidence=col("mined.confidence"),
    )


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?`, `#` or the end, with A to Z lowercased."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of the host, path and query, each prefixed with its URL part, as in `host:casino`."""

    def tokenize(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}[\p{L}\p{N}]*+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens are a subset of the URL's tokens (the `own` column)."""
    exploded_urls = urls.withColumn("anchor", explode("own"))
    return salted_join(exploded_urls, rules, "anchor").where(
        "size(array_except(tokens, own)) = 0"
    )


def _merge_prefix_groups(bases: DataFrame) -> DataFrame:
    """Sum the URL counts by `prefix` and remaining tokens (`rest`), and assign each group a unique `base` id."""
    merged = bases.groupBy("prefix", "rest").agg(
        F.sum("urls").alias("urls"), F.sum("unwanted").alias("unwanted")
    )
    return merged.withColumn("base", monotonically_increasing_id())


def _generate_candidates(bases: DataFrame) -> DataFrame:
    """Extend each prefix by one token. `combination` holds the candidate's sorted, space-separated tokens."""
    exploded = bases.withColumn("token", explode("rest")).drop("rest")
    return exploded.withColumn("combination", concat_ws(" ", "prefix", "token"))


def _find_frequent_itemsets(bases: DataFrame, min_count: float) -> DataFrame:
    """Return the (itemset, verdict) pairs with `support` >= `min_count`. `against` counts opposite-label URLs."""
    counts = _generate_candidates(bases).groupBy("combination")
    counts = counts.agg(
        expr("sum(unwanted) as bad"), expr("sum(urls - unwanted) as good")
    )
    unpivot_expr = f"stack(2, '{BLOCK}', bad, good, '{ALLOW}', good, bad) as (verdict, support, against)"
    frequent = counts.selectExpr("combination", unpivot_expr).where(
        col("support") >= min_count
    )
    return frequent.withColumn("confidence", expr("support / (support + against)"))


def _extend_prefixes(bases: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build the conditional pattern bases for the itemsets in `frontier`.

    A token pruned for a prefix is dropped, since it cannot extend any longer version of that prefix either.
    """
    active = salted_join(
        _generate_candidates(bases),
        frontier.select("combination").distinct(),
        "combination",
    )
    paths = active.groupBy("base", "prefix", "urls", "unwanted").agg(
        expr("sort_array(collect_list(token)) as path")
    )
    extended = paths.selectExpr("*", "posexplode(path) as (place, token)").selectExpr(
        "concat_ws(' ', prefix, token) as prefix",
        "slice(path, place + 2, size(path)) as rest",
        "urls",
        "unwanted",
    )
    return _merge_prefix_groups(extended.where("size(rest) > 0"))


def _prune_redundant_itemsets(itemsets: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep itemsets in which every token excludes an opposite-label URL, adding their subsets' highest confidence."""
    tokens = split("combination", " ")
    subsets = transform(
        tokens, lambda token: array_join(array_remove(tokens, token), " ")
    )
    parents = parents.selectExpr(
        "combination as part",
        "verdict",
        "against as part_against",
        "confidence as simpler",
    )
    joined = salted_join(
        itemsets.withColumn("part", explode(subsets)),
        parents,
        "part",
        also_on=["verdict"],
    )
    joined = joined.where("against < part_against").groupBy(*itemsets.columns)
    joined = joined.agg(F.max("simpler").alias("simpler"), count("*").alias("parts"))
    return joined.where(col("parts") == size(tokens)).drop("parts")


def _match_longest_site_rule(rules: Sequence[SiteRule]) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(
        rules, key=lambda rule: len(rule.host + rule.path), reverse=True
    )
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
