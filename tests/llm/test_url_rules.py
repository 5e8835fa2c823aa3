"""All URLs in this module are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.helpers import to_multiset
from tests.llm.texts import documents, collect_by_doc_id, random_words
from tillhouse.llm.queries import SITE_RULES
from tillhouse.llm.url_rules import classify_urls, mine_rules, url_tokens


def generate_labelled_urls(spark, seed, count):
    """Generate URLs that are unwanted only if they contain both `free` and `bets`, with 4% label noise."""
    rng = random.Random(seed)
    urls = []
    true_labels = []
    for index in range(count):
        host = rng.choice(["free", "news", "shop"])
        folder = rng.choice(["bets", "books", "maps"])
        urls.append(
            f"https://{host}.example.{rng.choice(['com', 'org'])}/{folder}/{seed}{index}"
        )
        true_labels.append((host, folder) == ("free", "bets"))
    noisy_labels = [label != (rng.random() < 0.04) for label in true_labels]
    return documents(
        spark, urls, truth=true_labels, unwanted=noisy_labels
    ).withColumnRenamed("text", "url")


@pytest.fixture(scope="module")
def rules(application):
    return mine_rules(generate_labelled_urls(application, 1, 400), min_support=0.02)


def mine_rules_brute_force(labelled, min_support_count):
    itemset_counts, rule_counts = Counter(), Counter()
    rows = labelled.select(url_tokens(col("url")), "unwanted").collect()
    for (tokens, unwanted), url_count in Counter(
        (tuple(sorted(tokens)), unwanted) for tokens, unwanted in rows
    ).items():
        for subset in (
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ):
            itemset_counts[subset] += url_count
            rule_counts[subset, "block" if unwanted else "allow"] += url_count
    confident_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_support_count and n / itemset_counts[rule[0]] >= 0.8
    }
    return [
        (tokens, verdict, confidence, rule_counts[tokens, verdict])
        for (tokens, verdict), confidence in confident_rules.items()
        if all(
            confidence > confident_rules.get((parent, verdict), 0)
            for parent in combinations(tokens, len(tokens) - 1)
        )
    ]


def test_mined_rules_match_brute_force(spark, rules):
    expected = mine_rules_brute_force(generate_labelled_urls(spark, 1, 400), 8)

    assert to_multiset(
        (tuple(rule.tokens), *rule[1:4]) for rule in rules.collect()
    ) == to_multiset(expected)
    assert (("host:free", "path:bets"), "block") in {rule[:2] for rule in expected}


def test_frequent_tokens_from_dominant_site_do_not_mask_rules(spark):
    rng = random.Random(3)
    url_template = (
        "https://www.big.portal.example/en/site/pages/view/{}/{}?utm=feed&ref=home"
    )
    urls = {url_template.format("news", index): False for index in range(300)}
    urls |= {url_template.format("casino", index): True for index in range(25)}
    for index in range(650):
        folders = [folder for folder in "abcdef" if rng.random() < 0.6]
        urls[f"https://other.test/{'/'.join(folders)}/{index}"] = (
            rng.random() < 0.4 + 0.1 * len(folders)
        )
    labelled = documents(
        spark, list(urls), unwanted=list(urls.values())
    ).withColumnRenamed("text", "url")

    rules = mine_rules(labelled)
    expected = mine_rules_brute_force(labelled, 5)
    assert to_multiset(
        (tuple(rule.tokens), *rule[1:4]) for rule in rules.collect()
    ) == to_multiset(expected)
    assert (("path:casino",), "block", 1.0, 25) in expected and max(
        len(rule[0]) for rule in expected
    ) > 4
    assert (
        collect_by_doc_id(
            classify_urls(labelled.where("url like '%casino%'"), rules), "verdict"
        )
        == ["block"] * 25
    )


def test_held_out_urls_are_classified_correctly_by_highest_confidence_rule(
    spark, as_if_large, rules
):
    all_rules = rules.collect()
    classified = classify_urls(
        generate_labelled_urls(spark, 2, 200).withColumn(
            "tokens", url_tokens(col("url"))
        ),
        rules,
    ).collect()

    assert len(classified) == 200 and all(
        (page.verdict == "block") == page.truth for page in classified
    )
    for page in classified:
        assert page.confidence == max(
            rule.confidence
            for rule in all_rules
            if set(rule.tokens) <= set(page.tokens)
        )


def test_longest_matching_site_rule_overrides_mined_rules(spark, rules):
    cases = {
        "http://A.Example.NET/en/x?to=http://b.org/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://free.example.net/en/bets": (
            "free.example.net",
            "/en/bets",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/#/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/DE/\nx": ("example.com", "/DE/\nx", None, "allow"),
        "x://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://free.example.com/bets": ("free.example.com", "/bets", None, "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(
        documents(spark, list(cases)).withColumnRenamed("text", "url"),
        rules,
        SITE_RULES,
    )
    assert collect_by_doc_id(classified, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_mining_uses_all_frequent_tokens_of_long_urls(spark):
    urls = [
        f"http://example.com/{'/'.join(random_words(1, 60))}/{index}"
        for index in range(20)
    ]
    labelled = documents(
        spark, [*urls, None, "http://unlabelled"], unwanted=[True] * 21 + [None]
    )
    assert mine_rules(labelled.withColumnRenamed("text", "url")).count() == 62


def test_correlated_tokens_do_not_cause_combinatorial_explosion(spark, as_if_large):
    common_words = random_words(1, 60)
    urls = [
        *(f"://0/{'/'.join(common_words)}/{index}" for index in range(20)),
        *(f"://0/{word}" for word in common_words),
    ]
    labelled = documents(
        spark, urls, unwanted=[False] * 2 + [True] * 78
    ).withColumnRenamed("text", "url")
    assert to_multiset(
        mine_rules(labelled).selectExpr("size(tokens)", "support")
    ) == to_multiset([(1, 19)] * 60)


def test_support_and_confidence_are_computed_over_all_matching_urls(spark):
    folders = {
        "promo": (True, 20),
        "promo/library": (False, 60),
        "bets": (True, 90),
        "bets/library": (False, 10),
    }
    urls = {
        f"://0/{folder}/{index}": label
        for folder, (label, count) in folders.items()
        for index in range(count)
    }
    labelled = documents(
        spark, list(urls), unwanted=list(urls.values())
    ).withColumnRenamed("text", "url")

    rules = mine_rules(labelled).selectExpr(
        "tokens[0]", "verdict", "confidence", "support"
    )
    assert to_multiset(rules) == to_multiset(
        [("path:library", "allow", 1.0, 70), ("path:bets", "block", 0.9, 90)]
    )
