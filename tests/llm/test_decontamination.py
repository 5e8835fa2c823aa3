"""Decontamination tests. All benchmark questions are synthetic."""

import pytest

from tests.helpers import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import find_leaks, flag_contaminated

QUESTION_TEMPLATE = (
    "{0} walks {4} {7} to the market, where {1} sells melons at ${5} apiece. If {2} buys {6} melons from {3}, how much"
    " is left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ada", "Tom", "Ada", 3, "2.50", "four", "miles"
)
ARITHMETIC_TEMPLATE = "add {} to {} and then take {} away from {} before you multiply what remains by {} again"
TABLE = " ".join(map(str, range(100, 120)))
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    ARITHMETIC_TEMPLATE.format(*[7] * 5),
    TABLE,
    "name the largest moon of the ringed planet",
    "too short",
    None,
]

# Maps each text to its expected leaks as (item_id, changed_slots) pairs.
CASES = {
    f"{random_text(1)}\n{ORIGINAL_QUESTION} {random_text(2)}": [(0, 0)],
    ORIGINAL_QUESTION.upper().replace(" ", "  \n"): [(0, 0)],
    ORIGINAL_QUESTION.lower().replace(",", ""): [(0, 0)],
    QUESTION_TEMPLATE.format("Noor", "Émile", "Noor", "Émile", "1,200", 9, 12, "km"): [
        (0, 8)
    ],
    QUESTION_TEMPLATE.format("Noor", "Émile", "Kai", "Émile", 5, 9, 12, "km"): [],
    QUESTION_TEMPLATE.format("Noor", "Noor", "Noor", "Noor", 5, 9, 12, "km"): [],
    "she said that Ada sells melons at $3 apiece, if anyone asks": [],
    ARITHMETIC_TEMPLATE.format(9, 9, 9, 9, 2): [(1, 5)],
    BENCHMARK_ITEMS[1].replace("away", "right away"): [(1, 0)],
    ARITHMETIC_TEMPLATE.format(1, 2, 3, 4, 5): [],
    f"{TABLE} {BENCHMARK_ITEMS[3]}": [(2, 0), (3, 0)],
    " ".join(map(str, range(200, 220))): [],
    "too short": [(4, 0)],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def benchmark(spark):
    return documents(
        spark, BENCHMARK_ITEMS * 2, ids=[*range(len(BENCHMARK_ITEMS))] * 2
    ).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "bits", [decontamination.BITMAP_BITS, 64], ids=["sparse bitmap", "saturated bitmap"]
)
def test_matches_items_only_when_substitutions_are_consistent(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", bits)
    leaks = find_leaks(documents(spark, list(CASES)), benchmark(spark))
    expected = [
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(CASES.values())
        for leak in doc_leaks
    ]

    assert to_multiset(
        leaks.select("doc_id", "item_id", "changed_slots")
    ) == to_multiset(expected)
    assert leaks.where("matched_tokens != item_tokens").isEmpty()


def test_partial_match_requires_13_tokens_and_hot_item_flags_all_matches(
    spark, as_if_large
):
    excerpts = [
        " ".join(BENCHMARK_ITEMS[1].split()[2 : 2 + n_tokens]) for n_tokens in (12, 13)
    ]
    texts = [
        *excerpts,
        *(
            f"{random_text(seed)} {ORIGINAL_QUESTION * (seed % 2)}"
            for seed in range(100)
        ),
    ]
    texts.append(f"{random_text(0, 50_000)}.{ORIGINAL_QUESTION}")
    flags = collect_by_doc_id(
        flag_contaminated(documents(spark, texts), benchmark(spark)), "contaminated"
    )
    assert flags == [False, True] * 51 + [True]


def test_item_shorter_than_window_requires_full_match(spark):
    items = [
        *(random_text(f"item {count}", count) for count in range(1, 9)),
        "what is 7 times 8?",
        "red hot iron",
        "?",
    ]
    non_matches = [
        items[6].rsplit(" ", 1)[0],
        "red hot hot iron",
        "what is 7",
        "times 8?",
    ]
    texts = [
        *(f"{random_text(1)} {item} {random_text(2)}" for item in items[:8]),
        "so what is 12 times 3?",
        *non_matches,
    ]
    leaks = find_leaks(
        documents(spark, texts), documents(spark, items).toDF("item_id", "text")
    )
    assert to_multiset(leaks) == to_multiset(
        [*((i, i, i + 1, i + 1, 0) for i in range(8)), (8, 8, 5, 5, 2)]
    )


def test_slots_may_outnumber_words_in_full_item_but_not_in_excerpt(spark):
    template = "{} gives {} {} {} and then {} sells {} {} {} and then {} lends {} {} {}"
    item = template.format(
        "Tom", "Ada", 3, "kg", "Ada", "Bob", 2, "kg", "Bob", "Tom", 1, "kg"
    )
    variant = template.format(
        "Noor", "Kai", 9, "lb", "Kai", "Ines", 7, "lb", "Ines", "Noor", 4, "lb"
    )
    texts = [
        variant,
        variant.rsplit(" ", 1)[0],
        variant.rsplit(" ", 4)[0],
        variant.replace("Kai sells", "Ola sells"),
    ]
    leaks = find_leaks(
        documents(spark, texts), documents(spark, [item]).toDF("item_id", "text")
    )
    assert to_multiset(leaks) == to_multiset([(0, 0, 19, 19, 12), (1, 0, 18, 19, 11)])
