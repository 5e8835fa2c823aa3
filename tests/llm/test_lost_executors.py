"""Test that operators reading shuffle output return the same rows when that output is lost mid-query."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import to_multiset
from tests.llm.texts import documents, random_text
from tests.test_lost_executors import simulate_shuffle_loss
from tillhouse.llm.line_chunks import remove_repeated_chunks
from tillhouse.llm.sharding import assign_shards, assign_slots, record_size

TEXTS = [
    "\n".join(random_text(seed % 30 + line, 5) for line in range(8))
    for seed in range(90)
]

OPERATORS = {
    "line chunks": remove_repeated_chunks,
    "shards": lambda docs: assign_slots(
        assign_shards(docs, 4, record_size(), col("text")), ["doc_id"]
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_shuffle_loss_does_not_drop_or_duplicate_rows(spark, as_if_large, operator):
    result = OPERATORS[operator](documents(spark, TEXTS))
    expected = to_multiset(result)

    actual = []
    for row in result.toLocalIterator():
        actual.append(row)
        if len(actual) == len(TEXTS) // 3:
            simulate_shuffle_loss(spark)
    assert to_multiset(actual) == expected and len(actual) == len(TEXTS)
