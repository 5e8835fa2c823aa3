"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Edge cases for whitespace, Unicode scripts and special-token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two   words \n\n",
    "it's we'LL  \n\n 12345 ,, a\u00a0b \u00a0 c \u2003\n\u3000d \x1c\x00 e\r\nf\u0085 g",
    "привет мир 你好世界 नमस्ते 😀😀 e\u0301 ÀÉ İ ß \U00011db0a",
    "a<|endoftext|>b \n\n<|endoftext|> <|endoftext|<|endoftext|>",
    "a" * 3000,
    "la " * 700,
    "same line\nsame line\n \n \nsame line",
]


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count=80):
    return " ".join(random_words(seed, count))


def documents(spark, texts, ids=None, **columns):
    """Create a DataFrame of texts with at most three partitions. doc_id starts at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_by_doc_id(df, *columns):
    """Collect the given columns ordered by doc_id, as tuples for multiple columns or scalars for one."""
    sorted_rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return [
        (
            tuple(row[column] for column in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in sorted_rows
    ]
