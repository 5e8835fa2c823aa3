import tracemalloc

import pyarrow as pa

from tillhouse.llm.arrays import DictionaryEncodedWords
from tillhouse.llm.corpus import stored
from tillhouse.llm.tasks import SLICE_BYTES, apply_text_udf
from tillhouse.llm.vocabularies import WordCache, pack_ids


def make_numeric_words(numbers, digits=8):
    return DictionaryEncodedWords.of_texts(
        pa.array([" ".join(str(number).zfill(digits) for number in numbers)])
    )


def values_of(words):
    return [pack_ids([int(word[-8:])]) for word in words]


def measure_peak_cache_bytes(batches, digits):
    """Return the cache's peak size in bytes (Python objects plus Arrow buffers), sampled after each batch."""
    cache = WordCache(values_of)
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    cache.expand(make_numeric_words([0]))
    tracemalloc.start()
    try:
        for numbers in batches:
            assert cache.expand(
                make_numeric_words(numbers, digits)
            ).values.tolist() == list(numbers)
            peak_bytes = max(
                peak_bytes,
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes,
            )
    finally:
        tracemalloc.stop()
    return peak_bytes


def test_cache_has_low_memory_overhead_per_word():
    batches = [range(start, start + 10_000) for start in range(0, 50_000, 10_000)]
    assert measure_peak_cache_bytes(batches, digits=8) < 40 * 50_000


def test_cache_memory_is_bounded_for_long_words():
    batches = [range(start, start + 100) for start in range(0, 4_000, 100)]
    assert measure_peak_cache_bytes(batches, digits=20_000) < 40 * 2**20


def test_cache_misses_are_computed_in_small_batches():
    batch_sizes = []
    cache = WordCache(
        lambda new_words: batch_sizes.append(len(new_words)) or values_of(new_words)
    )
    assert cache.expand(make_numeric_words(range(50_000))).values.tolist() == list(
        range(50_000)
    )
    assert sum(batch_sizes) == 50_000
    assert max(batch_sizes) < 10_000


def test_each_word_is_computed_once_across_batches():
    cache_misses = []
    cache = WordCache(
        lambda new_words: cache_misses.extend(new_words) or values_of(new_words)
    )
    for index in range(600):
        for numbers in ([index // 2, index, index // 3, index], [], [index]):
            assert cache.expand(make_numeric_words(numbers)).values.tolist() == numbers
    assert list(map(int, cache_misses)) == list(range(600))


def test_materialized_udf_receives_whole_texts_in_small_arrow_batches(spark):
    def measure_sizes(texts):
        columns = {
            "text": [len(text) for text in texts.to_pylist()],
            "batch": [texts.buffers()[2].size] * len(texts),
        }
        return pa.record_batch(columns).to_struct_array()

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat('a', if(id = 7, 3000000, 100000)) as text"
    )
    sizes_df = stored(
        docs.select(
            apply_text_udf(
                spark, docs.text, measure_sizes, "struct<text: bigint, batch: bigint>"
            ).alias("bytes")
        )
    )
    text_sizes, batch_sizes = zip(*sizes_df.select("bytes.*").collect())
    assert sorted(text_sizes) == [100_000] * 199 + [3_000_000]
    assert max(batch_sizes) < 2 * SLICE_BYTES
    assert spark.conf.get(config_key) == original_value
