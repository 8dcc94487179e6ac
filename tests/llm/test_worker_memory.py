"""Tests that Python worker memory is bounded in bytes and released after use."""

import gc
import weakref
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm import corpus, vocabularies
from kerbside.llm.words import RecordMemo
from tests.support import records

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batches_of_long_texts_stay_within_slice_bytes(spark):
    def measure_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"n_docs": [len(batch)], "held": [batch.get_total_buffer_size()]}
        )

    # Synthetic skewed input, with 20 MB of text in the first partition.
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 2000 * cores, 1, cores).selectExpr(
        "repeat('word ', if(id < 2000, 2000, 0)) AS text"
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    batch_stats = records(
        corpus.map_text_batches(docs, measure_batch, "n_docs bigint, held bigint")
    )
    assert sum(row.n_docs for row in batch_stats) == 2000 * cores
    assert max(row.held for row in batch_stats) <= corpus.SLICE_BYTES


def test_preserves_batch_size_configured_on_session(spark, setting):
    setting(MAX_BATCH_BYTES_KEY, "1000000")
    corpus.map_text_batches(
        spark.range(1).selectExpr("'' AS text"), lambda batch: batch, "text string"
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"


def test_record_cache_evicts_at_byte_limit_and_returns_correct_values():
    misses = []

    def make_large_records(words: pa.Array) -> pa.Array:
        return pc.binary_repeat(words, 10_000).cast(pa.binary())

    cache = RecordMemo(
        lambda uncached: misses.extend(uncached.to_pylist())
        or make_large_records(uncached)
    )
    # Records for 100 words take 10 MB, so those of the second-to-last call do not fit even in an empty cache.
    for start, count in (
        (0, 100),
        (0, 100),
        (100, 100),
        (200, 100),
        (0, 100),
        (300, 400),
        (300, 400),
    ):
        words = pa.array([f"{number:010d}" for number in range(start, start + count)])
        assert cache(words).equals(make_large_records(words))
    assert [misses.count(f"{number:010d}") for number in (0, 300, 699)] == [2, 1, 2]


def test_deleting_encoder_frees_caches_without_garbage_collection(
    tokenizer_path, monkeypatch
):
    live_caches = weakref.WeakSet()

    def make_tracked_cache(compute) -> RecordMemo:
        live_caches.add(cache := RecordMemo(compute))
        return cache

    monkeypatch.setattr(vocabularies, "RecordMemo", make_tracked_cache)
    gc.disable()
    try:
        encoder = vocabularies.Encoder(1, Path(tokenizer_path).read_bytes())
        assert len(live_caches) == 2
        del encoder
        assert not live_caches
    finally:
        gc.enable()
