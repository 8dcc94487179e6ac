"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share that k-gram, so
a text has far fewer fingerprints than words, while two texts that share a window always share a fingerprint.
Document windows are expanded and compared word for word only where fingerprints match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged, spans
from kerbside.llm.words import ALPHANUMERIC, Words, split_words
from kerbside.operators.joins import broadcast_if_small
from kerbside.workspace import materialize_to_parquet, ensure_min_partitions

WINDOW_WORDS = 10

# A bitmap of benchmark fingerprints filters out nearly all non-matches before the join. It is capped at 16 MB.
FILTER_BITS_PER_FINGERPRINT = 4096
MAX_FILTER_BITS = 1 << 27

_RUNS = "width int, fingerprint bigint, start bigint, context array<string>"
_KEY = ["width", "fingerprint"]


def winnow(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group adjacent windows at `starts` by fingerprint. Return each run's fingerprint, start and window count."""
    ngram_size = width // 2 + 1
    min_hashes = ragged.sliding_min(
        ragged.ngram_hashes(hashes, ngram_size), width - ngram_size + 1
    )[starts]
    run_starts = np.flatnonzero(
        ragged.run_start_mask(min_hashes, starts - np.arange(len(starts)))
    )
    return (
        min_hashes[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _build_run_batch(
    ids: pa.RecordBatch, words: Words, width: int, *runs: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run, with its text's id columns and the words its windows cover as `context`."""
    fingerprints, run_starts, n_windows = runs
    text_indices = np.searchsorted(words.bounds, run_starts, side="right") - 1
    lengths = n_windows + width - 1
    context = words.vocabulary.take(
        words.ids[ragged.concat_ranges(run_starts, lengths)]
    )
    columns = {
        "width": np.full(len(run_starts), width, np.int32),
        "fingerprint": fingerprints.view(np.int64),
        "start": run_starts - words.bounds[text_indices],
        "context": ragged.to_lists(context, ragged.lengths_to_offsets(lengths)),
    }
    return pa.record_batch(
        {name: ids[name].take(text_indices) for name in ids.column_names} | columns
    )


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            hashes = words.hashes()
            n_words = np.diff(words.bounds)
            widths = np.minimum(n_words, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                starts = ragged.concat_ranges(
                    words.bounds[:-1], (n_words - width + 1) * (widths == width)
                )
                yield _build_run_batch(
                    batch.select(["item_id"]),
                    words,
                    width,
                    *winnow(hashes, starts, width),
                )

    items = benchmark.filter("text IS NOT NULL").select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    return materialize_to_parquet(
        items.mapInArrow(fingerprint_batches, f"item_id string, {_RUNS}")
    )


def _broadcast_bitmap(fingerprints: DataFrame, count: int) -> Broadcast:
    """Broadcast a bitmap indexed by each fingerprint's low bits, sized to a power-of-two number of 64-bit words."""
    n_bits = min(
        1 << (max(count, 1) * FILTER_BITS_PER_FINGERPRINT - 1).bit_length(),
        MAX_FILTER_BITS,
    )
    bit_indices = fingerprints.select(
        F.col("fingerprint").bitwiseAND(n_bits - 1).alias("bit")
    )
    mask = F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))"))
    word_masks = (
        bit_indices.groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(mask.alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _fingerprint_documents(
    docs: DataFrame, widths: list[int], bitmap: Broadcast
) -> DataFrame:
    """Return runs that pass the bitmap filter, plus a width-0 row per document with its word count in `start`."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            n_docs = len(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "width": np.zeros(n_docs, np.int32),
                    "fingerprint": pa.nulls(n_docs, pa.int64()),
                    "start": np.diff(words.bounds),
                    "context": pa.nulls(n_docs, pa.list_(pa.string())),
                }
            )
            hashes = words.hashes()
            for width in widths:
                runs = winnow(hashes, ragged.window_starts(words.bounds, width), width)
                bit_indices = runs[0].view(np.int64) & (8 * len(bitmap.value) - 1)
                hit_indices = np.flatnonzero(
                    bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1
                )
                yield _build_run_batch(
                    batch.select(["doc_id"]),
                    words,
                    width,
                    *(column[hit_indices] for column in runs),
                )

    return materialize_to_parquet(
        ensure_min_partitions(docs).mapInArrow(
            fingerprint_batches, f"doc_id bigint, {_RUNS}"
        )
    )


def _expand_runs_to_windows(runs: DataFrame, id_col: str) -> DataFrame:
    """Explode each run into one row per window, with its word offset in `start` and its text in `window`."""
    width = F.col("width")
    starts = F.sequence(F.lit(1), F.size("context") - width + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("context", start, width), " ")
    )
    exploded = runs.select(
        id_col, *_KEY, "start", F.posexplode(windows).alias("shift", "window")
    )
    return exploded.select(
        id_col, *_KEY, "window", (F.col("start") + F.col("shift")).alias("start")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find where documents share `window_words` consecutive words with a `benchmark` item (`item_id`, `text`).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window_words` forms a single window, and items with null text or no words are ignored. Items with the same id
    are reported as one. Items with a null id are matched but omitted from `item_ids`.

    Returns one row per document with `doc_id`, `n_words`, the merged `spans` of matching words, the matched word
    count `n_hit`, and the sorted `item_ids` as strings. See `kerbside.llm` for how invalid rows are handled.
    """
    benchmark_runs = _fingerprint_benchmark(benchmark, window_words)
    count, widths = benchmark_runs.agg(F.count("*"), F.collect_set("width")).first()
    doc_runs = _fingerprint_documents(
        corpus.prepare_texts(docs), widths, _broadcast_bitmap(benchmark_runs, count)
    )

    candidates = doc_runs.filter("width > 0").join(
        broadcast_if_small(benchmark_runs.select(*_KEY)), _KEY, "left_semi"
    )
    benchmark_windows = materialize_to_parquet(
        _expand_runs_to_windows(benchmark_runs, "item_id").drop("start").distinct()
    )
    matches = _expand_runs_to_windows(candidates, "doc_id").join(
        broadcast_if_small(benchmark_windows), [*_KEY, "window"]
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        spans.merge_spans(
            F.collect_set(spans.span(F.col("start"), F.col("start") + F.col("width")))
        ).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    word_counts = doc_runs.filter("width = 0").select(
        "doc_id", F.col("start").alias("n_words")
    )
    hit_spans = F.coalesce("spans", F.array().cast(spans.SPANS_TYPE))
    return word_counts.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        spans.total_length(hit_spans).alias("n_hit"),
        hit_spans.alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
