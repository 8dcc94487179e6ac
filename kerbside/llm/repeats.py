"""Exact substring deduplication across documents, using a bucketed suffix array.

A single suffix array would be many times the size of the corpus, and nearly all of it would index unique text.
Instead, each byte window is first bucketed by its anchor (minimizer): the q-gram in it with the smallest hash.
Identical windows have identical anchors, and about ten consecutive windows share the same one.

1. Count anchors across the corpus. Anchors that occur only once need no further work.
2. Shuffle the context around the remaining anchors by bucket. Hot buckets that are too large for one task are split
   by the q-grams at the later offsets of each window.
3. In each task, refine the buckets to the full window length with `compute_bucket_pointers`, comparing raw bytes,
   and emit the windows that share their final bucket with an earlier document.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged, spans
from kerbside.llm.bucket_pointers import compute_bucket_pointers
from kerbside.llm.tally import ShardedKeyCounter, contiguous_column, plan_shards

WINDOW_BYTES = 50
SHARD_BYTES = 3 << 20
GROUPS_PER_SHARD = 6
HOT_ANCHOR_THRESHOLD = 1 << 14

_GRAM_BYTES = 8
_STEP_BITS = 16
_STEP = 1 << _STEP_BITS

_CONTEXT_SCHEMA = (
    "group int, doc_id bigint, starts array<int>, length int, context binary"
)
_DUPLICATE_SPAN_SCHEMA = "doc_id bigint, start int, length int"


class _Runs(NamedTuple):
    """Runs of consecutive windows in the same bucket: bucket key, offset of the first window, and window count."""

    keys: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Runs":
        return _Runs(*(values[indexer] for values in self))


def _byte_ngrams(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(
        max(len(data) - _GRAM_BYTES + 1, 0), f"{byte_order}u8", data, strides=(1,)
    )


def _find_anchor_runs(data: np.ndarray, doc_offsets: np.ndarray, window: int) -> _Runs:
    """Group windows into runs by anchor. Chunking keeps hashes in the CPU cache and their positions within 16 bits."""
    anchor_bytes = _GRAM_BYTES << max(
        (2 * window // (3 * _GRAM_BYTES)).bit_length() - 1, 0
    )
    is_window_start = ragged.covered(
        doc_offsets[:-1],
        np.maximum(doc_offsets[1:] - window + 1, doc_offsets[:-1]),
        len(data),
    )
    positions = np.arange(_STEP, dtype=np.uint64)
    position_mask = np.uint64(_STEP - 1)
    chunk_runs = [
        _Runs(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for chunk_start in range(0, len(data) - window + 1, _STEP - window + 1):
        hashes = (
            _byte_ngrams(data[chunk_start : chunk_start + _STEP], "<")
            * ragged.GOLDEN_RATIO_64
        )
        length = _GRAM_BYTES
        while length < anchor_bytes:
            hashes ^= hashes >> np.uint64(29)
            hashes = hashes[:-length] * ragged.GOLDEN_RATIO_64 + hashes[length:]
            length = 2 * length
        minimizers = ragged.sliding_min(
            hashes & ~position_mask | positions[: len(hashes)],
            window - anchor_bytes + 1,
        )
        is_valid = is_window_start[chunk_start : chunk_start + len(minimizers)]
        starts = np.flatnonzero(ragged.run_start_mask(minimizers, is_valid))
        keys = ragged.mix64(hashes[minimizers[starts] & position_mask])
        chunk_runs.append(
            _Runs(
                keys, chunk_start + starts, np.diff(starts, append=len(minimizers))
            ).take(is_valid[starts])
        )
    return _Runs(*map(np.concatenate, zip(*chunk_runs)))


def _split_runs_by_window(data: np.ndarray, runs: _Runs, window: int) -> _Runs:
    """Split runs into single-window runs, each keyed by a hash of the full window."""
    starts = ragged.concat_ranges(runs.firsts, runs.n_windows)
    keys = np.repeat(runs.keys, runs.n_windows)
    for offset in (*range(0, window - _GRAM_BYTES, _GRAM_BYTES), window - _GRAM_BYTES):
        keys = ragged.mix64(keys + _byte_ngrams(data, "<")[starts + offset])
    return _Runs(keys, starts, np.ones_like(starts))


def _build_context_table(
    runs: _Runs,
    padded_data: np.ndarray,
    doc_offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    n_groups: int,
) -> pa.Table:
    """Build one row per distinct context in the sorted runs, assigned to the earliest document containing it.

    Occurrences in later documents are known duplicates and are emitted as spans with a null `context`.
    """
    lengths = runs.n_windows + window - 1
    doc_indices = np.searchsorted(doc_offsets, runs.firsts, side="right") - 1
    run_doc_ids = doc_ids[doc_indices]
    starts = (runs.firsts - doc_offsets[doc_indices]).astype(np.int32)
    groups = (runs.keys % np.uint64(n_groups)).astype(np.int32)
    context_bytes = sliding_window_view(padded_data, 2 * window)[runs.firsts][
        np.arange(2 * window) < lengths[:, None]
    ]
    encoded = ragged.to_binary(
        context_bytes, ragged.lengths_to_offsets(lengths)
    ).dictionary_encode()
    context_ids = encoded.indices.to_numpy()
    is_duplicate = _has_earlier_document(context_ids, run_doc_ids)

    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[np.argsort(context_ids[candidates], kind="stable")]
    occurrence_offsets = ragged.lengths_to_offsets(np.bincount(context_ids[candidates]))
    first_occurrences = candidates[occurrence_offsets[:-1]]

    duplicates = np.flatnonzero(is_duplicate)
    ends = runs.firsts[duplicates] + lengths[duplicates]
    is_span_start = ragged.run_start_mask(doc_indices[duplicates]) | (
        runs.firsts[duplicates] > np.roll(ends, 1)
    )
    span_first_runs = duplicates[is_span_start]
    span_ends = ends[np.roll(is_span_start, -1)]

    run_indices = np.concatenate([first_occurrences, span_first_runs])
    list_offsets = np.append(
        occurrence_offsets, len(candidates) + 1 + np.arange(len(span_first_runs))
    )
    return pa.table(
        {
            "group": groups[run_indices],
            "doc_id": run_doc_ids[run_indices],
            "starts": ragged.to_lists(
                starts[np.concatenate([candidates, span_first_runs])], list_offsets
            ),
            "length": np.pad(
                span_ends - runs.firsts[span_first_runs], (len(first_occurrences), 0)
            ).astype(np.int32),
            "context": pa.concat_arrays(
                [encoded.dictionary, pa.nulls(len(span_first_runs), pa.binary())]
            ),
        }
    )


def _has_earlier_document(bucket_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag entries that share a bucket with an earlier document. Bucket ids must be less than the entry count."""
    min_doc_ids = np.full(len(bucket_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, bucket_ids, doc_ids)
    return doc_ids > min_doc_ids[bucket_ids]


def _list_anchors(window: int, shard: pa.Table) -> tuple[np.ndarray, int]:
    return (
        _find_anchor_runs(
            *ragged.from_binary(contiguous_column(shard, "text")), window
        ).keys,
        0,
    )


def _extract_candidate_contexts(
    window: int, n_groups: int, hot_anchor: int, shard: pa.Table, totals_of: Callable
) -> pa.Table:
    data, doc_offsets = ragged.from_binary(contiguous_column(shard, "text"))
    runs = _find_anchor_runs(data, doc_offsets, window)
    anchor_counts = totals_of(runs.keys)[:, 0]
    hot_runs = _split_runs_by_window(
        data, runs.take(anchor_counts >= hot_anchor), window
    )
    candidates = _Runs(
        *map(
            np.concatenate,
            zip(
                runs.take((anchor_counts > 1) & (anchor_counts < hot_anchor)), hot_runs
            ),
        )
    )
    candidates = candidates.take(np.argsort(candidates.firsts, kind="stable"))
    padded_data = np.pad(data, (0, 2 * window))
    doc_ids = shard["doc_id"].to_numpy()
    chunks = (
        candidates.take(slice(start, start + _STEP))
        for start in range(0, len(candidates.keys) + 1, _STEP)
    )
    return pa.concat_tables(
        _build_context_table(chunk, padded_data, doc_offsets, doc_ids, window, n_groups)
        for chunk in chunks
    )


def _find_duplicate_spans(window: int, group: pa.Table) -> pa.Table:
    """Find the duplicate spans in a group's contexts and return one row per occurrence."""
    data, context_offsets = ragged.from_binary(
        contiguous_column(group, "context").fill_null(b"")
    )
    doc_ids = group["doc_id"].to_numpy()
    resolved_lengths = group["length"].to_numpy()
    suffixes = ragged.window_starts(context_offsets, window)
    rows = np.repeat(
        np.arange(len(group)), np.maximum(np.diff(context_offsets) - window + 1, 0)
    )
    is_duplicate = _has_earlier_document(
        compute_bucket_pointers(_byte_ngrams(data, ">"), _GRAM_BYTES, suffixes, window),
        doc_ids[rows],
    )
    suffixes = suffixes[is_duplicate]
    rows = rows[is_duplicate]
    run_starts = np.flatnonzero(
        ragged.run_start_mask(suffixes - np.arange(len(suffixes)))
    )

    resolved_rows = np.flatnonzero(resolved_lengths)
    relative_starts = np.pad(
        suffixes[run_starts] - context_offsets[rows[run_starts]],
        (0, len(resolved_rows)),
    )
    lengths = np.concatenate(
        [
            np.diff(run_starts, append=len(suffixes)) + window - 1,
            resolved_lengths[resolved_rows],
        ]
    )
    rows = np.concatenate([rows[run_starts], resolved_rows])
    occurrence_starts = contiguous_column(group, "starts").take(rows)
    n_occurrences = occurrence_starts.value_lengths().to_numpy()
    return pa.table(
        {
            "doc_id": np.repeat(doc_ids[rows], n_occurrences),
            "start": (
                occurrence_starts.flatten().to_numpy()
                + np.repeat(relative_starts, n_occurrences)
            ).astype(np.int32),
            "length": np.repeat(lengths, n_occurrences).astype(np.int32),
        }
    )


def _remove_spans(shard: pa.Table, marks: pa.Table) -> pa.Table:
    data, doc_offsets = ragged.from_binary(contiguous_column(shard, "text"))
    doc_ids = shard["doc_id"].to_numpy()
    id_order = np.argsort(doc_ids)
    starts = (
        doc_offsets[
            id_order[np.searchsorted(doc_ids[id_order], marks["doc_id"].to_numpy())]
        ]
        + marks["start"].to_numpy()
    )
    removal_mask = ragged.covered(
        starts, starts + marks["length"].to_numpy(), len(data)
    )

    boundaries = np.union1d(
        np.flatnonzero(ragged.run_start_mask(removal_mask)), doc_offsets
    )
    is_removed = removal_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_removed]
    ends = boundaries[1:][is_removed]
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(doc_offsets),
            "spans": ragged.to_lists(removed_spans, span_offsets),
            "kept": ragged.to_binary(
                data[~removal_mask],
                doc_offsets - ragged.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs in a document with a lower id.

    Substrings are matched against the original input and never cross document boundaries; duplicates within a single
    document are kept. Each output row has `doc_id`, `n_bytes`, the maximal removed `spans`, and the remaining bytes
    in `kept`, which may be cut mid-character. Texts shorter than the window are unchanged. `shard_bytes` and
    `hot_anchor` limit the work per task and do not affect the result. See `kerbside.llm` for malformed row handling.
    """
    if not _GRAM_BYTES <= window <= 1024:
        raise ValueError(f"the window must have {_GRAM_BYTES} to 1024 bytes")
    exact_dedup = corpus.find_exact_duplicates(
        corpus.prepare_texts(docs), min_bytes=window
    )
    shard_plan = plan_shards(docs, exact_dedup.original_bytes, shard_bytes)

    extract_contexts = partial(
        _extract_candidate_contexts,
        window,
        GROUPS_PER_SHARD * shard_plan.count,
        hot_anchor,
    )
    contexts = ShardedKeyCounter(shard_plan).apply(
        exact_dedup.originals,
        partial(_list_anchors, window),
        extract_contexts,
        _CONTEXT_SCHEMA,
    )
    duplicate_spans = shard_plan.grouped(contexts, "group").applyInArrow(
        lambda group: _find_duplicate_spans(window, group), _DUPLICATE_SPAN_SCHEMA
    )
    cogrouped = shard_plan.dealt(exact_dedup.originals).cogroup(
        shard_plan.dealt(duplicate_spans)
    )
    deduplicated = cogrouped.applyInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {spans.SPANS_TYPE}, kept binary",
    )

    full_span = F.array(spans.span(F.lit(0), F.col("n_bytes")))
    exact_duplicates = exact_dedup.later.select(
        "doc_id", "n_bytes", full_span.alias("spans"), F.lit(b"").alias("kept")
    )
    return deduplicated.unionByName(exact_duplicates)
