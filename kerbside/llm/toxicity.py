"""Toxicity classification by comparing compressed sizes under a toxic and a non-toxic Zstandard dictionary.

Toxic content is usually a few words in otherwise harmless text, so a long window would lose the signal in noise.
The windows are therefore short: each word and its prefix, which generalises to inflections unseen in training. Each
window is compressed with both dictionaries. A word is a hit if one of its windows has a low enough cost under the
toxic dictionary and a large enough gain over the non-toxic one. Both thresholds, and the mapping from hits to a
probability, are calibrated on held-out texts.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged
from kerbside.llm.logistic import LogisticModel, fit_logistic, sigmoid
from kerbside.llm.words import ALPHANUMERIC, WordCache, Words, split_words
from kerbside.workspace import materialize_to_parquet, ensure_min_partitions

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 20 << 20
FOLDS = 4

PREFIX_CHARS = 5
DICTIONARY_WINDOWS = 4000

# Each toxic text contributes its most discriminative windows to the toxic dictionary. To qualify, a window must be
# MIN_LIFT times as frequent in toxic texts, with a log-likelihood ratio of at least MIN_EVIDENCE against chance.
WINDOWS_PER_TEXT = 4
MIN_LIFT = 8
MIN_EVIDENCE = 6.0

# Threshold grid for calibration, in bytes. A window that fully matches a dictionary entry costs at most three.
MAX_COSTS = (3, 4, 5, 6, 8)
MIN_GAINS = (1, 2, 3, 5)

# Peak hits in a sliding window of this many words are also counted, so a long text cannot dilute a toxic passage.
DENSITY_WINDOW_WORDS = 200

# Zstandard stores very small inputs uncompressed. Highly compressible padding forces it to attempt compression.
_PADDING = b"\xff" * 32


class Dictionaries(NamedTuple):
    """The raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """The dictionaries, hit thresholds and calibration model. Its size is bounded by the training data size."""

    dictionaries: Dictionaries
    max_cost: int
    min_gain: int
    calibration: LogisticModel


def _encode_utf16(window: str) -> bytes:
    """Encode as UTF-16, where every character costs the same, and more than the rounding of a compressed length."""
    return window.encode("utf-16-le")


def _windows(words: Words) -> Words:
    """Return the lowercase prefix and whole-word windows of each vocabulary entry."""
    padded_words = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.vocabulary), "", " "
    )
    encoded = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, 1 + PREFIX_CHARS), padded_words]
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy().reshape(2, -1).T.ravel(),
        2 * np.arange(len(padded_words) + 1),
        encoded.dictionary,
    )


def compressed_lengths(dictionary: bytes, windows: list[str]) -> np.ndarray:
    """Return the compressed size of each window in bytes, using the given raw dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        window_log=20,
        hash_log=16,
        chain_log=17,
        search_log=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.ljust(8, b"\xfe"), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    lengths = (len(compress(_encode_utf16(window) + _PADDING)) for window in windows)
    return np.fromiter(lengths, np.int64, len(windows)) - len(compress(_PADDING))


def _is_hit(
    toxic_costs: np.ndarray, non_toxic_costs: np.ndarray, max_cost: int, min_gain: int
) -> np.ndarray:
    return (toxic_costs <= max_cost) & (non_toxic_costs - toxic_costs >= min_gain)


def _count_hits(words: Words, windows: Words, window_hits: np.ndarray) -> np.ndarray:
    """Return each text's total hits, peak hits in a sliding window, and word count."""
    n_words = np.diff(words.bounds)
    hit_positions = np.flatnonzero(
        window_hits[windows.ids].reshape(-1, 2).any(axis=1)[words.ids]
    )
    text_indices = np.searchsorted(words.bounds, hit_positions, side="right") - 1
    span_ends = np.minimum(
        hit_positions + DENSITY_WINDOW_WORDS, words.bounds[text_indices + 1]
    )
    peak_hits = np.zeros_like(n_words)
    np.maximum.at(
        peak_hits,
        text_indices,
        np.searchsorted(hit_positions, span_ends) - np.arange(len(hit_positions)),
    )
    return np.column_stack(
        [np.bincount(text_indices, minlength=len(n_words)), peak_hits, n_words]
    )


class _TrainingSample:
    """Window counts for each labelled text. A window is counted once per distinct word that contains it."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        words = split_words(texts, ALPHANUMERIC)
        windows = _windows(words)
        windows_by_word = windows.ids.reshape(-1, 2)
        sorted_word_ids = (
            np.sort(ids) for ids in np.split(words.ids, words.bounds[1:])
        )
        window_counts = [
            np.unique_counts(windows_by_word[ids[ragged.run_start_mask(ids)]])
            for ids in sorted_word_ids
        ]
        self._windows, self._counts = (
            np.concatenate(parts, dtype=np.int32) for parts in zip(*window_counts)
        )
        self._texts = np.repeat(
            np.arange(len(window_counts), dtype=np.int32),
            [len(unique.values) for unique in window_counts],
        )
        self._spellings = windows.vocabulary
        self._is_toxic = labels == 1

    def _totals(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._windows, self._counts * text_mask[self._texts], len(self._spellings)
        )

    def _content(self, weights: np.ndarray) -> bytes:
        """Build a dictionary from the top-weighted windows, with the highest last, where matches are cheapest."""
        candidates = np.flatnonzero(weights)
        top_windows = self._spellings.take(
            candidates[np.argsort(weights[candidates], kind="stable")][
                -DICTIONARY_WINDOWS:
            ]
        )
        return _encode_utf16("\n".join(top_windows.to_pylist()))

    def train(self, train_mask: np.ndarray) -> Dictionaries:
        """Build dictionaries of the most discriminative toxic and most frequent non-toxic windows in `train_mask`."""
        is_toxic = train_mask & self._is_toxic
        is_non_toxic = train_mask & ~self._is_toxic
        toxic_counts, non_toxic_counts = observed = np.array(
            [self._totals(is_toxic), self._totals(is_non_toxic)]
        )
        n_toxic, n_non_toxic = class_sizes = np.maximum(
            [[is_toxic.sum()], [is_non_toxic.sum()]], 1
        )
        expected = (
            np.maximum(toxic_counts + non_toxic_counts, 1)
            * class_sizes
            / class_sizes.sum()
        )
        evidence = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        has_min_lift = (
            toxic_counts * n_non_toxic >= MIN_LIFT * non_toxic_counts * n_toxic
        )

        candidates = np.flatnonzero(
            is_toxic[self._texts]
            & (has_min_lift & (evidence >= MIN_EVIDENCE))[self._windows]
        )
        candidates = candidates[
            np.lexsort((-evidence[self._windows[candidates]], self._texts[candidates]))
        ]
        ranks = np.arange(len(candidates)) - np.searchsorted(
            self._texts[candidates], self._texts[candidates]
        )
        votes = np.bincount(
            self._windows[candidates[ranks < WINDOWS_PER_TEXT]],
            minlength=len(toxic_counts),
        )
        return Dictionaries(
            self._content(votes), self._content(non_toxic_counts * ~has_min_lift)
        )


def _fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    sample = _TrainingSample(texts, labels)
    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    features = {
        thresholds: np.zeros((len(labels), 3))
        for thresholds in itertools.product(MAX_COSTS, MIN_GAINS)
    }
    for fold in range(FOLDS):
        words = split_words(texts.filter(pa.array(folds == fold)), ALPHANUMERIC)
        windows = _windows(words)
        lengths = [
            compressed_lengths(dictionary, windows.distinct())
            for dictionary in sample.train(folds != fold)
        ]
        for thresholds, matrix in features.items():
            matrix[folds == fold] = np.log1p(
                _count_hits(words, windows, _is_hit(*lengths, *thresholds))
            )
    calibrations = {
        thresholds: fit_logistic(matrix, labels, penalty=0.3)
        for thresholds, matrix in features.items()
    }
    best_thresholds = min(
        features,
        key=lambda thresholds: calibrations[thresholds].loss(
            features[thresholds], labels
        ),
    )
    return ToxicityModel(
        sample.train(np.ones(len(labels), bool)),
        *best_thresholds,
        calibrations[best_thresholds],
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` deduplicated, untruncated texts totalling at most `max_bytes`.

    `labels` has `doc_id` and `label`, 1 for toxic and 0 for non-toxic. The sample always includes an empty non-toxic
    text, so a model trained without labels classifies nothing as toxic.
    """
    sample = corpus.sample_labelled_rows(corpus.prepare_texts(docs), labels, max_rows)
    deduplicated = materialize_to_parquet(
        sample.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    sizes = deduplicated.select(
        F.xxhash64("doc_id", F.lit("bytes")).alias("draw"),
        "doc_id",
        F.octet_length("text"),
    )
    selected_ids, remaining_bytes = [], max_bytes
    for _, doc_id, n_bytes in sorted(sizes.collect()):
        if n_bytes <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= n_bytes
    selected_docs = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    rows = (
        deduplicated.join(F.broadcast(selected_docs), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(
        pa.concat_arrays([*rows["text"].chunks, pa.array([""])]),
        np.append(rows["label"].to_numpy(), 0),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, hit count `n_hits` and toxicity probability `score`.

    The score depends only on the text, and is 0 for a text without words. No text is shuffled. See `kerbside.llm`
    for how irregular rows are handled.
    """

    def classify_windows(windows: list[str]) -> list[bool]:
        toxic_costs = compressed_lengths(model.dictionaries.toxic, windows)
        # Only windows within `max_cost` can be hits, so skip the second compression for the rest.
        candidates = np.flatnonzero(toxic_costs <= model.max_cost)
        non_toxic_costs = np.zeros_like(toxic_costs)
        non_toxic_costs[candidates] = compressed_lengths(
            model.dictionaries.ordinary, [windows[i] for i in candidates]
        )
        return _is_hit(
            toxic_costs, non_toxic_costs, model.max_cost, model.min_gain
        ).tolist()

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify_cached = WordCache(classify_windows)
        for batch in corpus.slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            windows = _windows(words)
            counts = _count_hits(
                words, windows, np.array(classify_cached(windows.distinct()), bool)
            )
            scores = sigmoid(model.calibration.log_odds(np.log1p(counts))) * (
                np.diff(words.bounds) > 0
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_hits": counts[:, 0], "score": scores}
            )

    return ensure_min_partitions(corpus.prepare_texts(docs)).mapInArrow(
        score_batches, "doc_id bigint, n_hits bigint, score double"
    )
