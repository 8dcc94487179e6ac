"""A document quality classifier that combines text features with a per-site prior.

A logistic regression model scores each text from its surface features. The predicted probabilities are summed
per host and per path, and each level's rate is shrunk toward its parent's, with a strength estimated from the
variance of the rates (empirical Bayes). A document's score adds its log likelihood ratio to the log odds of that
prior, so ambiguous texts fall back on the site rate, and sites with few documents fall back on the corpus rate.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged
from kerbside.llm.logistic import base_log_odds, fit_logistic
from kerbside.llm.words import Words, split_words
from kerbside.operators.joins import join_skewed_groups
from kerbside.workspace import materialize_to_parquet

MAX_TRAINING_ROWS = 50_000

# Bounds on the prior strength, as a pseudo-count of documents, and the margin that keeps priors away from 0 and 1.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0
PRIOR_MARGIN = 0.01

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\<>[]{}_=~",
    "symbols": "#*$%&@^+",
}
_WORD_FEATURES = (
    "letterless_words",
    "word_length",
    "distinct_words",
    "top_word",
    "distinct_pairs",
    "doubled_words",
)
FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, "length")


def extract_url_levels(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and top-level directory from a URL."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _distinct_and_mode_counts(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct 32-bit values and the count of its most frequent value."""
    keys = np.sort(text_idx << 32 | values)
    run_starts = np.flatnonzero(ragged.run_start_mask(keys))
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        mode_counts, keys[run_starts] >> 32, np.diff(run_starts, append=len(keys))
    )
    return np.bincount(keys[run_starts] >> 32, minlength=n_texts), mode_counts


def extract_text_features(words: Words) -> np.ndarray:
    """Compute each text's `FEATURES`: square roots of language-agnostic byte and word ratios, and log lengths."""
    vocab_bytes, vocab_offsets = ragged.from_binary(words.vocabulary)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return ragged.sums(word_values[words.ids], words.bounds)

    def count_per_word(byte_class: bytes) -> np.ndarray:
        return ragged.sums(
            np.isin(np.arange(256), list(byte_class))[vocab_bytes], vocab_offsets
        )

    n_bytes = np.maximum(sum_per_text(np.diff(vocab_offsets)), 1)
    n_letterless = sum_per_text(
        count_per_word(string.ascii_letters.encode() + bytes(range(128, 256))) == 0
    )
    text_idx = ragged.parent_indices(words.bounds)
    bigram_starts = ragged.window_starts(words.bounds, 2)
    n_distinct_words, top_word_counts = _distinct_and_mode_counts(
        text_idx, words.ids, len(n_words)
    )
    bigram_hashes = ragged.ngram_hashes(words.hashes(), 2)[bigram_starts].astype(
        np.uint32
    )
    n_distinct_bigrams, _ = _distinct_and_mode_counts(
        text_idx[bigram_starts], bigram_hashes, len(n_words)
    )
    n_doubled = np.bincount(
        text_idx[bigram_starts],
        words.ids[bigram_starts] == words.ids[bigram_starts + 1],
        len(n_words),
    )
    return np.column_stack(
        [
            *(
                np.sqrt(sum_per_text(count_per_word(chars.encode())) / n_bytes)
                for chars in _BYTE_CLASSES.values()
            ),
            np.sqrt(n_letterless / n_words),
            np.log(n_bytes / n_words),
            np.sqrt(n_distinct_words / n_words),
            np.sqrt(np.maximum(top_word_counts - 1, 0) / n_words),
            np.sqrt((n_distinct_bigrams + 1) / n_words),
            np.sqrt(n_doubled / n_words),
            np.log(n_words),
        ]
    )


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    features = extract_text_features(words).astype(np.float32)
    feature_vectors = ragged.to_lists(
        features.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
    )
    has_words = pa.array(np.diff(words.bounds) > 0)
    return batch.drop_columns("text").append_column(
        "features", pc.if_else(has_words, feature_vectors, None)
    )


def _logit(probability: Column) -> Column:
    clipped = F.greatest(
        F.least(probability, F.lit(1 - PRIOR_MARGIN)), F.lit(PRIOR_MARGIN)
    )
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_prior_strength(sites_df: DataFrame) -> float:
    """Estimate the pseudo-count to give `parent_rate` for these sites, using the method of moments.

    Site rates deviate from it through sampling noise and true between-site variance; the latter sets the beta prior.
    """
    n, parent_rate = F.col("n"), F.col("parent_rate")
    noise_var = parent_rate * (1 - parent_rate)
    excess_var, max_excess_var = sites_df.agg(
        F.sum(n * (F.col("good") / n - parent_rate) ** 2 - noise_var),
        F.sum((n - 1) * noise_var),
    ).first()
    if not max_excess_var or excess_var <= 0:
        return MAX_STRENGTH
    return min(max(max_excess_var / excess_var - 1, MIN_STRENGTH), MAX_STRENGTH)


def with_site_priors(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add `prior`, a leave-one-out estimate of the fraction of good documents at each row's site.

    `df` must have a `probability` of being good and the non-null columns in `levels`, ordered from host to path.
    """
    leaf_counts_df = materialize_to_parquet(
        df.groupBy(*levels).agg(
            F.count("*").alias("n"), F.sum("probability").alias("good")
        )
    )
    global_rate = leaf_counts_df.agg(F.sum("good") / F.sum("n")).first()[0] or 0.0
    parents_df, prior = None, F.lit(global_rate)
    for depth in range(len(levels)):
        sites_df = leaf_counts_df.groupBy(*levels[: depth + 1]).agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
        if depth:
            sites_df = join_skewed_groups(sites_df, parents_df, levels[:depth])
        else:
            sites_df = sites_df.withColumns(
                {"parent_rate": F.lit(global_rate), "counts": F.array()}
            )
        strength = _estimate_prior_strength(sites_df)
        rate = (F.col("good") + strength * F.col("parent_rate")) / (
            F.col("n") + strength
        )
        counts = F.concat("counts", F.array(F.struct("n", "good")))
        parents_df = materialize_to_parquet(
            sites_df.select(
                *levels[: depth + 1], rate.alias("parent_rate"), counts.alias("counts")
            )
        )
        # Exclude each document from its own prior to avoid double-counting its evidence.
        level_counts = F.col("counts")[depth]
        prior = (level_counts["good"] - F.col("probability") + strength * prior) / (
            level_counts["n"] - 1 + strength
        )
    return join_skewed_groups(df, parents_df.drop("parent_rate"), levels).select(
        *df.columns, prior.alias("prior")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site_levels: Sequence[Column | str],
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's `doc_id`, text-only `text_score`, site `prior`, combined `score` and `kept` flag.

    `labels` has `doc_id` and `label`, 1 for good and 0 for bad; the text model is fitted on at most
    `max_training_rows` of them. `site_levels` lists the levels from host to path, for example the result of
    `extract_url_levels`; null is treated as a regular site value. Priors are computed over all documents.

    The threshold is inclusive. Without labels every text scores 0.5. A text without words scores 0, has a null
    prior, and is excluded from site statistics. See `kerbside.llm` for how malformed rows are handled.
    """
    levels = [f"level_{depth}" for depth in range(len(site_levels))]
    level_cols = (
        F.concat_ws("", level).alias(name) for level, name in zip(site_levels, levels)
    )
    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} string" for name in levels),
            "features array<float>",
        ]
    )
    texts_df = corpus.prepare_texts(docs.select("doc_id", "text", *level_cols), *levels)
    features_df = materialize_to_parquet(
        corpus.map_text_batches(texts_df, _featurize_batch, schema)
    )
    non_empty_df = features_df.filter("features IS NOT NULL")

    sample = (
        corpus.sample_labelled_rows(
            non_empty_df.drop(*levels), labels, max_training_rows
        )
        .toArrow()
        .sort_by("doc_id")
    )
    train_labels = sample["label"].to_numpy()
    model = fit_logistic(
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(float),
        train_labels,
    )
    terms = (
        F.col("features")[i] * weight for i, weight in enumerate(model.weights.tolist())
    )
    log_odds_df = non_empty_df.select(
        "doc_id", *levels, sum(terms, F.lit(model.intercept)).alias("log_odds")
    )

    priors_df = with_site_priors(
        log_odds_df.withColumn("probability", _sigmoid(F.col("log_odds"))), levels
    )
    score = _sigmoid(
        F.col("log_odds") - base_log_odds(train_labels) + _logit(F.col("prior"))
    )
    scored_df = priors_df.select(
        "doc_id",
        F.col("probability").alias("text_score"),
        "prior",
        score.alias("score"),
    )
    empty_texts_df = features_df.filter("features IS NULL").select(
        "doc_id", F.lit(0.0), F.lit(None), F.lit(0.0)
    )
    return scored_df.union(empty_texts_df).withColumn(
        "kept", F.col("score") >= threshold
    )
