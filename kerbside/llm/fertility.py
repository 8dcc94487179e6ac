"""Quality rules based on text statistics and tokenizer fertility under public vocabularies.

Natural text in a given language has a stable characters-per-token ratio, few byte-fallback tokens and high token
entropy. Menus, all-caps text, symbol noise and encoding errors fall outside the bands fitted on the corpus.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbside.llm import corpus, ragged
from kerbside.llm.bucket_pointers import compute_bucket_pointers
from kerbside.llm.vocabularies import (
    RANK_FILE_PATTERN,
    TOKEN,
    load_ranks,
    cache_per_worker,
)
from kerbside.llm.words import WordCache, Words, from_lists, split_words
from kerbside.operators.joins import join_skewed_groups
from kerbside.workspace import materialize_to_parquet

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Han",
    "Hiragana",
    "Hangul",
)

# Entropy is computed over chunks of this many tokens so that it does not grow with text length.
ENTROPY_TOKENS = 64

# Each side of a band extends from the median by this multiple of the distance to its quartile, or the slack if larger.
BAND_WIDTH_FACTOR = 5
MIN_BAND_DOCUMENTS = 30

# Per-worker word cache capacity across all vocabularies, which are memory-intensive themselves.
MAX_CACHED_WORDS = 800_000


class MetricSpec(NamedTuple):
    """A metric's minimum margins around the median, and its default band for scripts with too few documents."""

    name: str
    slack_below: float
    slack_above: float
    default_low: float
    default_high: float


METRICS = (
    MetricSpec("chars_per_token", 0.5, 1.5, 0.3, 8.0),
    MetricSpec("byte_fallback_share", 1.0, 0.15, 0.0, 0.8),
    MetricSpec("token_entropy", 0.07, 1.0, 0.6, 1.0),
)


class _Vocabulary:
    """Tokenizer for a SentencePiece `.model` or `.tiktoken` rank file. Words are encoded as if preceded by a space."""

    def __init__(self, path: str, content: bytes, capacity: int):
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_proto=content)
            self.is_raw_byte = np.array(
                [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
            )
            self._encode = lambda words: model.encode(list(words), num_threads=1)
        else:
            ranks = load_ranks(content)
            self.is_raw_byte = np.zeros(max(ranks.values()) + 1, bool)
            raw_byte_ids = [
                rank
                for token, rank in ranks.items()
                if "\ufffd" in token.decode(errors="replace")
            ]
            self.is_raw_byte[raw_byte_ids] = True
            encoding = tiktoken.Encoding(
                path,
                pat_str=RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._encode = lambda words: (
                encoding.encode_ordinary(f" {word}") for word in words
            )
        self._records = WordCache(self._encode_new, capacity)

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        for batch in itertools.batched(words, 2048):
            yield from (
                np.array(token_ids, TOKEN).tobytes()
                for token_ids in self._encode(batch)
            )

    def measure(self, words: Words, word_chars: np.ndarray) -> np.ndarray:
        """Compute `METRICS` as an array with one row per metric and one column per text."""
        token_ids, offsets = words.expand(self._records(words.distinct()), TOKEN)
        n_tokens = np.maximum(np.diff(offsets), 1)
        n_raw_bytes = ragged.sums(self.is_raw_byte[token_ids], offsets)
        return np.stack(
            [
                word_chars / n_tokens,
                n_raw_bytes / n_tokens,
                normalized_entropy(token_ids, offsets),
            ]
        )


def normalized_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's token entropy in chunks, normalized by the maximum reached when all tokens are distinct."""
    n_tokens = np.diff(offsets)
    n_chunks = -(-n_tokens // ENTROPY_TOKENS)
    text_indices = ragged.parent_indices(ragged.lengths_to_offsets(n_chunks))
    chunk_starts = (
        ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks) * ENTROPY_TOKENS
    )
    chunk_lengths = np.minimum(n_tokens[text_indices] - chunk_starts, ENTROPY_TOKENS)
    keys = np.sort(
        ragged.parent_indices(ragged.lengths_to_offsets(chunk_lengths)) << 32
        | token_ids
    )
    run_starts = np.flatnonzero(ragged.run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    redundancy = np.bincount(
        text_indices[keys[run_starts] >> 32], counts * np.log2(counts), len(n_tokens)
    )
    max_entropy = np.bincount(
        text_indices, chunk_lengths * np.log2(chunk_lengths), len(n_tokens)
    )
    return (max_entropy - redundancy) / np.maximum(max_entropy, 1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = from_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    keys = np.sort(
        (ragged.parent_indices(lines.bounds) << 32 | lines.ids)[has_word[lines.ids]]
    )
    return np.bincount(keys[~ragged.run_start_mask(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = ragged.window_starts(words.bounds, REPEAT_WORDS)
    bucket_ids = compute_bucket_pointers(
        ragged.parent_indices(words.bounds) << 32 | words.ids, 1, starts, REPEAT_WORDS
    )
    repeat_starts = starts[np.bincount(bucket_ids)[bucket_ids] > 1]
    return ragged.sums(
        ragged.covered(repeat_starts, repeat_starts + REPEAT_WORDS, len(words.ids)),
        words.bounds,
    )


class _TextProfiler:
    """Computes the counts, dominant script and metrics for each text in a batch."""

    def __init__(self, paths: Sequence[str], *contents: bytes):
        capacity = MAX_CACHED_WORDS // len(paths)
        self._vocabularies = [
            _Vocabulary(path, content, capacity)
            for path, content in zip(paths, contents)
        ]
        basic_plane = "".join(map(chr, range(1 << 16)))
        self._script_of = np.zeros(len(basic_plane), np.uint8)
        for script_id, script in enumerate(SCRIPTS, 1):
            for match in regex.finditer(rf"\p{{Script={script}}}+", basic_plane):
                self._script_of[match.start() : match.end()] = script_id

    def _scripts(self, words: Words) -> pa.Array:
        """Detect each text's dominant script from the first character of each word."""
        first_chars = pc.utf8_rpad(pc.utf8_slice_codeunits(words.vocabulary, 0, 1), 1)
        code_points = np.frombuffer(
            ragged.from_binary(first_chars)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        n_texts = len(words.bounds) - 1
        n_scripts = len(SCRIPTS) + 1
        bin_indices = (
            ragged.parent_indices(words.bounds) * n_scripts
            + self._script_of.take(code_points, mode="clip")[words.ids]
        )
        script_counts = np.bincount(bin_indices, minlength=n_texts * n_scripts).reshape(
            n_texts, n_scripts
        )
        script_counts[:, 0] = 0
        return pa.array(["Other", *SCRIPTS]).take(script_counts.argmax(axis=1))

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        vocab_bytes, vocab_offsets = ragged.from_binary(words.vocabulary)
        symbols_per_word = ragged.sums(
            np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets
        )
        word_chars = ragged.sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        )
        n_symbols = ragged.sums(symbols_per_word[words.ids], words.bounds)
        counts = (
            np.diff(words.bounds),
            word_chars,
            n_symbols,
            _count_duplicate_lines(batch["text"]),
            _count_repeated_words(words),
        )
        values = np.mean(
            [
                vocabulary.measure(words, word_chars)
                for vocabulary in self._vocabularies
            ],
            axis=0,
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "script": self._scripts(words),
            }
            | dict(zip(COUNTS, counts))
            | {metric.name: value for metric, value in zip(METRICS, values)}
        )


def compute_text_metrics(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Return `doc_id`, `lang`, `script`, counts, `METRICS` averaged over vocabularies, and `base_failed` per document.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated 8-gram).
    A text fails the base rules if it is too short or too repetitive. All counts and metrics are 0 for a text with no
    words. A null or missing `lang` defaults to the empty string.
    """
    get_profiler = cache_per_worker(
        docs.sparkSession, partial(_TextProfiler, vocabulary_paths), *vocabulary_paths
    )
    lang = (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    )
    schema_fields = [
        "doc_id bigint, lang string, script string",
        *(f"{name} bigint" for name in COUNTS),
    ]
    schema_fields += [f"{metric.name} double" for metric in METRICS]
    prepared_docs = corpus.prepare_texts(docs.withColumn("lang", lang), "lang")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return corpus.map_text_batches(
        prepared_docs, lambda batch: get_profiler()(batch), ", ".join(schema_fields)
    ).withColumn("base_failed", base_failed)


def _band_struct(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def fit_bands(doc_metrics: DataFrame) -> DataFrame:
    """Fit the acceptance `bands` (`low`, `high`) for each `script` and `lang`, in `METRICS` order.

    Quartiles come from a histogram of documents that pass the base rules, counting duplicates once. A language with
    too few documents falls back to its script's bands, and a script with too few falls back to the defaults.
    """
    values = F.array(*(metric.name for metric in METRICS)).alias("values")
    valid_metrics = (
        doc_metrics.filter("NOT base_failed")
        .select("script", "lang", values)
        .distinct()
    )
    rounded = valid_metrics.select(
        "script",
        "lang",
        F.posexplode(F.transform("values", lambda value: F.round(value, 3))),
    )
    histogram = rounded.groupBy("script", "lang", "pos", "col").count()
    # A null language marks the script-level rollup.
    rollup = histogram.withColumn("lang", F.explode(F.array("lang", F.lit(None))))
    quartiles = rollup.groupBy("script", "lang", "pos").agg(
        F.percentile("col", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("n_docs"),
    )

    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    slack_below = F.lit([metric.slack_below for metric in METRICS])[F.col("pos")]
    slack_above = F.lit([metric.slack_above for metric in METRICS])[F.col("pos")]
    low = median - F.greatest(BAND_WIDTH_FACTOR * (median - q1), slack_below)
    high = median + F.greatest(BAND_WIDTH_FACTOR * (q3 - median), slack_above)
    sorted_bands = F.sort_array(
        F.collect_list(F.struct("pos", _band_struct(low, high).alias("band")))
    )
    eligible_quartiles = quartiles.filter(F.col("n_docs") >= MIN_BAND_DOCUMENTS)
    fitted_bands = materialize_to_parquet(
        eligible_quartiles.groupBy("script", "lang").agg(
            sorted_bands["band"].alias("own")
        )
    )

    script_bands = fitted_bands.filter("lang IS NULL").select(
        "script", F.col("own").alias("of_script")
    )
    default_bands = (
        _band_struct(F.lit(metric.default_low), F.lit(metric.default_high))
        for metric in METRICS
    )
    groups = doc_metrics.select("script", "lang").distinct()
    joined = groups.join(fitted_bands, ["script", "lang"], "left").join(
        script_bands, "script", "left"
    )
    return joined.select(
        "script",
        "lang",
        F.coalesce("own", "of_script", F.array(*default_bands)).alias("bands"),
    )


def apply_quality_rules(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Return the output of `compute_text_metrics` with the `out_of_band` metric names and a `kept` flag.

    A document is kept if it passes the base rules and every metric is within its band from `fit_bands`, bounds
    inclusive. See `kerbside.llm` for how invalid rows are handled.
    """
    doc_metrics = materialize_to_parquet(compute_text_metrics(docs, vocabulary_paths))
    with_bands = join_skewed_groups(
        doc_metrics, materialize_to_parquet(fit_bands(doc_metrics)), ["script", "lang"]
    )
    bands = [F.col("bands")[i] for i in range(len(METRICS))]
    band_checks = {
        metric.name: F.col(metric.name).between(band["low"], band["high"])
        for metric, band in zip(METRICS, bands)
    }
    out_of_band = F.array_compact(
        F.array(*(F.when(~in_band, name) for name, in_band in band_checks.items()))
    )
    passes_rules = reduce(
        lambda acc, in_band: acc & in_band, band_checks.values(), ~F.col("base_failed")
    )
    return with_bands.select(
        *doc_metrics.columns,
        out_of_band.alias("out_of_band"),
        passes_rules.alias("kept"),
    )
