"""Input and evaluation for sequence models: next-token pairs and perplexity."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import typed_literal

NUM_BYTE_PAIRS = 256 * 256
WORD_DELIMITERS = b" \t\n"
MAX_BITS_PER_WORD = 1000
_TEXT_BATCH_SIZE = 256


def build_token_pairs(streams: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Pair each token in a file with the next, wrapping around at the end, and look both up in the vocabulary."""
    tokens = F.col("tokens")
    words = typed_literal(list(vocabulary), "array<string>")
    next_tokens = F.concat(F.slice(tokens, 2, F.size(tokens)), F.slice(tokens, 1, 1))
    zipped = F.arrays_zip(tokens.alias("token"), next_tokens.alias("next_token"))
    pairs = streams.select(
        "file_path", F.posexplode(zipped).alias("at", "pair")
    ).select(
        "file_path",
        (F.col("at").cast("bigint") + 1).alias("token_no"),
        "pair.*",
        F.get(words, "pair.token").alias("word"),
        F.get(words, "pair.next_token").alias("next_word"),
    )
    return pairs.withColumn(
        "is_valid", F.col("word").isNotNull() & F.col("next_word").isNotNull()
    )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.filter(F.octet_length("text") > 1).select(
        "doc_id", F.col("text").cast("binary")
    )


def _iter_byte_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, start offsets and adjacent byte pairs, encoded as 256 * a + b, for each chunk of texts.

    The last byte of a text has no successor and is encoded as the sentinel `NUM_BYTE_PAIRS`.
    """
    for batch in batches:
        for chunk in (
            batch.slice(offset, _TEXT_BATCH_SIZE)
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE)
        ):
            texts = chunk["text"].to_pylist()
            symbols = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([len(text) for text in texts])
            codes = symbols.astype(np.intp) << 8
            codes[:-1] |= symbols[1:]
            codes[ends - 1] = NUM_BYTE_PAIRS
            yield chunk["doc_id"], np.concatenate([[0], ends[:-1]]), codes


def count_byte_pairs(documents: DataFrame) -> DataFrame:
    """Count each `pair` of adjacent bytes, encoded as 256 * a + b. Counts are pre-aggregated per partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BYTE_PAIRS + 1, np.int64)
        for _, _, codes in _iter_byte_pairs(batches):
            counts += np.bincount(codes)
        observed_pairs = np.flatnonzero(counts[:NUM_BYTE_PAIRS])
        yield pa.record_batch({"pair": observed_pairs, "count": counts[observed_pairs]})

    partial_counts = _texts(documents).mapInArrow(
        count_partition, "pair bigint, count bigint"
    )
    return partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))


def compute_perplexities(documents: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Compute each document's per-byte and per-word perplexity under the byte bigram model given by `pair_counts`.

    The model has at most 65,536 entries, regardless of corpus size, and is sent to every task.
    """
    model = pair_counts.toArrow()
    counts = np.zeros((256, 256))
    counts.flat[model["pair"].to_numpy()] = model["count"].to_numpy()
    with np.errstate(divide="ignore"):
        surprisal = np.append(
            -np.log2(counts / counts.sum(axis=1, keepdims=True).clip(min=1)), 0.0
        )
    is_word_boundary = np.append(
        np.isin(np.arange(NUM_BYTE_PAIRS) % 256, list(WORD_DELIMITERS)), False
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, codes in _iter_byte_pairs(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "symbols": np.diff(starts, append=len(codes)) - 1,
                    "words": np.add.reduceat(
                        is_word_boundary[codes], starts, dtype=np.int64
                    )
                    + 1,
                    "bits": np.add.reduceat(surprisal[codes], starts),
                }
            )

    bits_per_word = F.col("bits") / F.col("words")
    scored = _texts(documents).mapInArrow(
        score_partition, "doc_id bigint, symbols bigint, words bigint, bits double"
    )
    return scored.withColumns(
        {
            "perplexity": 2.0 ** (F.col("bits") / F.col("symbols")),
            "word_perplexity": F.when(
                bits_per_word <= MAX_BITS_PER_WORD, 2.0**bits_per_word
            ),
        }
    ).drop("bits")
