"""Pack documents into training sequences using best-fit-decreasing bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged
from kerbside.llm.vocabularies import TOKEN, TOKEN_BYTES, Encoder, cache_per_worker

SEQUENCE_TOKENS = 2048

# Target input text size per packing pool. This yields thousands of chunks, enough to fill nearly every gap.
POOL_BYTES = 12 << 20

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_FIELDS = (
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
)
_SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<{_PLACEMENT_FIELDS}>>"


class CapacityTree:
    """Max segment tree that indexes open sequences by their remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def _mark(self, remaining: int, value: int) -> None:
        largest = self._largest
        node = self._leaves + remaining
        while node and largest[node] != value:
            largest[node] = value
            value = max(value, largest[node ^ 1])
            node = node >> 1

    def add(self, sequence_id: int, remaining: int) -> None:
        """Register a sequence with its remaining capacity."""
        self._sequences[remaining].append(sequence_id)
        self._mark(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        largest, node = self._largest, 1
        if largest[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (largest[2 * node] < length)
        remaining = node - self._leaves
        if len(self._sequences[remaining]) == 1:
            self._mark(remaining, 0)
        return self._sequences[remaining].pop(), remaining


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield each chunk's sequence id and offset, placing chunks in order where they leave the least free space."""
    tree, n_sequences = CapacityTree(capacity), 0
    for length in lengths:
        sequence_id, remaining = tree.take_tightest(length) or (n_sequences, capacity)
        n_sequences += sequence_id == n_sequences
        if remaining > length:
            tree.add(sequence_id, remaining - length)
        yield sequence_id, capacity - remaining


def _cut(
    doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into `capacity`-token chunks plus a remainder. Ids are serialized as 16-bit when they fit."""
    doc_tokens = np.diff(offsets)
    n_chunks = -(-doc_tokens // capacity)
    doc_idx = ragged.parent_indices(ragged.lengths_to_offsets(n_chunks))
    starts = ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
    lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
    id_bytes = ragged.to_binary(
        ids.astype("<u2") if ids.max() < 1 << 16 else ids,
        ragged.lengths_to_offsets(lengths),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx],
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": id_bytes,
        }
    )


def _pack_pool(pool_id: int, chunks: pa.Table, capacity: int, pad_id: int) -> pa.Table:
    chunks = chunks.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    lengths = chunks["length"].to_numpy()
    sequence_ids, offsets = np.array(list(best_fit(lengths.tolist(), capacity))).T

    n_tokens = np.bincount(sequence_ids, lengths).astype(np.int64)
    sequence_offsets = ragged.lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    tokens = np.full(sequence_offsets[-1], pad_id, TOKEN)
    for start, length, ids in zip(
        (sequence_offsets[sequence_ids] + offsets).tolist(),
        lengths.tolist(),
        chunks["ids"],
    ):
        data = ids.as_buffer()
        tokens[start : start + length] = np.frombuffer(data, f"<u{data.size // length}")

    placements = chunks.select(
        ["doc_id", "start", "length", "doc_tokens"]
    ).append_column("offset", pa.array(offsets))
    sorted_placements = (
        placements.take(np.lexsort((offsets, sequence_ids)))
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "token_ids": ragged.to_binary(tokens, sequence_offsets),
            "pieces": ragged.to_lists(
                sorted_placements, ragged.lengths_to_offsets(np.bincount(sequence_ids))
            ),
        }
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack every document's token ids, followed by `end_id`, into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length chunks plus a remainder. Chunks are
    hash-partitioned into pools of bounded size, and each pool is packed longest chunk first, with ties broken by
    `doc_id` and position.

    Each output row has a `sequence_id` (unique but not consecutive), `n_tokens` excluding padding, `token_ids` as
    little-endian 32-bit integers, and `pieces`, its chunks in order: `doc_id`, `start` in the document, `length`,
    `doc_tokens` and `offset`. A sequence is padded to `capacity` with `pad_id` unless its length is a power of two.
    A null or empty text produces only the end id. See `kerbside.llm` for how malformed rows are handled.
    """
    texts_df = corpus.prepare_texts(docs)
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(Encoder, end_id), tokenizer_path
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + corpus.ROW_BYTES)).first()[0] or 1
    )

    def tokenize_and_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _cut(batch["doc_id"].to_numpy(), *get_encoder()(batch["text"]), capacity)

    def pack_chunks(chunks: pa.Table) -> pa.Table:
        return _pack_pool(chunks["pool"][0].as_py(), chunks, capacity, pad_id)

    pool_id = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(math.ceil(total_bytes / pool_bytes))
    )
    return (
        corpus.map_text_batches(texts_df, tokenize_and_chunk, _CHUNK_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_chunks, _SEQUENCE_SCHEMA)
    )


def explode_packed_chunks(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per chunk, with its `token_ids` and their CRC-32."""

    def with_token_ids(chunk: Column) -> Column:
        byte_offset, byte_length = (
            TOKEN_BYTES * chunk[name].cast("int") for name in ("offset", "length")
        )
        return chunk.withField(
            "token_ids", F.substring("token_ids", byte_offset + 1, byte_length)
        )

    chunks_df = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
