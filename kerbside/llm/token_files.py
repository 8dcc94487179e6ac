"""A binary file format for range-coded token ids, with parallel reads and block-level random access.

A folder contains `part-*.tok` files and a Parquet table, `index`, that lists their blocks. In file name order,
documents are sorted by ascending id. Each file is a sequence of independent blocks with this little-endian layout:

    header: magic, document count, body length, CRC-32 of the body, CRC-32 of the token ids (4 bytes each)
    body: document ids (8 bytes each), token counts (4 bytes each), `range_coder` output
"""

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import corpus, ragged, range_coder
from kerbside.llm.vocabularies import Encoder, cache_per_worker
from kerbside.operators.ordered import with_running_aggregates
from kerbside.sources.storage import exists
from kerbside.sources.task_files import TaskFolder, folder_uri
from kerbside.workspace import materialize_to_parquet, get_parallelism

MAGIC = b"KTK1"
BLOCK_TOKENS = 1 << 21
BLOCKS_PER_FILE = 128

_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_INDEX_SCHEMA = "file string, offset bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"


class Block(NamedTuple):
    """A batch of complete documents: their ids, token counts, and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def encode_block(block: Block) -> bytes:
    """Serialize a block to its on-disk format."""
    body = b"".join(
        [
            block.doc_ids.astype("<i8"),
            block.lengths.astype("<u4"),
            range_coder.encode(block.ids),
        ]
    )
    return (
        struct.pack(
            _HEADER_FORMAT,
            MAGIC,
            len(block.doc_ids),
            len(body),
            zlib.crc32(body),
            zlib.crc32(block.ids),
        )
        + body
    )


def decode_block(data: bytes) -> Block:
    """Deserialize the output of `encode_block`. Raise ValueError if the block is corrupt."""
    magic, n_docs, body_bytes, body_crc, ids_crc = struct.unpack_from(
        _HEADER_FORMAT, data.ljust(_HEADER_BYTES)
    )
    body = data[_HEADER_BYTES:]
    if (magic, body_bytes, body_crc) != (MAGIC, len(body), zlib.crc32(body)):
        raise ValueError("damaged token block: its bytes do not match their checksum")
    doc_ids = np.frombuffer(body, "<i8", n_docs)
    lengths = np.frombuffer(body, "<u4", n_docs, doc_ids.nbytes)
    token_ids = range_coder.decode(
        body[doc_ids.nbytes + lengths.nbytes :], int(lengths.sum())
    )
    if zlib.crc32(token_ids) != ids_crc:
        raise ValueError("damaged token block: its ids do not match their checksum")
    return Block(doc_ids, lengths, token_ids)


def _regroup_blocks(blocks: Iterable[Block], block_tokens: int) -> Iterator[Block]:
    """Regroup documents into blocks, flushing at the first document boundary at or after `block_tokens` tokens."""
    remainder = []
    for block in blocks:
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*remainder, block))
        while len(token_ids) >= block_tokens:
            offsets = ragged.lengths_to_offsets(lengths)
            split_index = np.searchsorted(offsets, block_tokens)
            yield Block(
                doc_ids[:split_index],
                lengths[:split_index],
                token_ids[: offsets[split_index]],
            )
            doc_ids = doc_ids[split_index:]
            lengths = lengths[split_index:]
            token_ids = token_ids[offsets[split_index] :]
        remainder = [Block(doc_ids, lengths, token_ids)] if len(token_ids) else []
    yield from remainder


def _write_blocks(blocks: Iterable[Block], uri: str) -> Iterator[pa.RecordBatch]:
    """Write a partition's blocks and yield their index entries. Idempotent: a retried task rewrites the same files."""
    folder = TaskFolder(uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, file_blocks in itertools.groupby(
        enumerate(blocks), lambda item: item[0] // BLOCKS_PER_FILE
    ):
        file_name = f"part-{partition_id:08d}-{file_index:05d}.tok"
        entries = []
        with folder.replacing(file_name) as stream:
            for _, block in file_blocks:
                location = {
                    "file": file_name,
                    "offset": stream.tell(),
                    "n_bytes": stream.write(encode_block(block)),
                }
                first_id, last_id = block.doc_ids[[0, -1]]
                entries.append(
                    {
                        **location,
                        "first_doc_id": first_id,
                        "last_doc_id": last_id,
                        "n_tokens": len(block.ids),
                    }
                )
        yield pa.RecordBatch.from_pylist(entries)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to `folder` in ascending `doc_id` order.

    The folder must not already have an index. The index is written last, so its presence marks a complete write.
    Null or empty text produces only `end_id`, and an oversized document extends its block instead of being split.
    See `kerbside.llm` for malformed row handling.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    get_encoder = cache_per_worker(spark, partial(Encoder, end_id), tokenizer_path)
    uri = folder_uri(spark, folder)

    def tokenize_batch(batch: pa.RecordBatch) -> Block:
        token_ids, offsets = get_encoder()(batch["text"])
        return Block(batch["doc_id"].to_numpy(), np.diff(offsets), token_ids)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_blocks(
            _regroup_blocks(
                map(tokenize_batch, corpus.slice_batches(batches)), block_tokens
            ),
            uri,
        )

    sorted_docs = (
        corpus.prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    blocks = materialize_to_parquet(
        sorted_docs.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    running_totals = with_running_aggregates(
        blocks,
        [],
        ["first_doc_id"],
        {"start": ("sum", "n_tokens")},
        block=F.col("task"),
    )
    index = running_totals.withColumn("start", F.col("start") - F.col("n_tokens")).drop(
        "task"
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each block's `file`, `offset`, `n_bytes`, document id range, `n_tokens` and global token offset `start`."""
    return spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, blocks: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset) and `token_ids` (little-endian 32-bit integers).

    Pass a subset of the `read_index` rows as `blocks` to read only those blocks. A corrupt block fails the job.
    """
    uri = folder_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with task_folder.open(entry["file"]) as stream:
                block = decode_block(stream.read_at(entry["n_bytes"], entry["offset"]))
            offsets = ragged.lengths_to_offsets(block.lengths)
            starts = entry["start"] + offsets[:-1]
            token_ids = ragged.to_binary(block.ids, offsets)
            yield pa.record_batch(
                {"doc_id": block.doc_ids, "start": starts, "token_ids": token_ids}
            )

    selected_blocks = read_index(spark, folder) if blocks is None else blocks
    return selected_blocks.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids binary"
    )
