"""Writers for files that need exact names: label files and the logs in each video's folder.

Spark's writers generate their own file names and commit folders sequentially in a single thread, which does not
scale to a folder per video. Here Spark partitions and sorts the lines, and each task writes hidden temporary files
and then renames them. A failed or retried task never leaves a partial output file.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_if_small
from kerbside.sources.task_files import TaskFolder, folder_uri, is_mounted
from kerbside.workspace import materialize, get_parallelism

# Logs are sorted and concatenated in blocks of 2 ** LOG_BLOCK_BITS frames or lines.
LOG_BLOCK_BITS = 12


def is_safe_path(path: Column) -> Column:
    """Check that a path from the data has no `..` segment, to prevent path traversal."""
    return ~path.rlike(r"(?:\A|/)\.\.(?:/|\z)")


def _concat_consecutive_rows(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> pa.RecordBatch:
    """Collapse each run of rows with equal `keys` into its first row, concatenating their `text`."""
    boundaries = sorted(
        {
            0,
            *(
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            ),
        }
    )
    texts = pc.binary_join(pa.ListArray.from_arrays(boundaries, batch["text"]), "")
    return batch.take(boundaries[:-1]).set_column(
        batch.schema.get_field_index("text"), "text", texts
    )


def _write_files(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(root_uri)
    merged_batches = (
        _concat_consecutive_rows(batch, ["file_path"]) for batch in batches
    )
    chunks = (
        chunk
        for merged in merged_batches
        for chunk in zip(merged["file_path"].to_pylist(), merged["text"])
    )
    for path, file_chunks in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
        with folder.replacing(path) as stream:
            for _, text in file_chunks:
                stream.write(text.as_buffer())
        yield pa.record_batch({"file_path": [path]})


def _partition_by_file(
    pieces: DataFrame, order: Sequence[str], *extra_keys: str
) -> DataFrame:
    # Paths share long prefixes, so partitioning and sorting by their hash is much faster.
    hashed = pieces.withColumn("path_hash", F.xxhash64("file_path", *extra_keys))
    partitioned = hashed.repartition(get_parallelism(pieces.sparkSession), "path_hash")
    return partitioned.sortWithinPartitions("path_hash", "file_path", *order).drop(
        "path_hash"
    )


def write_named_files(pieces: DataFrame, root: str) -> None:
    """Write files under `root`, overwriting existing files with the same names.

    `pieces` has `file_path` and `text`. Its other columns, from left to right, are the sort keys within each file.
    """
    order = [name for name in pieces.columns if name not in ("file_path", "text")]
    write_partition = partial(_write_files, folder_uri(pieces.sparkSession, root))
    written = (
        _partition_by_file(pieces, order)
        .select("file_path", "text")
        .mapInArrow(write_partition, "file_path string")
    )
    written.write.format("noop").mode("append").save()


def _write_chunks(
    root_uri: str, mark: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each chunk at byte offset `start` in its temporary file. A chunk with a null `start` is a complete file."""
    folder = TaskFolder(root_uri)
    for batch in batches:
        for path, offset, text in zip(
            batch["file_path"].to_pylist(), batch["start"].to_pylist(), batch["text"]
        ):
            if offset is None:
                with folder.replacing(path) as stream:
                    stream.write(text.as_buffer())
            else:
                folder.write_into_draft(path, mark, offset, text.as_buffer())
        yield batch.select(["file_path"])


def _for_each_file(
    files: DataFrame, root_uri: str, action: Callable[[TaskFolder, str, int], None]
) -> None:
    def apply_action(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(root_uri)
        for batch in batches:
            for path, size in zip(
                batch["file_path"].to_pylist(), batch["size"].to_pylist()
            ):
                action(folder, path, size)
            yield batch

    partitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    partitioned.mapInArrow(apply_action, files.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_chunks_in_parallel(pieces: DataFrame, root_uri: str) -> None:
    """Write each task's chunks directly at their file offsets. Only chunk lengths are shuffled to compute offsets."""
    chunks = materialize(
        pieces.select(
            "file_path", "block", F.monotonically_increasing_id().alias("piece"), "text"
        )
    )
    file_window = Window.partitionBy("file_path")
    end_offset = F.sum("length").over(
        file_window.orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, 0)
    )
    layout_cols = {
        "start": end_offset - F.col("length"),
        "size": F.sum("length").over(file_window),
        "pieces": F.count("*").over(file_window),
    }
    lengths = chunks.withColumn("length", F.octet_length("text")).drop("text")
    offsets = materialize(lengths.withColumns(layout_cols).filter(F.col("pieces") > 1))

    temp_files = offsets.select("file_path", "size").distinct()
    has_temp_files = not offsets.isEmpty()
    mark = uuid.uuid4().hex
    if has_temp_files:
        _for_each_file(
            temp_files,
            root_uri,
            lambda folder, path, size: folder.begin_draft(path, mark),
        )
    with_offsets = chunks.join(
        broadcast_if_small(offsets.select("piece", "start")), "piece", "left"
    ).select("file_path", "start", "text")
    written = with_offsets.mapInArrow(
        partial(_write_chunks, root_uri, mark), "file_path string"
    )
    written.write.format("noop").mode("append").save()
    if has_temp_files:
        _for_each_file(
            temp_files,
            root_uri,
            lambda folder, path, size: folder.finish_draft(path, mark, size),
        )


def write_logs(lines: DataFrame, root: str) -> None:
    """Write each log as one sorted file under `root`, overwriting only files with the same names.

    `lines` has `file_path`, `position` (a frame or line number), `offset` (a tiebreaker) and `line`. A null line adds
    no content, but its file is still written. Blocks are sorted and concatenated in parallel, and on a mounted file
    system also written in parallel. Other stores only support sequential writes, so there one task writes each file.
    """
    pieces = lines.select(
        "file_path",
        F.coalesce(F.shiftright("position", LOG_BLOCK_BITS), F.lit(0)).alias("block"),
        "position",
        "offset",
        F.coalesce(F.concat("line", F.lit("\n")), F.lit("")).alias("text"),
    )
    blocks = _partition_by_file(pieces, ["position", "offset"], "block").mapInArrow(
        lambda batches: (
            _concat_consecutive_rows(batch, ["file_path", "block"]) for batch in batches
        ),
        pieces.schema.toNullable(),
    )
    root_uri = folder_uri(lines.sparkSession, root)
    if is_mounted(root_uri):
        _write_chunks_in_parallel(blocks, root_uri)
    else:
        write_named_files(blocks, root)
