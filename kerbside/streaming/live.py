"""Helpers to start a stream, merge its rows into a history table and read its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.ordered import BLOCK, counter_block
from kerbside.sources.tables import read_table, stream_table
from kerbside.streaming.tables import UpsertTable
from kerbside.workspace import repartition_by_row_count, materialize, passing_snapshots

# Blocks are smaller than in batch jobs, since a single late row causes its whole block to be recomputed.
BLOCK_BITS = 9


@dataclass(frozen=True)
class LiveTable:
    """A table updated by calling `merge` on each micro-batch. `folder` holds both the table and the checkpoint."""

    stream: DataFrame
    folder: str
    merge: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with `processingTime="10 seconds"`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with passing_snapshots(self.stream.sparkSession):
                self.merge(batch, batch_id)

        writer = self.stream.writeStream.foreachBatch(process_batch)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Catalogue:
    """The `videos` table in `data_dir`, which may grow while a stream is running."""

    spark: SparkSession
    data_dir: str

    def read(self) -> DataFrame:
        """Read the current contents of the `videos` table."""
        return read_table(self.spark, self.data_dir, "videos")

    def arrivals(self) -> DataFrame:
        """Return a stream of newly added video IDs."""
        return stream_table(self.spark, self.data_dir, "videos").select("video_id")


class _StreamHistory:
    """Deduplicated history of a stream's rows, keyed by video and frame block."""

    def __init__(self, stream: DataFrame, folder: str, bits: int):
        self._block = counter_block("frame", bits).alias("block")
        schema = stream.select("*", self._block).schema.toNullable().toDDL()
        self.table = UpsertTable(
            stream.sparkSession, f"{folder}/history", BLOCK, schema
        )

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into the history and return all rows of the affected blocks."""
        new_rows = batch.filter(F.col("frame").isNotNull()).select("*", self._block)
        existing_rows = self.table.versions(batch_id, new_rows.select(*BLOCK)).drop(
            "batch"
        )
        self.table.write(
            repartition_by_row_count(
                existing_rows.unionByName(new_rows), BLOCK
            ).distinct(),
            batch_id,
        )
        return self.table.written_by(batch_id)


def build_block_stream(
    stream: DataFrame,
    folder: str,
    bits: int,
    merge: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> LiveTable:
    """Build a live table that passes `merge` the full deduplicated history of each `block` that received rows."""
    history = _StreamHistory(stream, folder, bits)
    return LiveTable(
        stream,
        folder,
        lambda batch, batch_id: merge(history.add(batch, batch_id), batch_id),
        read,
    )


def build_catalogued_block_stream(
    stream: DataFrame,
    catalogue: Catalogue,
    folder: str,
    bits: int,
    merge: Callable[[DataFrame, DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> LiveTable:
    """Like `build_block_stream`, for a `merge` that also takes the videos and skips rows of uncatalogued videos.

    Uncatalogued videos are recorded as pending. Once one is catalogued, all its blocks are replayed through `merge`.
    """
    history = _StreamHistory(stream, folder, bits)
    pending_table = UpsertTable(
        stream.sparkSession,
        f"{folder}/unknown",
        ["video_id"],
        "video_id bigint, waits boolean",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        blocks = history.add(batch, batch_id)
        videos = catalogue.read()
        newly_catalogued = (
            pending_table.versions(batch_id)
            .filter("waits")
            .join(videos, "video_id", "left_semi")
            .select("video_id")
        )
        uncatalogued = (
            blocks.select("video_id").distinct().join(videos, "video_id", "left_anti")
        )
        pending_table.write(
            uncatalogued.withColumn("waits", F.lit(True)).unionByName(
                newly_catalogued, True
            ),
            batch_id,
        )
        if batch_id and not newly_catalogued.isEmpty():
            pending_blocks = history.table.versions(
                batch_id + 1, newly_catalogued
            ).filter(F.col("batch") < batch_id)
            blocks = materialize(blocks.unionByName(pending_blocks.drop("batch")))
        merge(blocks, videos, batch_id)

    return LiveTable(
        stream.unionByName(catalogue.arrivals(), allowMissingColumns=True),
        folder,
        process_batch,
        read,
    )
