"""Parquet tables that support keyed upserts from micro-batches.

Each batch writes its changed keys to its own folder, and readers take the latest version of each key.
Writes are idempotent: a replayed batch reads only earlier batches and overwrites its own folder.

Every 16th batch also compacts the current rows of the previous 15 into its folder, every 256th those of the
previous 255, and so on. A reader therefore opens only a few dozen folders, however long the stream has run.
Files are sorted by key, so scans can skip data outside the requested key range.
"""

import itertools
import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.ordered import BLOCK, upsert
from kerbside.sources.storage import glob_paths, remove
from kerbside.workspace import materialize

COMPACTION_FACTOR = 16

# If a batch touches at most this many videos or cameras, push their keys down to the scan to skip the others.
MAX_NAMED_KEYS = 2000
MAX_SCAN_CLAUSES = 32


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's folder, including the batch itself."""
    span = 1
    while (batch_id + 1) % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return span


def _covering_folder_ids(first: int, last: int) -> Iterator[int]:
    """Yield the IDs of the folders that cover batches `first` through `last`, newest first."""
    while last >= first:
        yield last
        last -= _compaction_span(last)


def _scan_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate covering `keys_df`: an IN list on the first key and a lower bound on the second."""
    first_key, *other_keys = keys_df.columns
    range_keys = [
        name
        for name in other_keys[:1]
        if keys_df.schema[name].dataType.typeName() == "long"
    ]
    lower_bound = F.min(*range_keys) if range_keys else F.lit(0)
    key_bounds = (
        keys_df.groupBy(first_key)
        .agg(lower_bound.alias("least"))
        .take(MAX_NAMED_KEYS + 1)
    )
    if len(key_bounds) > MAX_NAMED_KEYS:
        return F.lit(True)
    clauses = []
    keys_per_clause = len(key_bounds) // MAX_SCAN_CLAUSES + 1
    for group in itertools.batched(
        sorted(key_bounds, key=lambda row: row.least), keys_per_clause
    ):
        in_filter = F.col(first_key).isin([row[first_key] for row in group])
        clauses.append(
            reduce(
                operator.and_,
                (F.col(name) >= group[0].least for name in range_keys),
                in_filter,
            )
        )
    return reduce(operator.or_, clauses, F.lit(False))


@dataclass(frozen=True)
class UpsertTable:
    """A table in which a batch's rows replace all earlier rows with the same `keys`.

    Every batch of the stream must call `write`. The `batch` column records which batch wrote each row.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: str
    _own_batches: set[int] = field(default_factory=set, init=False, repr=False)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, compacting if due. Rows become visible to readers once the write completes."""
        columns = (
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        )
        output_df = df.select(*columns, F.lit(batch_id).cast("bigint").alias("batch"))
        if ids_to_compact := list(
            _covering_folder_ids(
                batch_id - _compaction_span(batch_id) + 1, batch_id - 1
            )
        ):
            output_df = upsert(
                self._newest(ids_to_compact), output_df, self.keys
            ).select(*output_df.columns)
        writer = output_df.sortWithinPartitions(*self.keys).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(batch_id)
        )
        self._own_batches.add(batch_id)
        self._retire(batch_id - COMPACTION_FACTOR)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch, excluding those it compacted from earlier batches."""
        return self._scan([batch_id]).filter(F.col("batch") == batch_id).drop("batch")

    def versions(self, before: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest rows prior to batch `before`, optionally filtered to the key prefixes in `keys_df`."""
        batch_ids = list(_covering_folder_ids(0, before - 1))
        if keys_df is None or not batch_ids:
            return self._newest(batch_ids)
        latest_df = self._newest(batch_ids, _scan_filter(keys_df))
        return latest_df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            *latest_df.columns
        )

    def onward(self, before: int, starts: DataFrame) -> DataFrame:
        """Like `versions`, but `starts` gives an inclusive lower bound on the second key for each first key."""
        batch_ids, (join_key, range_key) = (
            list(_covering_folder_ids(0, before - 1)),
            starts.columns,
        )
        if not batch_ids:
            return self._newest(batch_ids)
        df = self._newest(batch_ids, _scan_filter(starts))
        return (
            df.join(starts.toDF(join_key, "_start"), join_key)
            .filter(F.col(range_key) >= F.col("_start"))
            .drop("_start")
        )

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self.versions(self.batches()).drop("batch")

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = glob_paths(self.spark, self._path("*") + "/_SUCCESS")
        return (
            max(
                (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers),
                default=-1,
            )
            + 1
        )

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/folder={batch_id}"

    def _retire(self, cutoff_id: int) -> None:
        """Delete this run's folders that were superseded as of batch `cutoff_id` and are too old to have readers."""
        retained_ids = set(_covering_folder_ids(0, cutoff_id))
        for batch_id in [
            own_id
            for own_id in self._own_batches
            if own_id < cutoff_id and own_id not in retained_ids
        ]:
            remove(self.spark, self._path(batch_id))
            self._own_batches.remove(batch_id)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(self._path, batch_ids))
        )

    def _newest(
        self, batch_ids: Sequence[int], condition: Column | None = None
    ) -> DataFrame:
        df = (
            self._scan(batch_ids)
            if condition is None
            else self._scan(batch_ids).filter(condition)
        )
        if len(batch_ids) < 2:
            return df
        latest_versions = df.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        return df.join(latest_versions, [*self.keys, "batch"], "left_semi").select(
            *df.columns
        )


class BlockTable:
    """Video rows upserted one block of frames at a time, with one summary row per block.

    A batch uses the summaries to find the blocks it must recompute, and reads only the rows of those blocks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, row_schema: str, summary_schema: str
    ):
        key_schema = "video_id bigint, block bigint"
        self.rows = UpsertTable(
            spark, f"{folder}/rows", BLOCK, f"{key_schema}, {row_schema}"
        )
        self.summaries = UpsertTable(
            spark, f"{folder}/blocks", BLOCK, f"{key_schema}, {summary_schema}"
        )

    def context(
        self, changed_blocks: DataFrame, batch_id: int, reach: Column | None = None
    ) -> DataFrame:
        """Return the stored summaries that `changed_blocks` depend on, and all those that depend on them.

        The lookback is `reach` blocks (default 1) from each video's first changed block, and always includes the latest
        preceding block. `is_earlier` flags blocks before the change. Older summaries are read only after a gap.
        """
        if not batch_id:
            return (
                self.summaries.versions(0)
                .drop("batch")
                .withColumn("is_earlier", F.lit(True))
            )
        start_block = F.min(F.col("block") - (1 if reach is None else reach)).alias(
            "block"
        )
        starts = materialize(
            changed_blocks.groupBy("video_id").agg(
                start_block, F.min("block").alias("first_changed")
            )
        )

        def with_is_earlier(summaries: DataFrame) -> DataFrame:
            joined_df = summaries.drop("batch").join(starts.drop("block"), "video_id")
            return joined_df.withColumn(
                "is_earlier", F.col("block") < F.col("first_changed")
            ).drop("first_changed")

        recent_df = materialize(
            with_is_earlier(self.summaries.onward(batch_id, starts.select(*BLOCK)))
        )
        videos_with_gap = starts.select("video_id").join(
            recent_df.filter("is_earlier"), "video_id", "left_anti"
        )
        older_df = with_is_earlier(
            self.summaries.versions(batch_id, videos_with_gap)
        ).filter("is_earlier")
        latest_df = older_df.groupBy("video_id").agg(
            F.max_by(F.struct(*older_df.columns), "block").alias("latest")
        )
        return materialize(recent_df.unionByName(latest_df.select("latest.*")))

    def load(self, blocks: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of the given blocks as they were before batch `batch_id`."""
        return self.rows.versions(batch_id, blocks.select(*BLOCK)).drop("batch")

    def write(self, rows: DataFrame, summaries: DataFrame, batch_id: int) -> None:
        """Upsert the rows and summaries of the blocks updated by one batch."""
        self.rows.write(rows, batch_id)
        self.summaries.write(summaries, batch_id)
