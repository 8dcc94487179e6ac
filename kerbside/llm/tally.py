"""Distributed key counting that gives each shard the corpus-wide counts of its hash keys.

One Spark row per key is too expensive for operators that generate a key per word. Instead, each shard sends every
distinct key once, truncated to four bytes and packed into one row per bucket, and receives the totals in the same
order. A key that occurs in every document therefore costs one entry per shard, and the exchange includes neither
documents nor positions.

Keys that collide on both bucket and truncated value are counted together, so totals may overcount but never
undercount. Callers use totals only to skip or order work.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import ragged
from kerbside.workspace import get_parallelism

MAX_TOTAL = np.iinfo(np.uint16).max
SHARDS_PER_BUCKET = 2


class ShardPlan(NamedTuple):
    """A plan to hash-partition documents by id into `count` bounded-size shards, spread over `tasks` tasks."""

    count: int
    tasks: int

    def of_document(self) -> Column:
        """Return the shard id for a row's `doc_id`."""
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")

    def grouped(self, df: DataFrame, id_col: str):
        """Group rows by shard or bucket id. Groups are assigned to tasks round-robin, as hashing would be uneven."""
        return df.repartitionById(self.tasks, id_col).groupBy(id_col)

    def dealt(self, df: DataFrame):
        """Assign each row to its document's `shard` and group by it."""
        return self.grouped(df.withColumn("shard", self.of_document()), "shard")


def plan_shards(df: DataFrame, total_size: int, shard_size: int) -> ShardPlan:
    """Plan shards of at most `shard_size` on average, using smaller ones if task slots would otherwise be idle."""
    spark = df.sparkSession
    parallelism = max(get_parallelism(spark), spark.sparkContext.defaultParallelism)
    n_tasks = max(1, min(parallelism, math.ceil(16 * total_size / shard_size)))
    return ShardPlan(
        n_tasks * max(1, math.ceil(total_size / shard_size / n_tasks)), n_tasks
    )


def contiguous_column(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous Arrow array."""
    return table[name].combine_chunks()


def _binary_column_to_numpy(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return ragged.from_binary(contiguous_column(table, name))[0].view(dtype)


class ShardedKeyCounter(NamedTuple):
    """Counts 64-bit keys across shards, with a separate count for each of `kinds` occurrence types."""

    shards: ShardPlan
    kinds: int = 1

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct (bucket, truncated key) pairs and each input key's index into them."""
        buckets = (keys >> np.uint64(32)) % np.uint64(
            math.ceil(self.shards.count / SHARDS_PER_BUCKET)
        )
        return np.unique(
            buckets << np.uint64(32) | keys.astype(np.uint32), return_inverse=True
        )

    def _parcels(
        self, shard_id: int, keys: np.ndarray, kind_ids: np.ndarray | int
    ) -> pa.Table:
        slots, slot_indices = self._slots(keys)
        counts = np.bincount(
            slot_indices * self.kinds + kind_ids, minlength=len(slots) * self.kinds
        )
        buckets = (slots >> np.uint64(32)).astype(np.int32)
        bucket_starts = np.flatnonzero(ragged.run_start_mask(buckets))
        offsets = np.append(bucket_starts, len(slots))
        return pa.table(
            {
                "shard": np.full(len(bucket_starts), shard_id, np.int32),
                "bucket": buckets[bucket_starts],
                "keys": ragged.to_binary(slots.astype(np.uint32), offsets),
                "counts": ragged.to_binary(
                    counts.clip(max=MAX_TOTAL).astype(np.uint16), offsets * self.kinds
                ),
            }
        )

    def _add_up(self, partial_counts: pa.Table) -> pa.Table:
        _, key_indices = np.unique(
            _binary_column_to_numpy(partial_counts, "keys", np.uint32),
            return_inverse=True,
        )
        data, byte_offsets = ragged.from_binary(
            contiguous_column(partial_counts, "counts")
        )
        counts = data.view(np.uint16).reshape(-1, self.kinds)
        totals = [
            np.bincount(key_indices, kind_counts)
            .clip(max=MAX_TOTAL)
            .astype(np.uint16)[key_indices]
            for kind_counts in counts.T
        ]
        packed_totals = ragged.to_binary(
            np.stack(totals, axis=1).ravel().view(np.uint8), byte_offsets
        )
        return partial_counts.select(["shard", "bucket"]).append_column(
            "totals", packed_totals
        )

    def apply(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | int]],
        process_shard: Callable[
            [pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table
        ],
        schema: str,
    ) -> DataFrame:
        """Count the keys and kinds returned by `extract_keys` across all shards, then call `process_shard` on each.

        `process_shard` also receives a lookup function, which must be called with all of the shard's keys. It returns
        one row of totals per key and one column per kind, capped at `MAX_TOTAL`.
        """

        def count_shard_keys(shard: pa.Table) -> pa.Table:
            return self._parcels(shard["shard"][0].as_py(), *extract_keys(shard))

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            return self._add_up(partial_counts)

        def process_with_totals(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
            totals = _binary_column_to_numpy(
                global_counts.sort_by("bucket"), "totals", np.uint16
            ).reshape(-1, self.kinds)
            return process_shard(shard, lambda keys: totals[self._slots(keys)[1]])

        partial_counts = self.shards.dealt(df).applyInArrow(
            count_shard_keys, "shard int, bucket int, keys binary, counts binary"
        )
        global_counts = self.shards.grouped(partial_counts, "bucket").applyInArrow(
            merge_counts, "shard int, bucket int, totals binary"
        )
        return (
            self.shards.dealt(df)
            .cogroup(self.shards.grouped(global_counts, "shard"))
            .applyInArrow(process_with_totals, schema)
        )
