"""Shared corpus utilities: input cleaning, exact duplicate detection and Arrow batch processing."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.joins import join_skewed_groups, broadcast_if_small
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize_to_parquet, ensure_min_partitions

# Target bytes of text per slice processed in Python. A single long text can exceed this.
SLICE_BYTES = 3 << 20

# Spark closes a batch only after a row crosses this limit, so leave headroom for most batches to fit in one slice.
BATCH_BYTES = SLICE_BYTES * 15 // 16

# Per-row overhead used when sizing partitions, so that empty texts still have a cost.
ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def snapshot_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize to Parquet and delete the shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the full row whose text sorts last. Rows with null ids are dropped.

    If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if not valid_docs.agg(F.count("doc_id") > F.count_distinct("doc_id")).first()[0]:
        return valid_docs
    rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row.text"), F.to_json("row"))
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, deduplicate by id, and replace null text with an empty string."""
    deduplicated = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
        )
    )
    return deduplicated.withColumn("text", F.coalesce("text", F.lit("")))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `text` each, preserving row order."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
        yield from (
            batch[start:end]
            for start, end in itertools.pairwise([0, *split_indices, len(batch)])
        )
        # Workers are reused across tasks, and Arrow's pool would otherwise hold on to the memory it has freed.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to size-bounded Arrow slices within each partition.

    A slice keeps its parent batch in memory in both the JVM and Python, so the session's Arrow batch limit is set to
    `BATCH_BYTES` unless already configured. The setting is not restored because the result is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, BATCH_BYTES)
    return ensure_min_partitions(df).mapInArrow(
        lambda batches: map(func, slice_batches(batches)), schema
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `rejected`, preserving all columns."""
    remaining = docs.join(
        broadcast_if_small(materialize_to_parquet(rejected.select("doc_id"))),
        "doc_id",
        "left_anti",
    )
    return remaining.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


class ExactDuplicates(NamedTuple):
    """`originals` holds the lowest-id document per text; `later` maps each duplicate's `doc_id` to `original_id`."""

    originals: DataFrame
    later: DataFrame
    original_bytes: int


def find_exact_duplicates(docs: DataFrame, min_bytes: int = 0) -> ExactDuplicates:
    """Separate originals from exact duplicates among texts of at least `min_bytes`, grouping by digest, not text."""
    digest = F.unhex(F.sha2("text", 256))
    digests = materialize_to_parquet(
        ensure_min_partitions(docs).select(
            "doc_id", digest.alias("digest"), F.octet_length("text").alias("n_bytes")
        )
    )
    groups = materialize_to_parquet(
        digests.groupBy("digest", "n_bytes").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("n_docs")
        )
    )
    meets_min_size = F.col("n_bytes") >= min_bytes
    duplicate_groups = groups.filter((F.col("n_docs") > 1) & meets_min_size).select(
        "digest", "original_id"
    )
    duplicates = materialize_to_parquet(
        join_skewed_groups(digests, duplicate_groups, ["digest"])
        .filter("doc_id > original_id")
        .drop("digest")
    )
    originals = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    original_bytes = F.sum(
        (F.col("n_bytes") + ROW_BYTES)
        * F.when(meets_min_size, 1).otherwise(F.col("n_docs"))
    )
    return ExactDuplicates(
        originals, duplicates, groups.agg(original_bytes).first()[0] or 0
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`) from the `labels` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows labelled 0 or 1 in `labels`, deterministically by a hash of `doc_id`.

    A document with both labels is treated as 1.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = materialize_to_parquet(
        valid_labels.join(df.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample first so the final single-task sort and limit stays small regardless of the number of labels.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    downsampled = matched_labels.filter(
        sample_key < 2 * max_rows / max(matched_labels.count(), 1)
    )
    return df.join(
        F.broadcast(downsampled.orderBy(sample_key, "doc_id").limit(max_rows)), "doc_id"
    )
