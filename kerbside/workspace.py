"""Helpers for materializing intermediate results in shared storage and for sizing partitions."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.storage import remove

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

# Target maximum of narrow rows per task, and the minimum that justifies using another idle core.
MAX_TASK_ROWS, MIN_TASK_ROWS = 500_000, 25_000

# Paths of the snapshots created inside `passing_snapshots`, keyed by thread ID.
_temp_paths: dict[int, list[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which all executors can access.

    A local session without one falls back to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kerbside-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with their partitioning preserved, so later steps on the same keys avoid a shuffle.

    Checkpointing an adaptive plan loses its output partitioning, so AQE is temporarily disabled for the session.
    """
    conf = rows.sparkSession.conf
    original_aqe = conf.get(ADAPTIVE_SETTING)
    conf.set(ADAPTIVE_SETTING, "false")
    try:
        return materialize(rows)
    finally:
        conf.set(ADAPTIVE_SETTING, original_aqe)


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet snapshot, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares; after a few dozen iterations the
    estimate is large enough to stall the planner. Parquet reports its actual size and supports predicate pushdown.
    """
    folder = f"{get_shared_folder(rows.sparkSession)}/snapshot-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _temp_paths.get(threading.get_ident(), []).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def passing_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the snapshots created within this context. Others are kept, as results may depend on them."""
    _temp_paths[threading.get_ident()] = []
    try:
        yield
    finally:
        for folder in _temp_paths.pop(threading.get_ident()):
            remove(spark, folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would coalesce too aggressively."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for `n_rows` narrow rows."""
    min_partitions = min(
        n_rows // MIN_TASK_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(n_rows / MAX_TASK_ROWS), min_partitions)


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[Column | str],
    n_partitions: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Repartition by `keys` into partitions sized by row count. Triggers a count unless `n_partitions` is given.

    Spark sizes partitions by compressed bytes, so a task can get more narrow rows than it can hash or sort in memory.
    If set, `label` names an added column holding each row's partition ID.
    """
    n_partitions = n_partitions or partition_count_for_rows(
        rows.sparkSession, rows.count()
    )
    if label is None:
        return rows.repartition(n_partitions, *keys)
    return rows.withColumn(
        label, F.pmod(F.hash(*keys), F.lit(n_partitions))
    ).repartitionById(n_partitions, label)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if it has too few splits; otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
