"""Input tables, each stored at `<data_dir>/<name>.parquet` as a Parquet file or a folder of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.joins import join_skewed_groups
from kerbside.sources.storage import exists
from kerbside.workspace import materialize

# Default micro-batch size limit when a stream processes a backlog.
BYTES_PER_BATCH = 16 << 30

_CORNERS = "x_min int, y_min int, x_max int, y_max int"
_CELL = "cell int, tx float, ty float, tw float, th float, objectness float, class_probs array<float>"

SCHEMAS = {
    "videos": (
        "video_id bigint, video_name string, camera string, started_at timestamp, "
        "width int, height int, fps double, frame_count bigint, meta_json string"
    ),
    "frame_cells": f"video_id bigint, frame bigint, {_CELL}, received_at timestamp",
    "worker_logs": "video_id bigint, worker int, line_no bigint, line_text string",
    "detections": (
        f"video_id bigint, frame bigint, obj_id int, y_class int, confidence int, {_CORNERS}, "
        "is_moving int, received_at timestamp"
    ),
    "track_log": (
        "video_id bigint, frame bigint, obj_id int, is_moving int, car_id bigint, y_class int, confidence int, "
        f"{_CORNERS}, dx int, dy int, received_at timestamp"
    ),
    "frame_images": (
        "video_id bigint, frame bigint, width int, height int, pixels binary, background binary, motion binary"
    ),
    "frame_clips": "video_id bigint, frame bigint, width int, height int, pixels binary",
    "frame_scores": "video_id bigint, frame bigint, scores array<float>, received_at timestamp",
    "images": "image_id bigint, image_path string, task string, edition int, image_set string, width int, height int",
    "image_cells": f"image_id bigint, model_name string, {_CELL}",
    "image_scores": "image_id bigint, model_name string, pass_no int, partner_id bigint, scores array<float>",
    "raw_files": "file_path string, body string, payload binary",
    "model_lists": "list_name string, line_no bigint, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_images(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Read the `images` table, filtered to one task."""
    return read_table(spark, data_dir, "images").filter(F.col("task") == task)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(**rate_limit)
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def filter_new_rows(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are not yet in the Parquet table at `folder`. Keys must be non-null."""
    spark = df.sparkSession
    incoming_keys = df.select(*keys).distinct()
    if not exists(spark, folder):
        return df
    existing_keys = spark.read.schema(incoming_keys.schema).parquet(folder).distinct()
    return join_skewed_groups(
        df,
        materialize(incoming_keys.join(existing_keys, list(keys), "left_anti")),
        keys,
    ).select(*df.columns)


def append_new_rows(df: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append rows with new `keys` to a Parquet table, creating it if needed. Existing files are never modified."""
    new_rows = filter_new_rows(df, folder, keys)
    if not exists(df.sparkSession, folder) or not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(folder)


def append_new_to_table(
    df: DataFrame, data_dir: str, name: str, keys: Sequence[str] = ("video_id",)
) -> None:
    """Cast to an input table's schema and call `append_new_rows`. Streams reading the table pick up the new files."""
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    append_new_rows(df.select(*columns), table_path(data_dir, name), keys)
