"""Writers for Parquet tables and sorted text output.

Text output is a folder of part files; concatenating them in name order gives the full text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.sources.storage import create_empty_file, exists
from kerbside.sources.task_files import TaskFolder, folder_uri
from kerbside.workspace import get_parallelism

# Per-video tables and text output are split across tasks only at multiples of 2 ** PART_BITS frames or lines.
PART_BITS = 16

# The characters that Spark escapes in partition folder names, and its placeholder for an empty value.
_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: int | str) -> str:
    """Return the Hive-style partition folder name that Spark expects for this value."""
    return f"{column}={re.sub(_ESCAPE_PATTERN, lambda match: f'%{ord(match[0]):02X}', str(value)) or _HIVE_DEFAULT_PARTITION}"


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _range_partition_and_sort(
    df: DataFrame, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    part_index = F.shiftright(order[0], PART_BITS)
    return df.repartitionByRange(
        get_parallelism(df.sparkSession), *per, part_index
    ).sortWithinPartitions(*per, *order)


def overwrite_video_partitions(
    df: DataFrame,
    videos: DataFrame,
    folder: str,
    video: str = "video_id",
    order: Sequence[str] = ("frame", "obj_id"),
) -> None:
    """Write sorted Parquet partitioned by video, overwriting the partitions of `videos` and preserving the rest.

    Each task commits its own files, which avoids a single-threaded commit of one folder per video. Stale part files
    are overwritten with empty ones.
    """
    spark = df.sparkSession
    uri = folder_uri(spark, folder)
    empty_table = to_arrow_schema(df.drop(video).schema).empty_table()

    def write_parquet_file(table: pa.Table, key: int | str, file_name: str) -> None:
        with TaskFolder(uri).replacing(
            f"{partition_folder(video, key)}/{file_name}"
        ) as stream:
            pq.write_table(table, stream)

    def write_part(part: pa.Table) -> pa.Table:
        file_name = f"part-{part['_part'][0].as_py():08d}.parquet"
        sorted_part = part.sort_by([(column, "ascending") for column in order])
        write_parquet_file(
            sorted_part.select(empty_table.column_names),
            part[video][0].as_py(),
            file_name,
        )
        return pa.table({video: part[video][:1], "name": [file_name]})

    def truncate_stale_parts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, written_names in zip(
                batch[video].to_pylist(), batch["names"].to_pylist()
            ):
                for file_name in set(
                    TaskFolder(uri).names_in(partition_folder(video, key))
                ) - set(written_names):
                    if re.fullmatch(r"part-.*\.parquet", file_name):
                        write_parquet_file(empty_table, key, file_name)
            yield batch

    parts = df.withColumn("_part", F.shiftright(order[0], PART_BITS)).repartition(
        get_parallelism(spark), video, "_part"
    )
    target_videos = videos.select(
        video, F.lit(None).cast("string").alias("name")
    ).distinct()
    written = parts.groupBy(video, "_part").applyInArrow(
        write_part, target_videos.schema.toNullable()
    )
    if exists(spark, folder):
        current_files = (
            written.union(target_videos)
            .groupBy(video)
            .agg(F.collect_list("name").alias("names"))
        )
        written = current_files.mapInArrow(truncate_stale_parts, current_files.schema)
    written.write.format("noop").mode("append").save()
    create_empty_file(spark, f"{folder}/_SUCCESS")


def write_lines(
    df: DataFrame, line: Column, folder: str, per: Sequence[str] = ()
) -> None:
    """Overwrite `folder` with text output partitioned by `per`, preserving the existing row order."""
    writer = (
        df.select(*per, line.alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*per).text(folder)


def write_sorted_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    order: Sequence[str],
    per: Sequence[str] = (),
) -> None:
    """Like `write_lines`, but sorted by `order`, whose first column must be an integer such as a line number."""
    write_lines(_range_partition_and_sort(df, per, order), line, folder, per)


def add_empty_partitions(
    spark: SparkSession, folder: str, per: str, values: Iterable[int | str]
) -> None:
    """Create an empty part file for each given value of `per` that had no rows. Call this after `write_lines`."""
    for value in values:
        if not exists(spark, f"{folder}/{partition_folder(per, value)}"):
            create_empty_file(
                spark, f"{folder}/{partition_folder(per, value)}/part-00000.txt"
            )
