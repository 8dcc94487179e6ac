"""Readers that load folders of files into DataFrames. A missing folder is treated as empty."""

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.paths import file_name, file_stem
from kerbside.functions.text import is_blank
from kerbside.operators.ordered import number_rows
from kerbside.sources.logs import TRACK_LOG
from kerbside.sources.storage import exists, qualify_path

METADATA_FILENAME = "metadata.json"

# Image list paths are `<task>/<edition>_<image set>.txt`, or `<task>/<edition>.txt` if there is no image set.
LIST_PATH_PATTERN = r"\A/([^/]+)/([0-9]{1,9})(?:_([^/]+))?\.txt\z"
IMAGE_GLOB = "*.{jpg,jpeg,png,JPG,JPEG,PNG}"

# PNG and JPEG magic bytes, and the JPEG start-of-frame (SOF) markers, whose segments contain the image size.
PNG_START = b"\x89PNG\r\n\x1a\n"
JPEG_START = b"\xff\xd8"
JPEG_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}

_SCHEMAS = {
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
    "text": "value string",
}


def derive_video_id(video_name: Column) -> Column:
    """Derive a stable video ID from a folder name: its value if it is an integer, otherwise its hash."""
    numeric_id = F.when(
        video_name.rlike(r"\A(?:0|-?[1-9][0-9]*+)\z"), video_name.try_cast("bigint")
    )
    return F.coalesce(numeric_id, F.xxhash64(video_name))


def _scan(spark: SparkSession, root: str, file_format: str, names: str) -> DataFrame:
    """Recursively read the files under `root` that match the glob `names`, with `file_path` relative to `root`."""
    if not exists(spark, root):
        return spark.createDataFrame(
            [], f"{_SCHEMAS[file_format]}, file_path string, split_start bigint"
        ).limit(0)
    files = (
        spark.read.format(file_format)
        .options(recursiveFileLookup=True, pathGlobFilter=names)
        .load(root)
    )
    # Spark reports the path as a URI, where "+" is literal. Escape it so that it is not decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(
        path, F.lit(len(qualify_path(spark, root).rstrip("/")) + 1)
    )
    return files.select(
        "*",
        relative_path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _top_folder() -> Column:
    """Extract the top-level folder from `file_path`; null for files directly in the root."""
    return F.nullif(F.regexp_extract("file_path", r"\A/([^/]+)/", 1), F.lit(""))


def _in_top_folder(name_pattern: str) -> Column:
    return F.col("file_path").rlike(rf"\A/[^/]+/{name_pattern}\z")


def read_raw_files(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """Read non-empty files under `root` as the `raw_files` table: `.bin` files as bytes, all others as text."""
    is_binary = F.col("file_path").endswith(".bin")
    return _scan(spark, root, "binaryFile", names).select(
        "file_path",
        F.when(~is_binary, F.try_validate_utf8(F.col("content").cast("string"))).alias(
            "body"
        ),
        F.when(is_binary, F.col("content")).alias("payload"),
    )


def _read_numbered_lines(
    spark: SparkSession, root: str, names: str, **keys: Column
) -> DataFrame:
    """Read lines with a 1-based `line_no` per key, across its files in path order. Large files are read in splits."""
    lines = _scan(spark, root, "text", names).withColumn(
        "in_split", F.monotonically_increasing_id()
    )
    sort_key = F.struct("file_path", "split_start", "in_split")
    keyed = lines.withColumns({"place": sort_key, **keys}).select(
        *keys, "place", F.col("value").alias("line_text")
    )
    numbered = number_rows(
        keyed.dropna(subset=list(keys)), list(keys), ["place"], "line_no"
    )
    return numbered.select(*keys, "line_no", "line_text")


def read_lines(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """Read line-delimited files, such as path lists, as `file_path`, 1-based `line_no` and `line_text`."""
    return _read_numbered_lines(spark, root, names, file_path=F.col("file_path"))


def read_model_lists(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of line-delimited files as the `model_lists` table, using each file stem as the list name."""
    lines = _read_numbered_lines(
        spark, root, "*", list_name=file_stem(F.col("file_path"))
    )
    return lines.withColumn("line_no", F.col("line_no") - 1)


def read_image_lists(spark: SparkSession, root: str) -> DataFrame:
    """Read the image lists under `root`, assigning an increasing `image_id` in file and line order."""
    lines = read_lines(spark, root, "*.txt").filter(
        F.col("file_path").rlike(LIST_PATH_PATTERN) & ~is_blank(F.col("line_text"))
    )
    task, edition, image_set = (
        F.regexp_extract("file_path", LIST_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return number_rows(lines, [], ["file_path", "line_no"], "image_id").select(
        "image_id",
        F.col("line_text").alias("image_path"),
        task.alias("task"),
        edition.cast("int").alias("edition"),
        F.nullif(image_set, F.lit("")).alias("image_set"),
    )


def _parse_image_size(content: bytes) -> tuple[int, int] | None:
    """Parse (width, height) from a PNG or JPEG header, or return None if the header is invalid."""
    if content.startswith(PNG_START) and len(content) >= 24:
        return struct.unpack_from(">ii", content, 16)
    offset = len(JPEG_START)
    while (
        content.startswith(JPEG_START)
        and offset + 9 <= len(content)
        and content[offset] == 0xFF
    ):
        marker, length, _, height, width = struct.unpack_from(
            ">BHBHH", content, offset + 1
        )
        if marker in JPEG_FRAME_MARKERS:
            return width, height
        offset += 1 if marker == 0xFF else 2 + length
    return None


def read_image_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Read the `width` and `height` for each `image_path` under `root`; both are null if the header is invalid."""

    @F.arrow_udf("array<int>")
    def parse_sizes(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_image_size(content.as_py()) for content in contents],
            pa.list_(pa.int32()),
        )

    image_sizes = _scan(spark, root, "binaryFile", IMAGE_GLOB).select(
        "file_path", parse_sizes("content").alias("size")
    )
    width = F.col("size")[0].alias("width")
    height = F.col("size")[1].alias("height")
    return image_sizes.select(F.col("file_path").alias("image_path"), width, height)


def read_worker_logs(
    spark: SparkSession, root: str, names: str = "*_[0-9]*.log"
) -> DataFrame:
    """Read the detector logs in each video folder under `root` as the `worker_logs` table.

    A file named `<name>_<n>.log` belongs to worker n. All other files matching the glob `names`, such as a merged
    log, are assigned to worker 0.
    """
    video_id = F.when(_top_folder().isNotNull(), derive_video_id(_top_folder()))
    worker_id = F.regexp_extract(
        file_name(F.col("file_path")), r"_([0-9]+)\.log\z", 1
    ).try_cast("int")
    return _read_numbered_lines(
        spark, root, names, video_id=video_id, worker=F.coalesce(worker_id, F.lit(0))
    )


def read_track_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the non-blank lines of every `<root>/<video name>/out.log`. Large files are read in splits."""
    lines = _scan(spark, root, "text", TRACK_LOG).filter(~is_blank(F.col("value")))
    logs = lines.filter(_in_top_folder(rf"\Q{TRACK_LOG}\E"))
    return logs.select(
        _top_folder().alias("video_name"),
        "file_path",
        F.col("value").alias("line_text"),
    )


def read_video_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the `video_name` of each folder under `root` that has files, with its `metadata.json` as `meta_json`.

    `first_written` is the earliest file modification time in the folder. Only metadata is read.
    """
    files = (
        _scan(spark, root, "binaryFile", "*")
        .withColumn("video_name", _top_folder())
        .dropna(subset="video_name")
    )
    folders = files.groupBy("video_name").agg(
        F.min("modificationTime").alias("first_written")
    )
    metadata_files = read_raw_files(spark, root, METADATA_FILENAME).filter(
        _in_top_folder("[^/]+")
    )
    metadata = metadata_files.select(
        _top_folder().alias("video_name"), F.col("body").alias("meta_json")
    )
    return folders.join(metadata, "video_name", "left")
