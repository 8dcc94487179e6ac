"""Building the video catalogue and flattening its JSON metadata into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import SPACE, matches

# Metadata is a JSON array of flat objects. Spark's JSON parser would reformat numbers and accept nested values and
# trailing text, so the structure is validated by regex and the parser is only used to unescape strings.
_WHITESPACE = f"{SPACE}*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_MEMBER = f"({_STRING}){_WHITESPACE}:{_WHITESPACE}({_STRING}|{_NUMBER}|true|false|null)"


def _build_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?+\{closing}"


_METADATA_PATTERN = (
    _WHITESPACE
    + _build_container_pattern("[", _build_container_pattern("{", _MEMBER, "}"), "]")
    + _WHITESPACE
)
_SIZE_PATTERN = r"\A([0-9]+)x([0-9]+)\z"


def _json_scalar_to_text(token: Column) -> Column:
    """Convert a JSON scalar to text: unquote and unescape strings, map null to NULL, and keep the rest verbatim."""
    return (
        F.when(
            token.contains("\\"),
            F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0],
        )
        .when(token.startswith('"'), F.btrim(token, F.lit('"')))
        .when(token != "null", token)
    )


def flatten_metadata(videos: DataFrame) -> DataFrame:
    """Explode each video's `meta_json` into one row per key-value pair, in source order, keeping the other columns.

    A video without entries gets one row with `entry_no` 0 and the status 'missing', 'invalid' or 'empty'.
    """
    meta_json = F.col("meta_json")
    keys, values = (
        F.regexp_extract_all(meta_json, F.lit(_MEMBER), group).alias(name)
        for group, name in enumerate("kv", 1)
    )
    status = (
        F.when(meta_json.isNull(), "missing")
        .when(~matches(meta_json, _METADATA_PATTERN), "invalid")
        .when(meta_json.contains(":"), "ok")
        .otherwise("empty")
    )
    members = F.when(F.col("status") == "ok", F.arrays_zip(keys, values))
    entries = videos.withColumn("status", status).select(
        "*", F.posexplode_outer(members).alias("at", "member")
    )
    return entries.select(
        *(name for name in videos.columns if name != "meta_json"),
        F.coalesce(F.col("at") + 1, F.lit(0)).alias("entry_no"),
        "status",
        _json_scalar_to_text(F.col("member.k")).alias("meta_key"),
        _json_scalar_to_text(F.col("member.v")).alias("meta_value"),
    )


def catalogue_videos(folders: DataFrame) -> DataFrame:
    """Add the `videos` columns to video folders by parsing their metadata. Unavailable values are null.

    Uses the keys `size` (such as "1920x1080"), `fps`, `duration` in seconds, `camera` and `started_at`.
    If `started_at` is missing, it falls back to `first_written`.
    """

    def get_meta_value(key: str) -> Column:
        return F.min_by(
            "meta_value", F.when(F.col("meta_key") == key, F.col("entry_no"))
        )

    width, height = (
        F.regexp_extract(get_meta_value("size"), _SIZE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    fps = get_meta_value("fps").try_cast("double")
    entries_by_video = flatten_metadata(
        folders.select("video_id", "meta_json")
    ).groupBy("video_id")
    metadata = entries_by_video.agg(
        get_meta_value("camera").alias("camera"),
        get_meta_value("started_at").try_cast("timestamp").alias("started_at"),
        width.alias("width"),
        height.alias("height"),
        fps.alias("fps"),
        F.round(get_meta_value("duration").try_cast("double") * fps)
        .try_cast("bigint")
        .alias("frame_count"),
    )
    started_at = F.date_trunc("second", F.coalesce("started_at", "first_written"))
    return (
        folders.join(metadata, "video_id")
        .withColumn("started_at", started_at)
        .drop("first_written")
    )
