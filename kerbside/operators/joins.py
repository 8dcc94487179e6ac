"""Joins between a large table and a smaller one that also grows with the data.

Every broadcast is bounded: the broadcast side is either size-checked first or limited to a fixed number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from kerbside.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Once this many hot keys are handled separately, no remaining key holds more than 1/10,000 of the rows.
HOT_GROUPS = 10_000

_FIELD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. It should be a table scan or already materialized."""
    fixed_width_types = NumericType | BooleanType | TimestampType
    variable_lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    )
    row_bytes = sum(variable_lengths, F.lit(_FIELD_BYTES * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, and a sort-merge join otherwise.

    Spark has no size statistics for a checkpoint, and would shuffle the larger side before learning its size.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_skewed_groups(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a possibly skewed DataFrame to a lookup table with one row per join key, such as one per video.

    After a shuffle on `keys`, Spark would reuse that partitioning for all later steps whose keys include them, such
    as per-frame steps, and so could not split a skewed partition. Hot keys are therefore never shuffled: if
    `lookup` is too large to broadcast in full, only its rows for the hot keys are broadcast.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys)
    largest_groups = (
        df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(HOT_GROUPS)
    )
    hot_keys = F.broadcast(materialize(largest_groups.select(*keys)))
    hot_joined = df.join(F.broadcast(lookup.join(hot_keys, keys, "left_semi")), keys)
    return hot_joined.unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup.hint("merge"), keys)
    )


def join_video_columns(df: DataFrame, videos: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from `videos`, dropping rows with no matching `video_id`."""
    return join_skewed_groups(df, videos.select("video_id", *columns), ["video_id"])
