"""Row numbering and running aggregates that scale to groups of any size.

A plain window processes each group in a single task, which does not scale to a continuous feed or a large
image list. Here each group is split into consecutive blocks. Windows run within the blocks, and the window
over the whole group reads only one summary row per block. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.workspace import repartition_by_row_count, materialize, get_parallelism

FRAME = ["video_id", "frame"]
BLOCK = ["video_id", "block"]
TASK = "_task"

COUNTER_BLOCK_BITS = 12
SORTED_BLOCK_BITS = 16

# Consecutive frames are similar, so keeping runs of 64 in one partition improves compression.
DEALT_BLOCK_BITS = 6

Order = Sequence[Column | str]
Measures = Mapping[str, tuple[str, Column | str]]

# Per measure type: the aggregate function, and how to merge its results for the preceding and current blocks.
_KINDS = {
    "sum": (
        F.sum,
        lambda preceding, current: F.coalesce(preceding + current, current, preceding),
    ),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def counter_block(counter: Column | str, bits: int = COUNTER_BLOCK_BITS) -> Column:
    """Return the block index of a frame or line number. Each block holds 2 ** `bits` consecutive numbers."""
    return F.shiftright(counter, bits)


def repartition_by_frame(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition so that each frame's rows stay together, recording the partition in the `TASK` column.

    Any aggregation whose keys include that column needs no further shuffle. The same holds for joins,
    provided both sides were repartitioned to the same number of partitions.
    """
    return repartition_by_row_count(
        df,
        ["video_id", counter_block("frame", DEALT_BLOCK_BITS)],
        num_partitions,
        label=TASK,
    )


def frame_keys(df: DataFrame) -> list[str]:
    """Return the frame grouping keys, including `TASK` after `repartition_by_frame` to avoid a shuffle."""
    return [*FRAME, TASK] if TASK in df.columns else FRAME


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column | None
) -> DataFrame:
    if block is not None:
        # Applying the join's null filters here lets both branches of the plan reuse the upstream shuffles.
        blocked_df = df.withColumn("_block", block)
        return blocked_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "_block"))
        )
    # Range boundaries are sampled, so materialize the block assignments before anything depends on them.
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        sorted_df.withColumn(
            "_block", F.shiftright(F.monotonically_increasing_id(), SORTED_BLOCK_BITS)
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Measures,
    block: Column | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows in its group.

    `measures` maps each output column to ("sum" | "min" | "max", value). `block` must be non-decreasing
    in `order`, such as `counter_block`; if omitted, blocks are assigned by a distributed sort.
    With `block`, the input is read twice. `size` optionally names a column for the group's row count.
    """
    blocked_df = _assign_blocks(df, keys, order, block)
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_aggs = []
    carry_cols = {}
    partial_cols = {}
    result_cols = {}
    for name, (kind, value) in measures.items():
        aggregate, combine = _KINDS[kind]
        carry_name = f"_carry_{name}"
        partial_name = f"_inside_{name}"
        block_aggs.append(aggregate(value).alias(carry_name))
        carry_cols[carry_name] = aggregate(carry_name).over(preceding_window)
        partial_cols[partial_name] = aggregate(value).over(block_window)
        result_cols[name] = combine(F.col(carry_name), F.col(partial_name))

    summary_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_rows"), *block_aggs)
        .withColumns(carry_cols)
    )
    if size:
        summary_df = summary_df.withColumn(size, F.sum("_rows").over(group_window))
    # The window needs the rows partitioned by block anyway, so use a shuffle hash join instead of a broadcast.
    joined_df = blocked_df.join(
        summary_df.drop("_rows").hint("shuffle_hash"), [*keys, "_block"]
    )
    return (
        joined_df.withColumns(partial_cols)
        .withColumns(result_cols)
        .drop("_block", *carry_cols, *partial_cols)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    start: int = 1,
    block: Column | None = None,
    size: str | None = None,
) -> DataFrame:
    """Number the rows of each group in `order`, from `start`. See `with_running_aggregates` for `block` and `size`."""
    numbered_df = with_running_aggregates(
        df, keys, order, {name: ("sum", F.lit(1))}, block, size
    )
    return numbered_df.withColumn(name, F.col(name) + (start - 1))


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], counter: str, value: str, names: Sequence[str]
) -> DataFrame:
    """Add the columns `names`, holding `value` lagged by 1, 2, ... rows in `counter` order.

    Only the first and last few rows of each block go through the window that spans block boundaries.
    """
    max_lag = len(names)
    block_window = Window.partitionBy(*keys, counter_block(counter)).orderBy(counter)
    group_window = Window.partitionBy(*keys).orderBy(counter)

    def add_lags(source_df: DataFrame, window: Window) -> DataFrame:
        return source_df.withColumns(
            {
                name: F.lag(value, offset).over(window)
                for offset, name in enumerate(names, 1)
            }
        )

    flagged_df = add_lags(df, block_window).withColumns(
        {
            "_head": F.lag(counter, max_lag).over(block_window).isNull(),
            "_tail": F.lead(counter, max_lag).over(block_window).isNull(),
        }
    )
    head_df = add_lags(
        flagged_df.filter(F.col("_head") | F.col("_tail")), group_window
    ).filter("_head")
    return (
        flagged_df.filter(~F.col("_head")).unionByName(head_df).drop("_head", "_tail")
    )


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest `order_col` per group. Rows that tie on `keys` and `order_col` must be identical."""
    return df.groupBy(*keys).agg(
        *(
            F.min_by(name, order_col).alias(name)
            for name in df.columns
            if name not in keys
        )
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the existing rows whose key has no update. Missing columns are filled with null."""
    unchanged_df = existing_df.join(
        updates_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def generate_frame_blocks(extents: DataFrame) -> DataFrame:
    """Split frames 1 to `last_frame` of each video into one row per `block`, with the block's first and last frame."""
    last_frame = F.col("last_frame").cast("bigint")
    block = F.col("block")
    blocks_df = extents.filter(last_frame >= 1).withColumn(
        "block", F.explode(F.sequence(F.lit(0), counter_block(last_frame)))
    )
    return blocks_df.select(
        "video_id",
        "block",
        F.greatest(F.shiftleft(block, COUNTER_BLOCK_BITS), F.lit(1)).alias(
            "first_frame"
        ),
        F.least(F.shiftleft(block + 1, COUNTER_BLOCK_BITS) - 1, last_frame).alias(
            "last_frame"
        ),
    )


def generate_frames(extents: DataFrame) -> DataFrame:
    """Generate a (`video_id`, `frame`) row for frames 1 to `last_frame` of each video, parallelized by block."""
    blocks_df = generate_frame_blocks(extents).repartition(
        get_parallelism(extents.sparkSession), *BLOCK
    )
    return blocks_df.select(
        "video_id", F.explode(F.sequence("first_frame", "last_frame")).alias("frame")
    )
