"""Areas of run-length encoded (RLE) masks, computed from the runs without expanding them into pixels.

Every step is scoped to one image, and so to the contents of one file; all steps share a single shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import bitmap_bit_mask
from kerbside.sources.annotations import MASK_CLASSES


def _decode_rle_intervals(masks: DataFrame) -> DataFrame:
    """Decode each foreground run into a `start` to `stop` pixel interval. An empty file keeps its row of nulls."""
    runs = F.col("runs")
    # Runs come in (off, on) pairs; an unpaired final run means the rest of the image is foreground.
    pairs = F.transform(
        F.sequence(F.lit(0), F.array_size(runs) - 1, F.lit(2)),
        lambda idx: F.struct(
            F.get(runs, idx).alias("off"),
            F.coalesce(F.get(runs, idx + 1), "pixels").alias("on"),
        ),
    )
    exploded = masks.repartition("image_id").select(
        "image_id",
        "pixels",
        "line_no",
        "y_class",
        F.posexplode_outer(pairs).alias("pair_no", "pair"),
    )
    running_window = (
        Window.partitionBy("image_id", "line_no")
        .orderBy("pair_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = exploded.withColumn(
        "stop", F.sum(F.col("pair.off") + F.col("pair.on")).over(running_window)
    )
    bounds = {
        "start": F.least(F.col("stop") - F.col("pair.on"), "pixels"),
        "stop": F.least("stop", "pixels"),
    }
    return intervals.withColumns(bounds).drop("pair", "line_no")


def _trim_overlaps(intervals: DataFrame, *keys: str) -> DataFrame:
    """Trim intervals with the same keys so that they are disjoint but still cover the same pixels."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "start",
        F.least(F.greatest("start", F.max("stop").over(preceding_window)), "stop"),
    )


def compute_class_areas(masks: DataFrame) -> DataFrame:
    """Compute the `instances` and `area` of each class in each image. The background is class `MASK_CLASSES`."""
    length = F.col("stop") - F.col("start")
    class_intervals = _trim_overlaps(
        _decode_rle_intervals(masks), "image_id", "y_class"
    ).withColumn("in_class", length)
    # Trim again across classes, so that the interval lengths sum to the total foreground area.
    class_stats = (
        _trim_overlaps(class_intervals, "image_id")
        .groupBy("image_id", "pixels", "y_class")
        .agg(
            F.count_if(F.col("pair_no") == 0).alias("instances"),
            F.sum("in_class").alias("area"),
            F.sum(length).alias("newly_on"),
        )
    )
    background_area = F.col("pixels") - F.sum("newly_on")
    background = F.struct(
        F.lit(MASK_CLASSES).alias("y_class"),
        F.lit(0).alias("instances"),
        background_area.alias("area"),
    )
    foreground = F.collect_list(
        F.when(F.col("y_class").isNotNull(), F.struct("y_class", "instances", "area"))
    )
    images = class_stats.groupBy("image_id", "pixels").agg(
        F.concat(foreground, F.array(background)).alias("classes")
    )
    return images.select("image_id", F.inline("classes"))


def compute_exclusive_areas(masks: DataFrame) -> DataFrame:
    """Compute each class's visible and hidden area when overlapping pixels are assigned to the lowest class id.

    A sweep line over the pixel offsets tracks the active classes in a bitmask.
    """
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("sign")),
    )
    intervals = _trim_overlaps(
        _decode_rle_intervals(masks.dropna(subset="y_class")), "image_id", "y_class"
    )
    sweep_window = Window.partitionBy("image_id").orderBy("at")
    segments = intervals.select("image_id", "y_class", F.inline(events)).withColumns(
        {
            "classes": F.sum(bitmap_bit_mask("y_class") * F.col("sign")).over(
                sweep_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "length": F.lead("at").over(sweep_window) - F.col("at"),
        }
    )
    class_bitmask = F.col("classes")
    lowest_class = F.bit_count(class_bitmask.bitwiseXOR(class_bitmask - 1)) - 1
    visible_class = F.when((class_bitmask > 0) & (F.col("length") > 0), lowest_class)
    # Each event contributes to its own class's covered area, and assigns the following segment to the visible class.
    contributions = F.array(
        F.struct(
            "y_class",
            F.lit(0).alias("kept"),
            (-F.col("sign") * F.col("at")).alias("covered"),
        ),
        F.struct(
            visible_class.alias("y_class"),
            F.col("length").alias("kept"),
            F.lit(0).alias("covered"),
        ),
    )
    by_class = (
        segments.select("image_id", F.inline(contributions))
        .dropna(subset="y_class")
        .groupBy("image_id", "y_class")
    )
    return by_class.agg(
        F.sum("kept").alias("area"),
        (F.sum("covered") - F.sum("kept")).alias("hidden_area"),
    )
