"""Image listing, splitting, sampling and shuffling. Each task's images form a list ordered by `image_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import draws
from kerbside.functions.numbers import split_index, int_divide
from kerbside.operators.ordered import number_rows

IMAGE_SETS = ("train", "val", "test")
MAX_TOP_HOLDOUT = 100_000


def build_edition_lists(images: DataFrame, root: str = "/data") -> DataFrame:
    """Build a numbered image list per edition and image set, plus 'train' (excludes test) and 'train.all'."""
    image_set = F.col("image_set")
    names = F.array(
        F.concat_ws("_", "edition", image_set),
        F.lit("train.all"),
        F.when(image_set != "test", "train"),
    )
    entries = images.filter(image_set.isin(*IMAGE_SETS)).select(
        F.explode(F.array_compact(names)).alias("list_name"),
        "edition",
        F.array_position(F.lit(list(IMAGE_SETS)), image_set).alias("set_no"),
        "image_id",
        F.concat(F.lit(root), "image_path").alias("full_path"),
    )
    numbered = number_rows(
        entries, ["list_name"], ["edition", "set_no", "image_id"], "line_no"
    )
    return numbered.select("list_name", "line_no", "image_id", "full_path")


def with_list_positions(images: DataFrame, *columns: str) -> DataFrame:
    """Select `image_id`, `task` and `columns`, and add the zero-based `list_pos` and the `list_size` per task."""
    projected = images.select("image_id", "task", *columns)
    return number_rows(
        projected, ["task"], ["image_id"], "list_pos", start=0, size="list_size"
    )


def assign_folds(
    images: DataFrame, n_folds: int = 10, test_fold: int = 3, batch_size: int = 64
) -> DataFrame:
    """Split each list into contiguous folds and batches, marking `test_fold` as the test set."""
    position = F.col("list_pos")
    fold = split_index(position, F.col("list_size"), n_folds)
    return with_list_positions(images).select(
        "image_id",
        "task",
        "list_pos",
        fold.cast("int").alias("fold"),
        F.when(fold == test_fold, "test").otherwise("train").alias("side"),
        int_divide(position, batch_size).alias("batch_no"),
    )


def assign_holdout(
    images: DataFrame, size: int = 1000, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Deduplicate images by path and randomly assign exactly `size` of them to the 'val' split."""
    unique_paths = images.groupBy("image_path").agg(F.count("*").alias("listings"))
    with_random_key = unique_paths.withColumn(
        "ticket", draws.ticket(seed, "holdout", "image_path")
    )
    order_by = ["ticket", "image_path"]
    if size <= MAX_TOP_HOLDOUT:
        holdout = (
            with_random_key.orderBy(*order_by)
            .limit(size)
            .select("image_path", F.lit(True).alias("chosen"))
        )
        flagged = unique_paths.join(F.broadcast(holdout), "image_path", "left")
    else:
        flagged = number_rows(with_random_key, [], order_by, "place").withColumn(
            "chosen", F.col("place") <= size
        )
    return flagged.select(
        "image_path",
        "listings",
        F.when(F.col("chosen"), "val").otherwise("train").alias("side"),
    )


def sample_epoch(images: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Sample each list uniformly with replacement, drawing as many samples as it has images."""
    indexed = with_list_positions(images, "image_path")
    samples = indexed.select(
        "task",
        (F.col("list_pos") + 1).alias("draw_no"),
        draws.random_int(F.col("list_size"), seed, "epoch", "task", "list_pos").alias(
            "list_pos"
        ),
    )
    return samples.join(indexed, ["task", "list_pos"]).select(
        "task", "draw_no", "image_id", "image_path"
    )


def shuffle(
    images: DataFrame, n_sections: int = 10, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Shuffle each list in two ways: as a whole (`full_pos`) and within each section (`section_pos`)."""
    list_size = F.col("list_size")
    section = F.col("section_no")
    with_random_keys = with_list_positions(images).withColumns(
        {
            "section_no": split_index(F.col("list_pos"), list_size, n_sections).cast(
                "int"
            ),
            "full_ticket": draws.ticket(seed, "full shuffle", "image_id"),
            "section_ticket": draws.ticket(seed, "section shuffle", "image_id"),
        }
    )
    shuffled = number_rows(
        with_random_keys, ["task"], ["full_ticket", "image_id"], "full_pos", start=0
    )
    result = number_rows(
        shuffled,
        ["task"],
        [section, "section_ticket", "image_id"],
        "section_pos",
        start=0,
    )
    return result.select(
        "image_id", "task", "list_pos", "section_no", "full_pos", "section_pos"
    )
