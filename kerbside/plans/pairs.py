"""Jobs for pairwise crop comparisons: ground truth, accuracy, ratings and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators import preferences, ratings
from kerbside.operators.ordered import number_rows
from kerbside.operators.tournament import play_tournament
from kerbside.sources.annotations import OVERLAP_CLASSES, with_class_overlaps
from kerbside.sources.sinks import add_empty_partitions, write_sorted_lines
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize, resolve_output_folder


def _read_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_scores").filter(
        F.col("model_name") == "judge"
    )


def _read_class_overlaps(
    spark: SparkSession, data_dir: str, images: DataFrame
) -> DataFrame:
    raw_files = read_table(spark, data_dir, "raw_files")
    return materialize(
        with_class_overlaps(images.select("image_id", "image_path"), raw_files)
    )


def _read_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    comparisons = _read_comparisons(spark, data_dir)
    compared_ids = comparisons.select(
        F.explode(F.array("image_id", "partner_id")).alias("image_id")
    ).distinct()
    images = read_table(spark, data_dir, "images").join(
        compared_ids, "image_id", "left_semi"
    )
    return preferences.find_decisive_pairs(
        comparisons, _read_class_overlaps(spark, data_dir, images)
    )


def pair_preference_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the preferred crop for each pair and class where exactly one crop exceeds the overlap threshold."""
    return _read_labelled_pairs(spark, data_dir).drop("prefers_image")


def pair_preference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the pairwise preference model, per class and overall."""
    return preferences.compute_preference_accuracy(
        _read_labelled_pairs(spark, data_dir)
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings per image and class by replaying the logged comparisons in chronological order."""
    image_ratings = ratings.compute_ratings(
        ratings.comparisons_to_games(_read_comparisons(spark, data_dir))
    )
    return image_ratings.select(
        "image_id", F.posexplode("ratings").alias("class_no", "rating"), "games"
    )


def elo_tournament(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank crops in an Elo tournament, and write each class's finalists in descending order of rating."""
    players = _read_class_overlaps(
        spark, data_dir, read_images(spark, data_dir, "pairs")
    )
    results = materialize(play_tournament(players, seed))
    finalists = results.filter("finalist").join(
        players.select("image_id", "image_path"), "image_id"
    )
    ranked_finalists = number_rows(
        finalists, ["class_no"], [F.desc("rating"), "image_id"], "place"
    )
    line = F.format_string("%s %f", "image_path", "rating")
    folder = f"{resolve_output_folder(spark, output_dir)}/finalists"
    write_sorted_lines(
        ranked_finalists, line, folder, order=["place"], per=["class_no"]
    )
    add_empty_partitions(spark, folder, "class_no", range(OVERLAP_CLASSES))
    return results


def pairwise_ranking(
    spark: SparkSession, data_dir: str, class_no: int = 7
) -> DataFrame:
    """Rank the crops for one class by their number of pairwise wins."""
    return ratings.rank_by_wins(
        ratings.comparisons_to_games(_read_comparisons(spark, data_dir)), class_no
    )
