"""Evaluation of a pairwise crop comparison model against ground-truth object coverage.

For class c, the image's score is at index 2c and its partner's is at index 2c + 1.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import positions
from kerbside.sources.annotations import OVERLAP_CLASSES

COVERAGE_THRESHOLD = 0.5
ALL_CLASSES = -1


def verdicts(compare: Callable[[Column, Column], Column]) -> Column:
    """Return an array holding `compare(image_score, partner_score)` for each class."""
    return F.transform(
        positions(OVERLAP_CLASSES),
        lambda class_no: compare(
            F.get("scores", 2 * class_no), F.get("scores", 2 * class_no + 1)
        ),
    )


def find_decisive_pairs(comparisons: DataFrame, strengths: DataFrame) -> DataFrame:
    """Return one row per compared pair and class for which exactly one side covers an object.

    `prefers_image` is the model's prediction, with ties going to the image. It is null if the model gave no scores.
    """
    predictions = verdicts(
        lambda image_score, partner_score: image_score >= partner_score
    ).alias("choices")
    pairs = comparisons.select(
        "image_id", "pass_no", "partner_id", predictions
    ).distinct()
    partners = strengths.select(
        F.col("image_id").alias("partner_id"), F.col("strengths").alias("others")
    )
    joined_df = pairs.join(strengths.select("image_id", "strengths"), "image_id").join(
        partners, "partner_id"
    )
    image_strength = F.col("strength")
    partner_strength = F.get("others", "class_no")
    per_class_df = joined_df.select(
        "*", F.posexplode("strengths").alias("class_no", "strength")
    )
    return per_class_df.filter(
        (F.greatest(image_strength, partner_strength) > COVERAGE_THRESHOLD)
        & (F.least(image_strength, partner_strength) < COVERAGE_THRESHOLD)
    ).select(
        "image_id",
        "pass_no",
        "class_no",
        "partner_id",
        "strength",
        partner_strength.alias("partner_strength"),
        (image_strength > partner_strength).alias("image_wins"),
        F.get("choices", "class_no").alias("prefers_image"),
    )


def compute_preference_accuracy(decisive_pairs: DataFrame) -> DataFrame:
    """Compute the model's pairwise accuracy per class and overall, reporting the latter as class -1."""
    is_correct = F.col("prefers_image") == F.col("image_wins")
    group_key = F.explode(F.array("class_no", F.lit(ALL_CLASSES))).alias("class_no")
    evaluated_df = decisive_pairs.filter(is_correct.isNotNull()).select(
        group_key, is_correct.alias("correct")
    )
    # Emit the overall row even if there are no decisive pairs.
    overall_df = decisive_pairs.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_CLASSES).alias("class_no")
    )
    per_class = evaluated_df.unionByName(overall_df, allowMissingColumns=True).groupBy(
        "class_no"
    )
    counts = per_class.agg(
        F.count("correct").alias("decided"), F.count_if("correct").alias("correct")
    )
    return counts.withColumn("accuracy", F.try_divide("correct", "decided"))
