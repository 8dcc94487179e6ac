"""Label extraction from image paths and evaluation metrics for classification, code recognition and regression.

Classes are ranked by descending score, then by ascending class index. An image's ground truth is the first class
whose name occurs in its path, or -1, which never matches a prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import arrays, draws
from kerbside.functions.arrays import (
    argmax,
    typed_literal,
    to_double_array,
    top_k_indices,
)
from kerbside.functions.numbers import split_index, int_divide
from kerbside.functions.paths import (
    file_stem,
    find_first_name_index,
    match_names_in_path,
)
from kerbside.functions.text import (
    CODE_PADDING,
    CODE_SYMBOLS,
    code_to_indices,
    indices_to_code,
)
from kerbside.operators.ordered import (
    counter_block,
    number_rows,
    with_running_aggregates,
)
from kerbside.workspace import materialize

DEFAULT_TOP_K = 5
CODE_LENGTH = 10


def image_set_name() -> Column:
    """Return the `image_set` column with nulls replaced by 'none'."""
    return F.coalesce("image_set", F.lit("none")).alias("image_set")


def filter_model_passes(image_scores: DataFrame, model: str) -> DataFrame:
    """Return a model's rows with non-null scores, without deduplicating them."""
    return image_scores.filter(
        (F.col("model_name") == model) & F.col("scores").isNotNull()
    )


def get_model_scores(
    image_scores: DataFrame, model: str, pass_no: int = 0
) -> DataFrame:
    """Return one row per image scored in the given model pass, with `scores` cast to doubles."""
    pass_scores = filter_model_passes(image_scores, model).filter(
        F.col("pass_no") == pass_no
    )
    return pass_scores.dropDuplicates(["image_id"]).select(
        "image_id", to_double_array("scores").alias("scores")
    )


def extract_path_labels(images: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Flag the class names that occur in each image's path. An image is valid if exactly one matches."""
    truth_vector = F.col("truth_vector")
    match_flags = match_names_in_path(F.col("image_path"), class_names).cast(
        "array<int>"
    )
    labeled = images.select("image_id", match_flags.alias("truth_vector"))
    with_counts = labeled.withColumns(
        {
            "matches": F.size(F.array_remove(truth_vector, 0)),
            "first_class": (F.array_position(truth_vector, 1) - 1).cast("int"),
        }
    )
    return with_counts.withColumn("is_valid", F.col("matches") == 1)


def _with_ground_truth(
    scored: DataFrame, images: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    joined = scored.join(
        images.select("image_id", "image_path", "image_set"), "image_id"
    )
    return joined.withColumn(
        "truth", find_first_name_index(F.col("image_path"), class_names)
    )


def _with_top_k_hits(
    scored: DataFrame, images: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Join scores to `images` and add `truth`, `predicted` and the 0/1 indicators `hit1` and `hit5`."""
    truth = F.col("truth")
    ranked = _with_ground_truth(scored, images, class_names).withColumn(
        "best", top_k_indices(F.col("scores"), DEFAULT_TOP_K)
    )
    prediction_cols = {
        "predicted": F.col("best")[0],
        "hit1": (F.col("best")[0] == truth).cast("int"),
        "hit5": ((truth >= 0) & F.array_contains("best", truth)).cast("int"),
    }
    return ranked.withColumns(prediction_cols).drop(
        "scores", "best", "image_path", "image_set"
    )


def _with_running_means(
    df: DataFrame, order_col: str, means: dict[str, str], block: Column | None = None
) -> DataFrame:
    sums = {name: ("sum", source) for name, source in means.items()}
    totals = with_running_aggregates(
        df, [], [order_col], {**sums, "so_far": ("sum", F.lit(1))}, block
    )
    return totals.withColumns(
        {name: F.col(name) / F.col("so_far") for name in means}
    ).drop("so_far")


def rank_top_labels(
    scored: DataFrame, named_values: Sequence[tuple[str, float]], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each image's top `k` classes with their names, values and scores."""
    class_names, class_values = ([entry[i] for entry in named_values] for i in (0, 1))
    return scored.select(
        "*", F.posexplode(top_k_indices(F.col("scores"), k)).alias("at", "class_no")
    ).select(
        "image_id",
        (F.col("at") + 1).alias("rank_no"),
        "class_no",
        F.get(typed_literal(class_names, "array<string>"), "class_no").alias(
            "class_name"
        ),
        F.get(typed_literal(class_values, "array<double>"), "class_no").alias(
            "class_value"
        ),
        F.get("scores", "class_no").alias("score"),
    )


def compute_running_accuracy(
    scored: DataFrame, images: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Compute cumulative top-1 and top-5 accuracy in `image_id` order."""
    accuracy = _with_running_means(
        _with_top_k_hits(scored, images, class_names),
        "image_id",
        {"top1": "hit1", "top5": "hit5"},
    )
    return accuracy.select("image_id", "truth", "predicted", "top1", "top5")


def sum_pass_scores(passes: DataFrame) -> DataFrame:
    """Count each image's distinct `passes`, such as crops, and sum their `scores` element-wise."""
    collected = passes.groupBy("image_id").agg(
        F.sort_array(F.collect_set(F.struct("pass_no", "scores"))).alias("all")
    )
    vectors = F.col("all.scores")
    zeros = F.array_repeat(F.lit(0.0), F.size(vectors[0]))
    score_sums = F.aggregate(
        vectors, zeros, lambda acc, scores: F.zip_with(acc, scores, lambda a, b: a + b)
    )
    return collected.select(
        "image_id", F.size("all").alias("passes"), score_sums.alias("scores")
    )


def compute_accuracy_per_class(
    summed: DataFrame, images: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Compute top-1 and top-5 accuracy per ground-truth class from the output of `sum_pass_scores`."""
    metrics = {
        "images": F.count("*"),
        "passes": F.sum("passes"),
        "top1": F.avg("hit1"),
        "top5": F.avg("hit5"),
    }
    return (
        _with_top_k_hits(summed, images, class_names)
        .groupBy("truth")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def average_pass_scores(passes: DataFrame, pass_numbers: Sequence[int]) -> DataFrame:
    """Average the scores of images that have all the given passes, adding a 1-based row number and the top class."""
    num_passes = len(set(pass_numbers))
    summed = sum_pass_scores(
        passes.filter(F.col("pass_no").isin(*pass_numbers))
    ).filter(F.col("passes") == num_passes)
    means = summed.select(
        "image_id",
        F.transform("scores", lambda score: score / num_passes).alias("scores"),
    )
    numbered = number_rows(means, [], ["image_id"], "row_no")
    return numbered.select(
        "image_id", "row_no", "scores", argmax(F.col("scores")).alias("predicted")
    )


def compute_accuracy_per_slice(
    scored: DataFrame,
    images: DataFrame,
    class_names: Sequence[str],
    slice_size: int = 1000,
) -> DataFrame:
    """Compute accuracy per consecutive slice of images and its running mean. Any class in the path counts as a hit."""
    names_array = typed_literal(list(class_names), "array<string>")
    path_matches = F.transform(
        top_k_indices(F.col("scores"), DEFAULT_TOP_K),
        lambda index: F.col("image_path").contains(F.get(names_array, index)),
    )
    ranks = scored.join(images, "image_id").select(
        "image_id", F.array_position(path_matches, True).alias("rank")
    )
    numbered = number_rows(ranks, [], ["image_id"], "position", start=0, size="total")
    num_slices = F.greatest(int_divide(F.col("total"), slice_size), F.lit(1))
    slice_accuracy = numbered.groupBy(
        split_index(F.col("position"), F.col("total"), num_slices).alias("split_no")
    ).agg(
        F.count("*").alias("images"),
        F.avg((F.col("rank") == 1).cast("int")).alias("top1"),
        F.avg((F.col("rank") > 0).cast("int")).alias("top5"),
    )
    means = {"mean_top1": "top1", "mean_top5": "top5"}
    return _with_running_means(
        materialize(slice_accuracy), "split_no", means, counter_block("split_no")
    )


def compare_models(
    scored_a: DataFrame,
    scored_b: DataFrame,
    images: DataFrame,
    class_names: Sequence[str],
) -> DataFrame:
    """Compute two models' contingency table and continuity-corrected McNemar statistic per image set."""
    predictions_a = scored_a.select("image_id", argmax(F.col("scores")).alias("a"))
    predictions_b = scored_b.select("image_id", argmax(F.col("scores")).alias("b"))
    a_correct = F.col("a") == F.col("truth")
    b_correct = F.col("b") == F.col("truth")
    outcomes = {
        "both_wrong": ~a_correct & ~b_correct,
        "only_a": a_correct & ~b_correct,
        "only_b": ~a_correct & b_correct,
        "both_right": a_correct & b_correct,
    }
    by_image_set = _with_ground_truth(
        predictions_a.join(predictions_b, "image_id"), images, class_names
    ).groupBy(image_set_name())
    only_a, only_b = F.col("only_a"), F.col("only_b")
    statistic = F.try_divide((F.abs(only_a - only_b) - 1) ** 2, only_a + only_b)
    return by_image_set.agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    ).withColumn("statistic", statistic)


def _predicted_symbol_indices(length: int) -> Column:
    """Return the `CODE_SYMBOLS` index of the highest-scoring symbol at each position of a code."""
    return F.transform(arrays.chunks(F.col("scores"), length), argmax)


def decode_predicted_codes(
    scored: DataFrame, images: DataFrame, length: int = CODE_LENGTH
) -> DataFrame:
    """Decode each known image's predicted `reading` and compare it with the true `code` from its file name."""
    code = F.rpad(file_stem(F.col("image_path")), length, CODE_PADDING)
    decoded = scored.join(images, "image_id").select(
        "image_id",
        code.alias("code"),
        indices_to_code(_predicted_symbol_indices(length)).alias("reading"),
    )
    return decoded.withColumn("is_right", F.col("code") == F.col("reading"))


def compute_code_accuracy(
    scored: DataFrame, images: DataFrame, length: int = CODE_LENGTH
) -> DataFrame:
    """Compute word and character accuracy per image set, using the file stem as the ground-truth code."""
    padding_index = CODE_SYMBOLS.index(CODE_PADDING)

    def compare_symbols(expected: Column, predicted: Column) -> Column:
        """Return whether the symbols match, or null if both are padding."""
        return F.when(
            (expected != padding_index) | (predicted != padding_index),
            expected == predicted,
        )

    truth = code_to_indices(file_stem(F.col("image_path")), length)
    symbol_matches = F.array_compact(
        F.zip_with(truth, _predicted_symbol_indices(length), compare_symbols)
    )
    codes = scored.join(images, "image_id").select(
        image_set_name(), symbol_matches.alias("verdicts")
    )
    num_correct = F.size(F.array_remove("verdicts", False))
    num_compared = F.size("verdicts")
    return codes.groupBy("image_set").agg(
        F.count("*").alias("images"),
        F.avg((num_correct == num_compared).cast("int")).alias("word_accuracy"),
        F.try_divide(F.sum(num_correct), F.sum(num_compared)).alias("char_accuracy"),
    )


def sum_regression_errors(scored: DataFrame, targets: DataFrame) -> DataFrame:
    """Sum the regression losses per image set. Images without a target or a prediction are skipped."""
    error = F.col("error")
    with_errors = targets.join(scored, "image_id", "left").withColumn(
        "error", F.abs(F.col("target") - F.get("scores", 0))
    )
    losses = {"l1": error, "l2": error * error, "smooth_l1": arrays.smooth_l1(error)}
    return with_errors.groupBy(image_set_name()).agg(
        F.count(error).alias("scored"),
        F.count_if(error.isNull()).alias("skipped"),
        *(
            F.coalesce(F.sum(loss), F.lit(0.0)).alias(name)
            for name, loss in losses.items()
        ),
    )


def sample_classes(scored: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Sample one class per image, weighted by score. Images whose scores are all 0 are dropped."""
    draw = draws.uniform(seed, "class", "image_id")
    with_draws = scored.withColumns(
        {"score_sum": arrays.total(F.col("scores")), "draw": draw}
    )
    sampled_class = arrays.search_cumulative_sum(
        F.col("scores"), F.col("draw") * F.col("score_sum")
    )
    return with_draws.filter(F.col("score_sum") > 0).select(
        "image_id", "score_sum", "draw", sampled_class.alias("sampled_class")
    )
