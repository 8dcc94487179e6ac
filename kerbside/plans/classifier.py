"""Jobs that evaluate the classifiers, the code reader and the regressor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators import classification
from kerbside.sources.annotations import with_regression_target
from kerbside.sources.lists import parse_named_values, read_list
from kerbside.sources.matrices import format_matrix_line
from kerbside.sources.sinks import write_sorted_lines
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize, resolve_output_folder

MAIN_MODEL = "flat_a"
CENTRE_CROP_PASSES = (2, 7)


def _read_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return classification.get_model_scores(
        read_table(spark, data_dir, "image_scores"), model
    )


def _read_passes(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return classification.filter_model_passes(
        read_table(spark, data_dir, "image_scores"), model
    )


def _read_images_and_class_names(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    return read_table(spark, data_dir, "images"), read_list(spark, data_dir, "kinds")


def path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive class labels from image paths, and flag images with zero or multiple labels."""
    return classification.extract_path_labels(
        read_images(spark, data_dir, "kinds"), read_list(spark, data_dir, "kinds")
    )


def top_labels(
    spark: SparkSession,
    data_dir: str,
    model: str = MAIN_MODEL,
    top: int = classification.DEFAULT_TOP_K,
) -> DataFrame:
    """Return each image's top-k classes (five by default) with their names, values and scores."""
    named_values = parse_named_values(read_list(spark, data_dir, "weights"))
    return classification.rank_top_labels(
        _read_scores(spark, data_dir, model), named_values, top
    )


def classifier_accuracy(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute the classifier's running top-1 and top-5 accuracy in image list order."""
    return classification.compute_running_accuracy(
        _read_scores(spark, data_dir, model),
        *_read_images_and_class_names(spark, data_dir),
    )


def multi_crop_accuracy(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute per-class accuracy from scores summed over all crops and horizontal flips."""
    summed = classification.sum_pass_scores(_read_passes(spark, data_dir, model))
    return classification.compute_accuracy_per_class(
        summed, *_read_images_and_class_names(spark, data_dir)
    )


def split_accuracy(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> DataFrame:
    """Compute accuracy on consecutive slices of about 1,000 images, and average across slices."""
    return classification.compute_accuracy_per_slice(
        _read_scores(spark, data_dir, model),
        *_read_images_and_class_names(spark, data_dir),
    )


def flip_average_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the predictions for each centre crop and its horizontal flip, and write them as a numeric matrix."""
    averaged = materialize(
        classification.average_pass_scores(
            _read_passes(spark, data_dir, MAIN_MODEL), CENTRE_CROP_PASSES
        )
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/score_matrix"
    write_sorted_lines(
        averaged, format_matrix_line(F.col("scores")), folder, order=["row_no"]
    )
    return averaged


def paired_model_test(
    spark: SparkSession,
    data_dir: str,
    model_a: str = MAIN_MODEL,
    model_b: str = "flat_b",
) -> DataFrame:
    """Compare two classifiers' correctness on the same images, and test whether the difference is significant."""
    model_scores = (
        _read_scores(spark, data_dir, model) for model in (model_a, model_b)
    )
    return classification.compare_models(
        *model_scores, *_read_images_and_class_names(spark, data_dir)
    )


def code_readings(
    spark: SparkSession, data_dir: str, model: str = "reader"
) -> DataFrame:
    """Decode the predicted code for each image, and return it alongside the ground-truth code."""
    return classification.decode_predicted_codes(
        _read_scores(spark, data_dir, model), read_table(spark, data_dir, "images")
    )


def code_reader_accuracy(
    spark: SparkSession, data_dir: str, model: str = "reader"
) -> DataFrame:
    """Compute the code reader model's exact-match and per-character accuracy."""
    return classification.compute_code_accuracy(
        _read_scores(spark, data_dir, model), read_table(spark, data_dir, "images")
    )


def regression_errors(
    spark: SparkSession, data_dir: str, model: str = "regressor"
) -> DataFrame:
    """Sum the regressor's absolute, squared and smooth errors against the target files."""
    targets = with_regression_target(
        read_images(spark, data_dir, "targets"),
        read_table(spark, data_dir, "raw_files"),
    )
    return classification.sum_regression_errors(
        _read_scores(spark, data_dir, model), targets
    )


def class_sampling(
    spark: SparkSession,
    data_dir: str,
    model: str = MAIN_MODEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample one class per image, weighted by the classifier's scores."""
    return classification.sample_classes(_read_scores(spark, data_dir, model), seed)
