"""Jobs that load, list, split, shuffle and describe datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators import language, splits, vectors
from kerbside.sources import matrices
from kerbside.sources.lists import read_list
from kerbside.sources.sinks import (
    add_empty_partitions,
    write_lines,
    write_sorted_lines,
    write_table,
)
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize, resolve_output_folder, ensure_min_partitions


def training_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str = "/data",
) -> DataFrame:
    """Write one image list per edition and image set, plus the two combined training lists."""
    image_lists = materialize(
        splits.build_edition_lists(read_images(spark, data_dir, "xml"), root)
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/lists"
    write_sorted_lines(
        image_lists, F.col("full_path"), folder, order=["line_no"], per=["list_name"]
    )
    return image_lists


def fold_split(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    test_fold: int = 3,
    batch_size: int = 64,
) -> DataFrame:
    """Split each image list into contiguous cross-validation folds and contiguous batches."""
    return splits.assign_folds(
        read_table(spark, data_dir, "images"), folds, test_fold, batch_size
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fixed-size random sample of images, and write the training and validation lists."""
    assignments = materialize(
        splits.assign_holdout(read_table(spark, data_dir, "images"), size, seed)
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/holdout"
    write_lines(assignments, F.col("image_path"), folder, per=["side"])
    add_empty_partitions(spark, folder, "side", ("train", "val"))
    return assignments


def sample_with_replacement(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one epoch of training examples from each image list, with replacement."""
    return splits.sample_epoch(read_table(spark, data_dir, "images"), seed)


def shuffle_lists(
    spark: SparkSession, data_dir: str, sections: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle each image list in two ways: across the whole list and within contiguous sections."""
    return splits.shuffle(read_table(spark, data_dir, "images"), sections, seed)


def numeric_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load numeric CSV files as feature rows, one-hot encoding the class label in the first column."""
    return matrices.split_features_and_label(
        matrices.parse_numeric_rows(read_table(spark, data_dir, "raw_files"))
    )


def quoted_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of `.notes` files into fields, splitting on unquoted commas."""
    return matrices.parse_note_fields(read_table(spark, data_dir, "raw_files"))


def binary_batch_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load batches of fixed-width image records into one dataset, and report files with a truncated last record."""
    raw_files = read_table(spark, data_dir, "raw_files")
    record_counts = materialize(matrices.count_batch_records(raw_files))
    write_table(
        record_counts.filter(F.col("spare_bytes") > 0),
        f"{resolve_output_folder(spark, output_dir)}/incomplete_batches",
    )
    return matrices.parse_batch_records(raw_files, record_counts)


def batch_contrast_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply contrast stretching to each batch image, both across all channels and per channel."""
    raw_files = read_table(spark, data_dir, "raw_files")
    records = matrices.parse_batch_records(
        raw_files, matrices.count_batch_records(raw_files)
    )
    return vectors.stretch_contrast(records.drop("smooth_label"))


def next_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (token, next token) pairs from token files, wrapping around at the end of each file."""
    token_streams = matrices.parse_token_files(read_table(spark, data_dir, "raw_files"))
    return language.build_token_pairs(
        token_streams, read_list(spark, data_dir, "vocab")
    )


def text_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's per-byte and per-word perplexity under a byte bigram model fitted on the corpus."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return language.compute_perplexities(
        documents, language.count_byte_pairs(documents)
    )


def vector_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature vector's summary statistics and its standardised and min-max scaled forms."""
    return vectors.describe_vectors(read_table(spark, data_dir, "embeddings"))


def mean_vector_distance(
    spark: SparkSession, data_dir: str, length: int = 64, stride: int = 10
) -> DataFrame:
    """Compute the Euclidean distance from each feature vector to the centroid of its label."""
    return vectors.compute_distances_to_mean(
        read_table(spark, data_dir, "embeddings"), length, stride
    )
