"""Feature vector statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import arrays
from kerbside.operators.joins import join_skewed_groups
from kerbside.workspace import materialize


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is non-empty with only finite values, and add it as the double array `vector`."""
    all_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return embeddings.filter((F.size("embedding") > 0) & all_finite).withColumn(
        "vector", arrays.to_double_array("embedding")
    )


def describe_vectors(embeddings: DataFrame) -> DataFrame:
    """Compute each vector's sum, mean, population variance, norm, RMS, and standardised and min-max scaled forms."""
    metrics = {
        "total": arrays.total,
        "mean": arrays.mean,
        "variance": arrays.variance,
        "norm": arrays.norm,
        "rms": arrays.rms,
        "standardised": arrays.standardise,
        "scaled": arrays.unit_range,
    }
    columns = (
        metric_fn(F.col("vector")).alias(name) for name, metric_fn in metrics.items()
    )
    return filter_finite_vectors(embeddings).select("vec_id", *columns)


def compute_mean_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Compute the `mean` vector per label. Partial aggregation before the shuffle avoids skew from large labels."""
    means = (
        F.expr(f"sum(embedding[{index}]) / count(*)") for index in range(dimension)
    )
    return vectors.groupBy("label").agg(F.array(*means).alias("mean"))


def compute_distances_to_mean(
    embeddings: DataFrame, dimension: int = 64, stride: int = 10
) -> DataFrame:
    """Compute the full and strided distance from each labelled vector of the given dimension to its label's mean."""
    vectors = filter_finite_vectors(embeddings).filter(
        F.col("label").isNotNull() & (F.size("embedding") == dimension)
    )
    vector, mean = F.col("vector"), F.col("mean")
    return join_skewed_groups(
        vectors, materialize(compute_mean_vectors(vectors, dimension)), ["label"]
    ).select(
        "vec_id",
        "label",
        arrays.distance(vector, mean).alias("distance"),
        arrays.distance(vector, mean, stride).alias("stride_distance"),
    )


def stretch_contrast(images: DataFrame, channels: int = 3) -> DataFrame:
    """Min-max scale each image's `pixels` (channel-first layout) to [0, 1], both across all channels and per channel."""
    intensities = F.col("shades")
    scaled_columns = {
        "stretched": arrays.unit_range(intensities),
        "stretched_per_channel": arrays.min_max_scale_per_channel(
            intensities, channels
        ),
    }
    with_intensities = images.withColumn("shades", arrays.to_double_array("pixels"))
    float_columns = {
        name: values.cast("array<float>") for name, values in scaled_columns.items()
    }
    return with_intensities.withColumns(float_columns).drop("pixels", "shades")
