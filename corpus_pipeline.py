"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import stages

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("secret_scans", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and pack the `documents` table in `sf_dir`, writing each stage's output under `output_dir`."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)
