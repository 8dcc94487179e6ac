"""Data cleaning pipeline stages. Each applies an operator to the documents and returns the next stage's input."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    corpus,
    decontamination,
    jaccard_join,
    packing,
    quality,
    secret_scan,
)
from kerbside.llm.queries import PACKING_END_ID, SITE_LEVELS, TOKENIZER
from kerbside.llm.vocabularies import vocabulary_path
from kerbside.sources.tables import read_table
from kerbside.workspace import resolve_output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled subset of `docs`."""
    unique_docs = corpus.deduplicate_by_id(docs)
    predictions = quality.classify_quality(
        unique_docs, corpus.read_labels(spark, data_dir, "quality"), SITE_LEVELS
    )
    return corpus.exclude_documents(unique_docs, predictions.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    unique_docs = corpus.deduplicate_by_id(docs)
    return corpus.exclude_documents(
        unique_docs,
        jaccard_join.find_near_duplicates(unique_docs).filter("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    unique_docs = corpus.deduplicate_by_id(docs)
    contamination = decontamination.find_contamination(
        unique_docs, read_table(spark, data_dir, "benchmark")
    )
    return corpus.exclude_documents(unique_docs, contamination.filter("n_hit > 0"))


def mask_secrets(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    ledger_folder: str | None = None,
) -> DataFrame:
    """Redact secrets and update `n_chars`, keeping every document. Use a new ledger unless `ledger_folder` is set."""
    masked_docs = secret_scan.redact_secrets(
        docs, ledger_folder or f"{resolve_output_folder(spark, None)}/secret_ledger"
    )
    if "n_chars" not in docs.columns:
        return masked_docs
    was_masked = F.col("text").contains(secret_scan.REDACTED)
    return masked_docs.withColumn(
        "n_chars", F.when(was_masked, F.length("text")).otherwise(F.col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per chunk with its position and token ids."""
    return packing.explode_packed_chunks(
        packing.pack_sequences(docs, vocabulary_path(TOKENIZER), PACKING_END_ID)
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the `documents` table. Each output is written to Parquet and read back for the next stage."""
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
