"""Corpus jobs. Each applies one operator to the full `documents` table and returns results for every document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    decontamination,
    fertility,
    jaccard_join,
    packing,
    quality,
    repeats,
    secret_scan,
    spans,
    token_counts,
    token_files,
    toxicity,
)
from kerbside.llm.corpus import read_labels
from kerbside.llm.vocabularies import TOKEN_BYTES, vocabulary_path
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Documents have no URL, so source and language serve as proxies for host and path.
SITE_LEVELS = ("source", "lang")

# One in this many documents is held out of toxicity model training for evaluation.
HOLD_OUT_ONE_IN = 5


def _format_findings(
    findings: Column, rules: Sequence[secret_scan.SecretRule]
) -> Column:
    matching = F.filter(
        findings, lambda x: x["kind"].isin([rule.kind for rule in rules])
    )
    return F.array_join(
        F.transform(
            matching, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
        ",",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Reruns with the same output folder scan only new content.

    Counts and `base_sha256` cover the base rules; `spans` lists the findings of all rules as kind:start:end.
    """
    ledger_path = f"{resolve_output_folder(spark, output_dir)}/secret_ledger"
    findings = F.col("findings")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(findings, lambda x: x["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_documents(
        read_table(spark, data_dir, "documents"), ledger_path
    ).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in secret_scan.BASE_RULES),
        F.sha2(_format_findings(findings, secret_scan.BASE_RULES), 256).alias(
            "base_sha256"
        ),
        _format_findings(findings, secret_scan.DEFAULT_RULES).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the training sequence length."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(
        docs, vocabulary_path(TOKENIZER, tokenizer_dir)
    )
    return counts_df.withColumn(
        "over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and return each document's offset and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, tokens_dir, vocabulary_path(TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    return token_files.read_token_files(spark, tokens_dir).select(
        "doc_id",
        "start",
        (F.length("token_ids") / TOKEN_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in n-grams shared with the `benchmark` table, and the benchmark items matched."""
    return decontamination.find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return jaccard_join.find_near_duplicates(read_table(spark, data_dir, "documents"))


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document against count-based rules and per-language ranges of tokenization metrics."""
    vocab_paths = [
        vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    results_df = fertility.apply_quality_rules(
        read_table(spark, data_dir, "documents"), vocab_paths
    )
    metric_names = (metric.name for metric in fertility.METRICS)
    reasons = F.array_join("out_of_band", ",").alias("out_of_band")
    return results_df.select(
        "doc_id",
        *fertility.COUNTS,
        "base_failed",
        "kept",
        "script",
        *metric_names,
        reasons,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its source's prior, and flag whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.classify_quality(
        docs, read_labels(spark, data_dir, "quality"), SITE_LEVELS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings duplicated from earlier documents; return removal counts and a hash of the remaining text."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        spans.total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_ONE_IN == 0
    model = toxicity.train_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = toxicity.score_toxicity(docs, model)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the placement of every document chunk."""
    docs = read_table(spark, data_dir, "documents")
    sequences_df = packing.pack_sequences(
        docs, vocabulary_path(TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return packing.explode_packed_chunks(sequences_df).drop("token_ids")
