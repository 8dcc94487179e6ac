"""Incremental secret scanning, with a ledger to skip content that has already been scanned.

Each text is a content-addressed blob, identified by its SHA-256. The ledger is an append-only Parquet table with one
row per scanned (blob, rule version) pair, with or without findings. It stores only offsets, never the secrets.
Everything here is Spark SQL; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.arrays import bind
from kerbside.llm import corpus, spans
from kerbside.operators.joins import join_skewed_groups, broadcast_if_small
from kerbside.sources.storage import exists
from kerbside.workspace import materialize_to_parquet

REDACTED = "[REDACTED]"

# A scan is treated as incremental if the ratio of pending blobs to input rows is at most this value.
INCREMENTAL_SCAN_RATIO = 0.1

_LEDGER_SCHEMA = f"blob_id string, kind string, version int, spans {spans.SPANS_TYPE}"
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class SecretRule(NamedTuple):
    """A rule that finds leftmost, non-overlapping matches of a Java regex. Bump `version` whenever it changes.

    Matches whose capture `group` is shorter than `min_length` characters are ignored.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", 1, r"[0-9a-f]{24,}"),
)

# Documented formats of PEM private keys, GitHub and Slack tokens, and JSON Web Tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        1,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", 1, r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", 1, r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger: `blob_id`, rule `kind` and `version`, and matched `spans`. Empty before the first scan."""
    if exists(spark, folder):
        return spark.read.schema(_LEDGER_SCHEMA).parquet(folder)
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("entry"))
        .select("entry.*")
    )


def _read_ledger_for_rules(
    spark: SparkSession, folder: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Read the ledger entries for the given rule versions, adding each rule's index as `rule`."""
    kind, version = F.col("kind"), F.col("version")
    rule_indices = (
        F.when((kind == rule.kind) & (version == rule.version), i)
        for i, rule in enumerate(rules)
    )
    return (
        read_ledger(spark, folder)
        .withColumn("rule", F.coalesce(*rule_indices))
        .filter("rule IS NOT NULL")
    )


def _match_lengths(text: Column, rule: SecretRule) -> Column:
    """For each match, return the lengths of the preceding gap, the full match, and its capture group."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("bigint"))

    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        get_lengths(F.split(text, pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, pattern, 0)).alias("length"),
        get_lengths(F.regexp_extract_all(text, pattern, rule.group)).alias(
            "group_length"
        ),
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with the rules in its `unseen` column and return one ledger entry per blob and rule."""

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        rule_cols = [
            F.lit(getattr(rule, field)).alias(field)
            for field in ("kind", "version", "min_length")
        ]
        matches = F.when(
            F.col("text").rlike(rule.pattern), _match_lengths(F.col("text"), rule)
        )
        return F.when(
            F.array_contains("unseen", rule_index),
            F.struct(*rule_cols, matches.alias("matches")),
        )

    ledger_keys = ["blob_id", "kind", "version"]
    rule_results = blobs.select(
        "blob_id",
        F.inline(F.array(*(apply_rule(i, rule) for i, rule in enumerate(rules)))),
    )
    matches = rule_results.filter("kind IS NOT NULL").select(
        *ledger_keys, "min_length", F.posexplode_outer("matches")
    )
    # Deduplicate, since a blob's representative row may appear more than once in the input.
    distinct_matches = matches.repartition("blob_id").distinct()
    end = F.sum(F.col("col.gap") + F.col("col.length")).over(
        Window.partitionBy(*ledger_keys).orderBy("pos")
    )
    span_col = F.when(
        F.col("col.group_length") >= F.col("min_length"),
        spans.span(end - F.col("col.length"), end),
    )
    match_spans = distinct_matches.select(*ledger_keys, span_col.alias("span"))
    return match_spans.groupBy(*ledger_keys).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def scan_versions(
    versions: DataFrame,
    ledger_folder: str,
    keys: Sequence[str],
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Find secrets in each row's `text`. The `keys` columns identify a row, for example by path and commit.

    Only (blob, rule version) pairs missing from the ledger are scanned. Each is scanned once, however many rows share
    the blob, and appended to the ledger. The result has one row per input row, including duplicates and rows with
    null keys: the `keys`, `blob_id`, and `findings` (`kind`, `start`, `end` in code points, end exclusive) sorted by
    start and then by rule. Null text is treated as empty.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed_rows = versions.select(F.struct(*keys).alias("path"), text.alias("text"))
    hashed_rows = keyed_rows.withColumn("blob_id", F.sha2("text", 256))
    paths = materialize_to_parquet(hashed_rows.drop("text"))

    all_rules = F.array(*map(F.lit, range(len(rules))))
    scanned = (
        _read_ledger_for_rules(spark, ledger_folder, rules)
        .groupBy("blob_id")
        .agg(F.collect_set("rule").alias("seen"))
    )
    blobs = (
        paths.groupBy("blob_id")
        .agg(F.min("path").alias("path"))
        .join(scanned, "blob_id", "left")
    )
    unseen_rules = F.coalesce(F.array_except(all_rules, "seen"), all_rules)
    pending = materialize_to_parquet(
        blobs.select("blob_id", "path", unseen_rules.alias("unseen")).filter(
            F.size("unseen") > 0
        )
    )
    if n_pending := pending.count():
        # Broadcast a small set of pending blobs to avoid shuffling the text. Never broadcast a whole corpus's hashes.
        to_scan = (
            broadcast_if_small(pending)
            if n_pending <= INCREMENTAL_SCAN_RATIO * paths.count()
            else pending.hint("shuffle_hash")
        )
        _scan(hashed_rows.join(to_scan, ["blob_id", "path"]), rules).write.mode(
            "append"
        ).parquet(ledger_folder)

    matches = _read_ledger_for_rules(spark, ledger_folder, rules).select(
        "blob_id", "rule", "kind", F.inline("spans")
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("start", "rule", "kind", "end"))
    )
    findings = F.transform(
        sorted_matches,
        lambda x: F.struct(*(x[name].alias(name) for name in ("kind", "start", "end"))),
    )
    blob_findings = materialize_to_parquet(
        matches.groupBy("blob_id").agg(findings.alias("findings"))
    )
    clean_paths = paths.join(
        broadcast_if_small(blob_findings.select("blob_id")), "blob_id", "left_anti"
    )
    path_findings = join_skewed_groups(paths, blob_findings, ["blob_id"]).unionByName(
        clean_paths.withColumn("findings", F.array().cast(_FINDINGS_TYPE))
    )
    return path_findings.select("path.*", "blob_id", "findings")


def scan_documents(
    docs: DataFrame, ledger_folder: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """`scan_versions` with one row per `doc_id`. Odd rows are treated as `kerbside.llm` describes."""
    return scan_versions(corpus.prepare_texts(docs), ledger_folder, ["doc_id"], rules)


def _redact_text(text: Column, findings: Column) -> Column:
    """Replace each contiguous span of text covered by findings with `REDACTED`."""

    def redact_spans(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(
                    parts["characters"],
                    (start + 1).cast("int"),
                    (end - start).cast("int"),
                ),
                "",
            )

        starts = F.array_prepend(parts["holes"]["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(
            parts["holes"]["start"], F.size(parts["characters"]).cast("bigint")
        )
        return F.array_join(F.zip_with(starts, ends, slice_text), REDACTED)

    # Use a character array, since slicing a string at a code point requires a scan from its start.
    return bind(
        F.struct(
            F.split(text, "").alias("characters"),
            spans.merge_spans(findings).alias("holes"),
        ),
        redact_spans,
    )


def redact_secrets(
    docs: DataFrame, ledger_folder: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each secret with `REDACTED`, preserving all columns. Texts without secrets are unchanged."""
    flagged_docs = scan_documents(docs, ledger_folder, rules).filter(
        F.size("findings") > 0
    )
    doc_findings = materialize_to_parquet(flagged_docs.select("doc_id", "findings"))
    joined = (
        corpus.deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(broadcast_if_small(doc_findings), "doc_id", "left")
    )
    text = F.col("row.text")
    findings = F.col("findings")
    redacted_text = F.when(
        findings.isNotNull(), _redact_text(text, findings)
    ).otherwise(text)
    return joined.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
