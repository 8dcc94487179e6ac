"""Tests for secret scanning and redaction. All credentials here are fake."""

import hashlib

from kerbside.llm import queries
from kerbside.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_documents,
    scan_versions,
)
from tests.llm import plain, samples
from tests.support import assert_same_rows, records

_HEX = "0123456789abcdef" * 2
_EDGE_CASE_TEXTS = [
    "token=token:abcdefg",
    'token=short PASSWORD\' : "sixsix" ApiKey=a/b+c= api_key\t=abcdefg',
    f"😀é secret={_HEX} {_HEX[:23]} x{_HEX[:24]}G",
    f"AKIA{'Z' * 15} AKIA{'7' * 16} AKIAAKIA{'Q' * 12}",
    "to\u212aen=abcdefgh \u017fecret=abcdefgh",
    "passwd=abcdef " * 3000,
]


def _collect_findings(df) -> dict:
    return {
        row.doc_id: [tuple(finding.values()) for finding in row.findings]
        for row in records(df)
    }


def test_rules_handle_boundary_cases(spark, tmp_path):
    actual = _collect_findings(
        scan_documents(
            samples.documents(spark, enumerate(_EDGE_CASE_TEXTS)), str(tmp_path)
        )
    )
    assert actual == dict(enumerate(map(plain.secrets, _EDGE_CASE_TEXTS)))
    assert actual[0] == [] and actual[2] == [
        ("assign", 3, 42),
        ("hex", 10, 42),
        ("hex", 68, 92),
    ]


def test_detects_known_credential_formats(spark, tmp_path):
    key = "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    jwt = ".".join(["eyJ" + "x" * 12] * 3)
    texts = {
        "private_key": key,
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 24,
        "jwt": jwt,
    }
    docs_df = samples.documents(
        spark, enumerate(f"see {text} there" for text in texts.values())
    )
    expected = [[(kind, 4, 4 + len(text))] for kind, text in texts.items()]
    assert _collect_findings(scan_documents(docs_df, str(tmp_path))) == dict(
        enumerate(expected)
    )


def test_scan_documents_handles_edge_cases(case, tmp_path):
    docs_df, texts = case
    expected = {doc_id: plain.secrets(text) for doc_id, text in texts.items()}
    assert _collect_findings(scan_documents(docs_df, f"{tmp_path}/ledger")) == expected


def test_scans_only_new_content_and_new_rule_versions(spark, tmp_path):
    ledger_path = f"{tmp_path}/ledger"
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, "pin 1234"),
        ("a", 2, "clean"),
        ("b", 1, "pin 1234"),
        (None, 1, "pin 1234"),
    ] * 2

    def scan(rows: list[tuple], rule: SecretRule) -> list[tuple]:
        result = records(
            scan_versions(
                spark.createDataFrame(rows, schema),
                ledger_path,
                ["path", "revision"],
                [rule],
            )
        )
        return [
            (row.path, row.revision, [finding["start"] for finding in row.findings])
            for row in result
        ]

    def build_expected(rows: list[tuple], starts: dict[str, int]) -> list[tuple]:
        return [
            (path, revision, [starts[text]] if text in starts else [])
            for path, revision, text in rows
        ]

    assert_same_rows(
        scan(history, SecretRule("pin", 1, r"\d+")),
        build_expected(history, {"pin 1234": 4}),
    )
    assert read_ledger(spark, ledger_path).count() == 2
    # Change the pattern without bumping the rule version to distinguish cached results from new scans.
    updated = [*history, ("c", 1, "pin 5678")]
    assert_same_rows(
        scan(updated, SecretRule("pin", 1, "pin")),
        build_expected(updated, {"pin 1234": 4, "pin 5678": 0}),
    )
    assert_same_rows(
        scan(updated, SecretRule("pin", 2, "pin")),
        build_expected(updated, {"pin 1234": 0, "pin 5678": 0}),
    )
    assert read_ledger(spark, ledger_path).count() == 6


def test_redacts_overlapping_findings_and_preserves_other_text(spark, tmp_path):
    docs_df = samples.documents(
        spark, {1: f"😀 token={_HEX}, é {_HEX}", 2: "clean", 3: None, 4: _HEX}
    )
    expected = [
        (1, "😀 [REDACTED], é [REDACTED]"),
        (2, "clean"),
        (3, None),
        (4, "[REDACTED]"),
    ]
    assert_same_rows(
        redact_secrets(docs_df, str(tmp_path), BASE_RULES).select("doc_id", "text"),
        expected,
    )


def test_secret_findings_match_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        findings = plain.secrets(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)
