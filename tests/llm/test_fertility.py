import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from kerbside.llm import queries
from kerbside.llm.fertility import (
    COUNTS,
    apply_quality_rules,
    compute_text_metrics,
    normalized_entropy,
)
from kerbside.llm.vocabularies import vocabulary_path
from tests.llm import plain, samples
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [vocabulary_path(name) for name in queries.FERTILITY_VOCABULARIES]


def _assert_base_columns(rows: list, texts: dict[int, str]) -> None:
    counts = {doc_id: plain.compute_text_stats(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, *stats, stats[0] < 20 or 100 * stats[4] > 30 * stats[0])
        for doc_id, stats in counts.items()
    ]
    actual = [
        (row.doc_id, *(getattr(row, name) for name in COUNTS), row.base_failed)
        for row in rows
    ]
    assert_same_rows(actual, expected)
    assert not any(row.base_failed and row.kept for row in rows)


def test_normalized_entropy_ranges_from_zero_to_one():
    ids = np.array([7] * 300 + [1, 2, 1, 2] + list(range(600)))
    assert normalized_entropy(ids, np.array([0, 300, 304, 304, 904])).tolist() == [
        0,
        0.5,
        0,
        1,
    ]


def test_metrics_are_computed_over_full_text(spark, paths):
    text = "Plain words, 12 digits and 𓀀𓀁 rare signs"
    tokenizer = SentencePieceProcessor(model_file=paths[0])
    ids = tokenizer.encode(text)
    (row,) = records(
        compute_text_metrics(samples.documents(spark, {1: text}), paths[:1])
    )
    assert (row.script, row.chars_per_token) == (
        "Latin",
        pytest.approx(len(text.replace(" ", "")) / len(ids)),
    )
    assert row.byte_fallback_share == pytest.approx(8 / len(ids))


def test_thresholds_are_computed_per_language(spark, paths):
    latin_to_cyrillic = {
        code: code - ord("a") + ord("а") for code in range(ord("a"), ord("z") + 1)
    }
    texts = [samples.generate_text(seed, 150) for seed in range(40)]
    texts += [
        samples.generate_text(seed, 150).lower().translate(latin_to_cyrillic)
        for seed in range(40)
    ]
    # Synthetic low-quality documents: a navigation menu, corrupted encoding, and random characters.
    rng = random.Random(0)
    texts += [
        " | ".join(samples.generate_text(50, 150).split()),
        samples.generate_text(51, 150).replace("a", "ਅ๿"),
    ]
    texts += [" ".join("".join(rng.choices("qxzjQXZJ019", k=8)) for _ in range(150))]
    docs_df = samples.documents(
        spark, enumerate(texts), lang=["xx"] * 39 + ["rare"] + ["yy"] * 40 + ["xx"] * 3
    )
    rejected = {
        row.doc_id: row.out_of_band
        for row in records(apply_quality_rules(docs_df, paths))
        if not row.kept
    }
    assert rejected.keys() == {80, 81, 82}
    assert "token_entropy" in rejected[80] and "byte_fallback_share" in rejected[81]
    assert "chars_per_token" in rejected[82]


def test_quality_rules_handle_edge_cases(case, paths):
    docs_df, texts = case
    _assert_base_columns(records(apply_quality_rules(docs_df, paths)), texts)


def test_fertility_verdicts_keep_good_documents_and_reject_bad_ones(
    spark, sample_dir, sample_texts
):
    rows = records(queries.fertility_verdicts(spark, sample_dir))
    _assert_base_columns(rows, sample_texts)
    labels = dict(samples.read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    base_passed_rows = [row for row in rows if not row.base_failed]
    bad_kept, good_kept = (
        [row.kept for row in base_passed_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good_kept) > 0.99 and np.mean(bad_kept) < 0.2
