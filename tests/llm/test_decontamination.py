import hashlib
import random

import pytest

from kerbside.llm import decontamination, queries, queries_sql
from kerbside.operators import joins
from tests.llm import plain, samples
from tests.support import assert_same_rows, records, run_duckdb_query


def _collect_contamination(docs_df, items: list[tuple], **options) -> dict:
    benchmark_df = docs_df.sparkSession.createDataFrame(
        items, "item_id bigint, text string"
    )
    rows = records(decontamination.find_contamination(docs_df, benchmark_df, **options))
    assert all(
        row.n_hit == sum(span["end"] - span["start"] for span in row.spans)
        for row in rows
    )
    return {
        row.doc_id: (
            row.n_words,
            [tuple(span.values()) for span in row.spans],
            row.item_ids,
        )
        for row in rows
    }


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = {
        1: "x ONE, two-three four five six seven eight nine; ten y",
        2: item.replace("ten", "10"),
        3: "ten eleven",
    }
    actual = _collect_contamination(samples.documents(spark, texts), [(7, item)])
    assert actual == {1: (12, [(1, 11)], ["7"]), 2: (11, [], []), 3: (2, [], [])}


@pytest.mark.parametrize(("width", "shuffled"), [(10, False), (4, True)])
def test_finds_all_shared_windows_with_small_vocabulary(
    spark, monkeypatch, width, shuffled
):
    if shuffled:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(rng.choices("aab", k=rng.randrange(40)))
        for doc_id in range(300)
    }
    items = [
        (item_id, " ".join(rng.choices("abb", k=rng.randint(width - 1, 14))))
        for item_id in range(12)
    ]
    actual = _collect_contamination(
        samples.documents(spark, texts), items, window_words=width
    )
    assert actual == plain.find_contamination(texts, items, width)


def test_handles_edge_case_documents_and_benchmark_items(case):
    docs_df, texts = case
    items = [
        (10, "One!"),
        (9, "one"),
        (9, "one"),
        (None, "again and"),
        (3, None),
        (4, "?"),
        (5, samples.generate_text(1, 12)),
    ]
    assert _collect_contamination(docs_df, items) == plain.find_contamination(
        texts, items
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert _collect_contamination(samples.documents(spark, {1: "some words"}), []) == {
        1: (2, [], [])
    }


def test_benchmark_overlap_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    items = samples.read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, (n_words, spans, item_ids) in plain.find_contamination(
        sample_texts, items
    ).items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                sum(end - start for start, end in spans),
                len(item_ids),
                digest,
                bool(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        expected, run_duckdb_query(sample_dir, queries_sql.BENCHMARK_OVERLAP)
    )
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
