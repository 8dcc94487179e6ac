import random
import zlib

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import samples
from tests.support import records

_LABELS_SCHEMA = "doc_id bigint, label int"

# Made-up insults.
_TOXIC_WORDS = ["grobnik", "grobnish", "zwérp", "quaggly"]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    texts = [
        f"{samples.generate_text(seed, 60)} {' '.join(rng.sample(_TOXIC_WORDS, 2 * (seed % 5 == 0)))}"
        for seed in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 5 == 0)) for seed in range(200)], _LABELS_SCHEMA
    )
    return samples.documents(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_detects_toxic_words_in_unseen_forms_and_at_end_of_long_text(spark, model):
    texts = [
        samples.generate_text(900, 60),
        f"{samples.generate_text(901, 60)} GROBNIKS, quaggled!",
        samples.generate_text(902, 20_000),
    ]
    texts.append(f"{texts[-1]} ZWÉRP grobnik")
    rows = records(
        score_toxicity(samples.documents(spark, enumerate(texts)), model).orderBy(
            "doc_id"
        )
    )
    assert [(row.n_hits, row.score >= 0.5) for row in rows] == [
        (0, False),
        (2, True),
        (0, False),
        (2, True),
    ]


def test_training_respects_max_bytes(training):
    assert train_toxicity(*training, max_bytes=10).dictionaries == (b"", b"")


def test_edge_cases_with_and_without_labels(spark, case, model):
    docs, texts = case
    for scorer in (
        model,
        train_toxicity(
            docs, spark.createDataFrame([(3, None), (None, 1)], _LABELS_SCHEMA)
        ),
    ):
        rows = records(score_toxicity(docs, scorer))
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        assert all(0 <= row.score < 0.5 for row in rows)


def test_job_meets_holdout_accuracy_and_recall_thresholds(spark, sample_dir):
    labels = dict(samples.read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = records(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.65
