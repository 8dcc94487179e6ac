import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import queries
from kerbside.llm.corpus import read_labels
from kerbside.llm.logistic import fit_logistic, sigmoid
from kerbside.llm.quality import classify_quality, extract_url_levels, with_site_priors
from kerbside.operators import joins
from kerbside.sources.tables import read_table
from tests.llm import plain, samples
from tests.support import records

_LABELS_SCHEMA = "doc_id bigint, label int"


def test_fit_logistic_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 2))
    labels = (rng.random(len(features)) < sigmoid(features @ [1.0, -0.5] - 2)).astype(
        int
    )
    model = fit_logistic(features, labels)
    assert [*model.weights, model.intercept] == pytest.approx([1, -0.5, -2], abs=0.1)


def test_priors_shrink_to_parent_for_sparse_sites_but_not_large_sites(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    site_counts = {
        ("good", "news"): (95, 100),
        ("good", "forum"): (20, 50),
        ("good", "new"): (0, 1),
    }
    site_counts |= {
        ("bad", "shop"): (10, 100),
        ("bad", "new"): (1, 1),
        ("lone", "new"): (0, 1),
    }
    rows = [
        (*site, float(i < n_good))
        for site, (n_good, n_docs) in site_counts.items()
        for i in range(n_docs)
    ]
    scores_df = spark.createDataFrame(
        rows, "host string, path string, probability double"
    )
    priors = {
        (row.host, row.path): row.prior
        for row in records(with_site_priors(scores_df, ["host", "path"]))
    }
    assert priors["lone", "new"] == pytest.approx(126 / 253)
    assert priors["good", "new"] == pytest.approx(115 / 150, abs=0.02)
    assert priors["bad", "new"] == pytest.approx(0.1, abs=0.02)
    assert 0.4 < priors["good", "forum"] < 0.5 and priors["good", "news"] > 0.9


def test_ambiguous_text_is_classified_by_site_prior(spark):
    # Synthetic pages: prose on one host, all-caps text on the other, and on both a text with conflicting labels.
    texts = [samples.generate_text(seed, 60) for seed in range(40)] + [
        samples.generate_text(seed, 60).upper() for seed in range(40)
    ]
    texts += [
        f"{samples.generate_text(1, 40)} {samples.generate_text(2, 20).upper()}"
    ] * 42
    hosts = ["Good"] * 40 + ["bad"] * 40 + ["mixed"] * 40 + ["good", "bad"]
    docs_df = samples.documents(
        spark,
        enumerate(texts),
        url=[f"https://{host}.example/en/page" for host in hosts],
    )
    labels_df = spark.createDataFrame(
        list(enumerate([1] * 40 + [0] * 40 + [0, 1] * 20)), _LABELS_SCHEMA
    )
    rows = {
        row.doc_id: row
        for row in records(
            classify_quality(docs_df, labels_df, extract_url_levels(F.col("url")))
        )
    }
    assert rows[120].text_score == rows[121].text_score
    assert rows[120].kept and not rows[121].kept


@pytest.mark.parametrize(
    "labels", [[], [(8, 1), (8, 1), (12, 1), (3, None), (None, 0), (777, 0)]]
)
def test_keeps_all_non_blank_edge_case_documents_without_negative_examples(
    spark, case, labels
):
    docs_df, texts = case
    rows = records(
        classify_quality(
            docs_df, spark.createDataFrame(labels, _LABELS_SCHEMA), ["source", "lang"]
        )
    )
    assert sorted((row.doc_id, row.kept) for row in rows) == sorted(
        (doc_id, bool(plain.words(texts[doc_id]))) for doc_id in texts
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(samples.read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    train_labels_df = read_labels(spark, sample_dir, "quality").filter("doc_id % 2 = 0")
    rows = records(
        classify_quality(
            read_table(spark, sample_dir, "documents"),
            train_labels_df,
            queries.SITE_LEVELS,
        )
    )
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id % 2 and row.doc_id in labels
            ]
        )
        > 0.98
    )
