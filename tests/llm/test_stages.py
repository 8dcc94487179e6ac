import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain, samples
from tests.support import records

_BENCHMARK_ITEM = samples.generate_text(500, 14)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    # Synthetic documents: prose, all-caps text, exact and near duplicates, a benchmark passage, and a fake password.
    texts = [samples.generate_text(seed, 120) for seed in range(30)]
    texts += [
        samples.generate_text(seed, 120).upper().replace(" ", "!! ")
        for seed in range(30, 40)
    ]
    texts += [
        texts[0],
        samples.apply_random_edits(texts[1], 1, 1),
        f"{samples.generate_text(42, 120)} {_BENCHMARK_ITEM}",
    ]
    texts += [f"{samples.generate_text(43, 120)} password: made.up", None]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["xx"] * len(texts),
            "source": ["web"] * len(texts),
            "n_chars": [len(text or "") for text in texts],
        },
        "labels": {"doc_id": range(10, 38), "quality": [1] * 20 + [0] * 8},
        "benchmark": {"item_id": [1], "text": [_BENCHMARK_ITEM]},
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path):
    pieces = records(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))
    stage_outputs = [
        pq.read_table(tmp_path / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in stage_outputs
    )
    expected_extra_ids = [[40, 41, 42, 43], [42, 43], [43], [43]]
    assert [table["doc_id"].to_pylist() for table in stage_outputs] == [
        [*range(30), *ids] for ids in expected_extra_ids
    ]

    final_rows = records(stage_outputs[-1])
    assert final_rows[-1].text == f"{samples.generate_text(43, 120)} [REDACTED]"
    assert all(row.n_chars == len(row.text) for row in final_rows)
    packed_tokens = {
        piece.doc_id: np.frombuffer(piece.token_ids, "<u4").tolist() for piece in pieces
    }
    assert packed_tokens == {
        row.doc_id: [*plain.token_ids(row.text), 1] for row in final_rows
    }


@pytest.mark.parametrize(
    "stage",
    dict(corpus_pipeline.STAGES[:-1]).values(),
    ids=lambda stage: stage.__name__,
)
def test_stage_preserves_columns_on_edge_cases(spark, case, corpus_dir, stage):
    docs_df, texts = case
    result = stage(spark, docs_df, corpus_dir).toArrow()
    ids = result["doc_id"].to_pylist()
    assert result.column_names == docs_df.columns
    assert (
        len(ids) == len(set(ids))
        and set(ids) <= set(texts)
        and bool(ids) == bool(texts)
    )
