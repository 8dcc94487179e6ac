import numpy as np
import pytest

from kerbside.llm import queries, range_coder
from kerbside.llm.token_files import (
    Block,
    decode_block,
    encode_block,
    read_index,
    read_token_files,
    write_token_files,
)
from tests.llm import plain, samples
from tests.support import assert_same_rows


def _expected_token_layout(texts: dict[int, str]) -> list[tuple[int, int, list[int]]]:
    rows, start = [], 0
    for doc_id in sorted(texts):
        rows.append((doc_id, start, [*plain.token_ids(texts[doc_id]), 2]))
        start += len(rows[-1][2])
    return rows


@pytest.mark.parametrize("length", [1, 2, 511, 512, 513, 100_003])
@pytest.mark.parametrize("n_symbols", [1, 3, 200_000])
def test_range_coder_round_trip(length, n_symbols):
    ids = np.random.default_rng(length).integers(n_symbols, size=length).astype("<u4")
    assert np.array_equal(range_coder.decode(range_coder.encode(ids), length), ids)


def test_range_coder_uses_two_token_context():
    # Adjacent ids are pairwise independent, but every third id is determined by the sum of the previous two.
    pairs = np.random.default_rng(0).integers(32, size=(100_000, 2))
    ids = (
        np.column_stack([pairs[:, 0], 32 + pairs[:, 1], 64 + pairs.sum(axis=1) % 32])
        .ravel()
        .astype("<u4")
    )
    uncorrelated_ids = ids.copy()
    uncorrelated_ids[2::3] = np.roll(ids[2::3], 7)
    assert len(range_coder.encode(ids)) < 0.72 * len(
        range_coder.encode(uncorrelated_ids)
    )


@pytest.mark.parametrize("at", [0, 9, 13, 17, 25, -1])
def test_detects_corrupt_block(at):
    data = bytearray(
        encode_block(
            Block(np.array([5]), np.array([300]), np.arange(300, dtype="<u4") % 7)
        )
    )
    data[at] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(data))


def test_edge_cases_round_trip_with_small_blocks(spark, case, tokenizer_path, tmp_path):
    docs, texts = case
    write_token_files(docs, str(tmp_path), tokenizer_path, end_id=2, block_tokens=100)
    expected = [
        (doc_id, start, np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in _expected_token_layout(texts)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_path, end_id=2)


def test_block_can_be_read_independently(spark, tokenizer_path, tmp_path):
    texts = {doc_id: samples.generate_text(doc_id, 50) for doc_id in range(6)}
    write_token_files(
        samples.documents(spark, texts),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        block_tokens=1,
    )
    index_df = read_index(spark, str(tmp_path)).filter(
        "4 BETWEEN first_doc_id AND last_doc_id"
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path), index_df).drop("token_ids"),
        [_expected_token_layout(texts)[4][:2]],
    )


def test_job_stores_sample_in_under_ten_bits_per_token(
    spark, sample_dir, sample_texts, tmp_path
):
    expected = [
        (doc_id, start, len(ids), plain.checksum(ids))
        for doc_id, start, ids in _expected_token_layout(sample_texts)
    ]
    assert_same_rows(
        queries.token_file_contents(spark, sample_dir, str(tmp_path)), expected
    )
    stored_bits = 8 * sum(path.stat().st_size for path in tmp_path.glob("tokens/*.tok"))
    assert stored_bits < 10 * sum(row[2] for row in expected)
