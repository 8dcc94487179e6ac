from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.packing import best_fit, pack_sequences
from tests.llm import plain, samples
from tests.support import assert_same_rows, grouped, records


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_minimizes_remaining_capacity(problem):
    capacity, lengths = problem
    sequence_lengths = defaultdict(int)
    for length, (sequence_id, offset) in zip(lengths, best_fit(lengths, capacity)):
        assert offset == max(
            (used for used in sequence_lengths.values() if used + length <= capacity),
            default=0,
        )
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length


def test_packs_edge_case_documents_across_multiple_pools(case, tokenizer_path):
    docs_df, texts = case
    doc_chunks = defaultdict(dict)
    sequences = records(
        pack_sequences(
            docs_df,
            tokenizer_path,
            end_id=70_000,
            capacity=100,
            pad_id=9,
            pool_bytes=50_000,
        )
    )
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece["offset"] == offset and piece["start"] % 100 == 0
            doc_chunks[piece["doc_id"]][piece["start"]] = ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset == sequence.n_tokens
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [9] * (100 - offset))
    actual = {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in doc_chunks.items()
    }
    assert actual == {
        doc_id: [*plain.token_ids(text), 70_000] for doc_id, text in texts.items()
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer_path):
    docs_df = samples.documents(spark, {1: "a b c d e f g", 2: "a b c d e f"})
    sequences = records(pack_sequences(docs_df, tokenizer_path, end_id=1, capacity=10))
    assert sorted(
        (sequence.n_tokens, len(sequence.token_ids) // 4) for sequence in sequences
    ) == [(7, 10), (8, 8)]


def test_tie_breaking_is_independent_of_row_order(spark, tokenizer_path):
    rows = [(doc_id, "a " * (doc_id % 5)) for doc_id in range(60)]
    forward_df, reversed_df = (
        pack_sequences(samples.documents(spark, data), tokenizer_path, 1, 8)
        for data in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_packs_sample_data_with_high_utilization(spark, sample_dir, sample_texts):
    pieces = records(queries.packed_pieces(spark, sample_dir))
    pieces_by_doc = grouped(sorted(pieces, key=lambda piece: piece.start), "doc_id")
    assert pieces_by_doc.keys() == sample_texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = [*plain.token_ids(sample_texts[doc_id]), 1]
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected = [
            (start, len(chunk), plain.checksum(chunk), len(ids))
            for start, chunk in chunks
        ]
        assert [
            (piece.start, piece.length, piece.ids_crc32, piece.doc_tokens)
            for piece in doc_pieces
        ] == expected
    sequence_lengths = [
        sum(piece.length for piece in group)
        for group in grouped(pieces, "sequence_id").values()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
