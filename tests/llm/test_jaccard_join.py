import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import jaccard_join, pigeonhole, queries, queries_sql, ragged
from kerbside.llm.components import connected_components
from kerbside.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from kerbside.operators import joins
from tests.llm import plain, samples
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
def test_every_similar_pair_shares_a_join_key(percent):
    rng = random.Random(percent)
    sets = []
    for size in (1, 2, 3, 4, 7, 8, 9, 16, 17, 30, 64, 70):
        for _ in range(40):
            base_tokens = rng.sample(range(size), rng.randint((size + 1) // 2, size))
            sets.append(
                {*base_tokens, *rng.sample(range(100, 130), rng.randint(0, size // 5))}
            )
    sizes = pa.array(map(len, sets), pa.int32())
    packed_hashes = [
        ragged.mix64(np.array(sorted(tokens))).tobytes() for tokens in sets
    ]
    table = pa.table(
        {
            "doc_id": range(len(sets)),
            "size": sizes,
            "shared": sizes,
            "core": packed_hashes,
        }
    )
    counts = Counter(
        zip(*(values.tolist() for values in pigeonhole.list_keys(percent, table)))
    )

    def get_key_counts(keys: np.ndarray) -> np.ndarray:
        return np.array(
            [[counts[key, kind] for kind in pigeonhole.KINDS] for key in keys.tolist()]
        )

    keys = defaultdict(set)
    for entry in pigeonhole.entries(percent, table, get_key_counts).to_pylist():
        keys[entry["doc_id"], entry["probing"]].add(entry["key"])
    for smaller, larger in itertools.combinations(
        sorted(range(len(sets)), key=lambda i: len(sets[i])), 2
    ):
        if 100 * len(sets[smaller] & sets[larger]) >= percent * len(
            sets[smaller] | sets[larger]
        ):
            assert keys[larger, True] & keys[smaller, False]


def test_allocate_quotas_prefers_shortest_posting_lists():
    set_ids = np.array([0, 0, 0, 1, 1])
    required_counts = np.array([3, 1])
    quotas = pigeonhole.allocate_quotas(
        set_ids, np.array([9, 0, 2, 5, 4]), np.array([0, 1, 7, 0, 0]), required_counts
    )
    assert quotas.tolist() == [0, 2, 1, 0, 1]


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 150) for leaf in range(100, 200)),
        (500, 500),
        (7, 8),
        (8, 7),
    ]
    expected_roots = plain.components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_same_rows(
        actual_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(30)]
    spans = {5: (0, 11), 3: (1, 12), 9: (2, 13), 20: (15, 25), 21: (16, 26)}
    texts = {
        doc_id: "\n".join(words[start:end]) for doc_id, (start, end) in spans.items()
    }
    expected = [(3, 7, 3), (5, 7, 3), (9, 7, 3), (20, 6, 20), (21, 6, 21)]
    assert_same_rows(find_near_duplicates(samples.documents(spark, texts)), expected)


def test_handles_large_groups_near_threshold_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard_join, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(jaccard_join, "SHARD_TOKENS", 2_000)
    monkeypatch.setattr(jaccard_join, "STRIP_ENTRIES", 16)
    passage = samples.generate_text(0, 50)
    texts = [
        samples.apply_random_edits(samples.generate_text(1, 90), seed, seed % 5)
        for seed in range(300)
    ]
    texts += [
        f"{passage} {samples.generate_text(100 + seed, 4 + seed % 14)}"
        for seed in range(100)
    ]
    texts += [
        samples.apply_random_edits(
            samples.generate_text(seed // 3, 5 + seed // 3), seed, seed % 3
        )
        for seed in range(6, 200)
    ]
    random.Random(2).shuffle(texts)
    texts_by_id = dict(enumerate(texts))
    assert_same_rows(
        find_near_duplicates(samples.documents(spark, texts_by_id)),
        plain.near_duplicates(texts_by_id),
    )


@pytest.mark.parametrize(("percent", "strip_entries"), [(75, 4), (50, 1024)])
def test_finds_all_pairs_regardless_of_posting_list_splits(
    spark, monkeypatch, percent, strip_entries
):
    monkeypatch.setattr(jaccard_join, "STRIP_ENTRIES", strip_entries)
    texts = {
        seed: samples.apply_random_edits(
            samples.generate_text(seed % 2, 60), seed, seed % 5
        )
        for seed in range(200)
    }
    expected_links, expected_members = plain.similar_pairs(texts, percent)
    actual = find_similar_pairs(samples.documents(spark, texts), percent)
    assert len(expected_links) > len(texts)
    assert_same_rows(actual.links, expected_links)
    assert_same_rows(actual.members, expected_members)


def test_find_similar_pairs_handles_edge_cases(case):
    docs_df, texts = case
    for actual, expected in zip(
        find_similar_pairs(docs_df), plain.similar_pairs(texts)
    ):
        assert_same_rows(actual, expected)


def test_find_near_duplicates_handles_edge_cases(case):
    docs_df, texts = case
    assert_same_rows(find_near_duplicates(docs_df), plain.near_duplicates(texts))


def test_near_duplicate_groups_match_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(groups_df, plain.near_duplicates(sample_texts))
    assert_same_rows(
        groups_df, run_duckdb_query(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    )
