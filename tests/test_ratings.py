"""Tests for Elo ratings and the tournament."""

import itertools

import numpy as np
import pytest

from kerbside.operators import ratings, tournament
from kerbside.operators.tournament import Round, play_tournament, permute_ranks
from kerbside.plans import pairs
from kerbside.sources.annotations import with_class_overlaps
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize
from tests import by_hand
from tests.support import (
    assert_same_rows,
    grouped,
    records,
    select,
    read_text_lines,
    write_tables,
)


def players(spark, data_dir):
    return materialize(
        with_class_overlaps(
            read_images(spark, data_dir, "pairs"),
            read_table(spark, data_dir, "raw_files"),
        )
    )


def test_ratings_match_sequential_reference(spark, data_dir):
    judge_scores_query = (
        "SELECT DISTINCT * FROM image_scores WHERE model_name = 'judge'"
    )
    games_query = f"{judge_scores_query} AND scores NOT NULL AND partner_id != image_id"
    assert_same_rows(
        pairs.elo_ratings(spark, data_dir),
        by_hand.compute_elo_ratings(select(data_dir, games_query)),
    )


def test_ratings_match_reference_for_long_game_series(spark, tmp_path):
    rng = np.random.default_rng(2)
    games = [
        {
            "image_id": 1,
            "partner_id": 2 + pass_no % 3,
            "pass_no": pass_no,
            "scores": rng.random(40).tolist(),
        }
        for pass_no in range(36)
    ]
    input_dir = write_tables(
        tmp_path, image_scores=[game | {"model_name": "judge"} for game in games]
    )
    assert_same_rows(
        pairs.elo_ratings(spark, input_dir),
        by_hand.compute_elo_ratings(select(input_dir, "FROM image_scores")),
    )


def test_tournament_invariants_hold(spark, data_dir, tmp_path):
    result = pairs.elo_tournament(spark, data_dir, str(tmp_path))
    players_by_id = {row.image_id: row for row in records(players(spark, data_dir))}
    field_size = len(players_by_id) // 2
    expected_games = 4 * (len(players_by_id) // 2 * 2)
    for round_no in range(100):
        expected_games += field_size // 2 * 2
        field_size = 2 * (int(0.9 * field_size) // 2) if round_no < 20 else field_size

    rows_by_class = grouped(records(result), "class_no")
    assert sorted(rows_by_class) == list(range(20))
    for class_no, rows in rows_by_class.items():
        assert sorted(row.image_id for row in rows) == sorted(players_by_id)
        assert np.mean([row.rating for row in rows]) == pytest.approx(1500, abs=1e-7)
        assert sum(row.games for row in rows) == expected_games
        finalists = sorted(
            (row for row in rows if row.finalist),
            key=lambda row: (-row.rating, row.image_id),
        )
        assert len(finalists) == field_size
        strongest = max(
            rows,
            key=lambda row: (
                players_by_id[row.image_id].strengths[class_no],
                -row.image_id,
            ),
        )
        assert strongest.rating > 1540
        expected_lines = [
            f"{players_by_id[row.image_id].image_path} {row.rating:f}"
            for row in finalists
        ]
        assert (
            read_text_lines(tmp_path / "finalists" / f"class_no={class_no}")
            == expected_lines
        )
    small_block_result = play_tournament(
        players(spark, data_dir), block_players=len(players_by_id) // 7
    )
    assert sorted(result.collect()) == sorted(small_block_result.collect())


def test_strong_players_become_finalists_and_strongest_is_unbeaten(spark, monkeypatch):
    # Score +1 per win and -1 per loss so that the number of losses can be derived from the rating.
    for module in (ratings, tournament):
        monkeypatch.setattr(
            module, "rating_change", lambda own, other, won: 2.0 * won - 1
        )
    strengths = np.random.default_rng(1).random((1001, 20))
    players_df = spark.createDataFrame(
        list(enumerate(strengths.tolist())), "image_id bigint, strengths array<double>"
    )
    finalists = records(
        play_tournament(players_df, block_players=200).filter("finalist")
    )
    assert np.mean([strengths[row.image_id, row.class_no] for row in finalists]) > 0.95
    unbeaten = {
        (row.class_no, row.image_id)
        for row in finalists
        if row.rating == 1500 + row.games
    }
    assert set(enumerate(strengths.argmax(axis=0).tolist())) <= unbeaten


def test_large_block_is_split_by_class_to_bound_task_size(spark, monkeypatch):
    def with_size_check(func):
        def wrapper(*args):
            assert len(args[-1]) <= 10_000
            return func(*args)

        return wrapper

    strengths = np.random.default_rng(3).random((6001, 20))
    players_df = spark.createDataFrame(
        list(enumerate(strengths.tolist())), "image_id bigint, strengths array<double>"
    )
    expected = (
        play_tournament(players_df, rounds=3).orderBy("image_id", "class_no").toArrow()
    )
    monkeypatch.setattr(tournament, "TASK_PLAYERS", 5000, raising=False)
    for name in ("_seat", "_duel", "_rank"):
        monkeypatch.setattr(
            tournament, name, with_size_check(getattr(tournament, name))
        )
    assert (
        play_tournament(players_df, rounds=3)
        .orderBy("image_id", "class_no")
        .toArrow()
        .equals(expected)
    )


@pytest.mark.parametrize("field", [1, 7, 10, 1234])
def test_ranks_are_permuted_within_deciles(field):
    ranks = np.arange(field)
    perm_a, perm_b = (
        permute_ranks(ranks, np.full(field, class_no), Round(3, field, field), seed=1)
        for class_no in (0, 1)
    )
    for start, stop in itertools.pairwise(field * decile // 10 for decile in range(11)):
        assert sorted(perm_a[start:stop]) == list(range(start, stop))
    assert (
        field < 100 or max(np.mean(perm_a == ranks), np.mean(perm_a == perm_b)) < 0.05
    )
