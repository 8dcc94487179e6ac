"""A rating-based tournament that selects the best crops of each class.

Opening rounds pair all players at random and update the ratings of every class. The top half of each class then
advances: players are ranked, permuted within ten sections and paired with their neighbours. In the early rounds,
the bottom 10% are eliminated after each round. The stronger player wins a game, with ties going to the lower ID.

Every class is partitioned across all blocks, and a round takes two shuffles with no count action in between:

1. Each block plays its assigned games. It also replays a sample of all games that is replicated to every block,
   so all blocks derive the same range partition boundaries for the new ranking. It routes each player to the block
   for its range, and sends each block the number of players routed to preceding ranges.
2. Each block sorts its range and adds those offsets to get exact ranks. Pairing slots are computed from the ranks.

Classes are independent, so a large block is split by class across several tasks.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import draws
from kerbside.functions.numbers import int_divide
from kerbside.operators.ordered import number_rows
from kerbside.operators.ratings import START_RATING, rating_change, compute_ratings
from kerbside.sources.annotations import OVERLAP_CLASSES
from kerbside.workspace import materialize_to_parquet

OPENING_ROUNDS = 4
CLASS_ROUNDS = 100
SHRINKING_ROUNDS = 20
SECTIONS = 10

# Target players per class in a block, minimum block count, and target games per block in the replicated sample.
BLOCK_PLAYERS = 100_000
MIN_BLOCKS = 2
SAMPLE_TABLES = 16
ROUNDS_PER_SNAPSHOT = 5

# Target players per task. A task processes as many of its block's classes as fit, and at least one.
TASK_PLAYERS = 100_000

_SWAP_PASSES = 24
_PRIME = 2**31 - 1

# Row types. A _COUNT row uses `place` to store the number of players routed to preceding blocks.
_PLAYING, _RETIRED, _SAMPLED, _COUNT = range(4)
_ROW = np.dtype(
    [
        (name, np.int64)
        for name in ("block", "kind", "place", "class_no", "image_id", "games")
    ]
    + [(name, np.float64) for name in ("strength", "rating")]
)
_SCHEMA = ", ".join(
    f"{name} {'double' if _ROW[name] == np.float64 else 'bigint'}"
    for name in _ROW.names
)


class Round(NamedTuple):
    """A round's number, its player count and the number of players who advance."""

    number: int
    players: int
    survivors: int


def schedule_rounds(n_players: int, rounds: int = CLASS_ROUNDS) -> list[Round]:
    """Return the per-class round schedule for a tournament of `n_players`."""
    schedule, n_active = [], n_players // 2
    for round_no in range(1, rounds + 1):
        n_advancing = (
            n_active * 9 // 10 // 2 * 2 if round_no <= SHRINKING_ROUNDS else n_active
        )
        schedule.append(Round(round_no, n_active, n_advancing))
        n_active = n_advancing
    return schedule


def _hash_keys(*keys: np.ndarray | int) -> np.ndarray:
    """Compute a deterministic, element-wise hash of the integer keys."""
    acc = 0
    for key in (*keys, 1):
        acc = (acc + key % _PRIME * 48_271 + 1_234_567_891) % _PRIME
        acc = acc * acc % _PRIME
    return acc


def permute_ranks(
    ranks: np.ndarray, class_nos: np.ndarray, current: Round, seed: int
) -> np.ndarray:
    """Permute ranks within each section into pairing slots. The swap-or-not shuffle maps each rank independently."""
    sections = ((ranks + 1) * SECTIONS - 1) // max(current.players, 1)
    section_start = current.players * sections // SECTIONS
    section_size = current.players * (sections + 1) // SECTIONS - section_start
    offset = ranks - section_start
    for pass_no in range(_SWAP_PASSES):
        key = _hash_keys(seed, current.number, pass_no, class_nos * SECTIONS + sections)
        partner = (key - offset) % section_size
        offset = np.where(
            _hash_keys(key, np.maximum(offset, partner)) % 2, partner, offset
        )
    return section_start + offset


def _sort_by_rating(rows: np.ndarray) -> np.ndarray:
    return rows[
        np.lexsort((rows["kind"], rows["image_id"], -rows["rating"], rows["class_no"]))
    ]


def _rank_within_class(class_nos: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """For each row, count the preceding rows of its class where `mask` is set. Rows must be sorted by class."""
    prefix_sum = np.cumsum(mask) - mask
    return prefix_sum - prefix_sum[np.searchsorted(class_nos, class_nos)]


def _seat(current: Round, n_blocks: int, seed: int, ranked: np.ndarray) -> np.ndarray:
    """Eliminate players past the rank cutoff, pair the rest, and replicate sampled pairs to all blocks."""
    eliminated = ranked[ranked["place"] >= current.players]
    active = ranked[ranked["place"] < current.players]
    eliminated["kind"] = _RETIRED
    active["place"] = permute_ranks(active["place"], active["class_no"], current, seed)
    pair_ids = active["place"] // 2
    active["block"] = pair_ids % n_blocks
    sampled = np.repeat(
        active[
            pair_ids % max(current.players // (2 * SAMPLE_TABLES * n_blocks), 1) == 0
        ],
        n_blocks,
    )
    sampled["kind"], sampled["block"] = _SAMPLED, np.arange(len(sampled)) % n_blocks
    return np.concatenate([eliminated, active, sampled])


def _rank(rows: np.ndarray) -> np.ndarray:
    counts = rows[rows["kind"] == _COUNT]
    active = _sort_by_rating(rows[rows["kind"] == _PLAYING])
    offsets = np.bincount(counts["class_no"], counts["place"], OVERLAP_CLASSES).astype(
        np.int64
    )
    active["place"] = offsets[active["class_no"]] + _rank_within_class(
        active["class_no"], np.ones(len(active), int)
    )
    return active


def _duel(n_blocks: int, rows: np.ndarray) -> np.ndarray:
    """Play each pair's game, range-partition players by their new rating, and emit counts for the rank offsets."""
    rows["place"] //= 2
    rows = rows[
        np.lexsort(
            (
                rows["image_id"],
                -rows["strength"],
                rows["place"],
                rows["class_no"],
                rows["kind"],
            )
        )
    ]
    pair_keys = rows[["kind", "class_no", "place"]]
    winners = np.flatnonzero(pair_keys[1:] == pair_keys[:-1])
    # Round to a multiple of 2 ** -30 so that equivalent game histories give exactly equal ratings.
    delta = (
        np.round(
            rating_change(rows["rating"][winners], rows["rating"][winners + 1], 1)
            * 2**30
        )
        / 2**30
    )
    for indices, sign in ((winners, 1), (winners + 1, -1)):
        rows["rating"][indices] += sign * delta
        rows["games"][indices] += 1

    rows = _sort_by_rating(rows)
    is_sampled = rows["kind"] == _SAMPLED
    sample_sizes = np.bincount(rows["class_no"][is_sampled], minlength=OVERLAP_CLASSES)
    rows["block"] = (
        _rank_within_class(rows["class_no"], is_sampled)
        * n_blocks
        // (sample_sizes[rows["class_no"]] + 1)
    )
    active = rows[~is_sampled]

    counts = np.zeros((OVERLAP_CLASSES, n_blocks), _ROW)
    sizes = np.bincount(
        active["class_no"] * n_blocks + active["block"], minlength=counts.size
    ).reshape(counts.shape)
    counts["class_no"], counts["block"] = np.indices(counts.shape)
    counts["kind"], counts["place"] = _COUNT, sizes.cumsum(axis=1) - sizes
    return np.concatenate([active, counts[counts["place"] > 0]])


def _to_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [batch[name].to_numpy() for name in _ROW.names], _ROW
    ).view(np.ndarray)


def _to_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(rows[name]) for name in _ROW.names}
    )


def _map_batches(
    rows: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a row-wise function to each Arrow batch without a shuffle."""
    return rows.mapInArrow(
        lambda batches: (_to_batch(func(_to_rows(batch))) for batch in batches), _SCHEMA
    )


def _map_blocks(
    rows: DataFrame,
    n_blocks: int,
    n_players: int,
    func: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Repartition by block and class, and apply `func` to each partition. Eliminated rows pass through unchanged."""

    def process_partition(batches):
        buffered = []
        for batch_rows in map(_to_rows, batches):
            is_eliminated = batch_rows["kind"] == _RETIRED
            buffered.append(batch_rows[~is_eliminated])
            if is_eliminated.any():
                yield _to_batch(batch_rows[is_eliminated])
        if buffered:
            yield _to_batch(func(np.concatenate(buffered)))

    tasks_per_block = math.ceil(
        OVERLAP_CLASSES / max(TASK_PLAYERS * n_blocks // n_players, 1)
    )
    task_id = F.col("block") * tasks_per_block + F.col("class_no") % tasks_per_block
    return rows.repartitionById(
        n_blocks * tasks_per_block, task_id.cast("int")
    ).mapInArrow(process_partition, _SCHEMA)


def _build_opening_games(players: DataFrame, seed: int) -> DataFrame:
    entries = players.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(1), F.lit(OPENING_ROUNDS)))
    )
    with_random_key = entries.withColumn(
        "ticket", draws.ticket(seed, "opening", "pass_no", "image_id")
    )
    shuffled = number_rows(
        with_random_key, ["pass_no"], ["ticket", "image_id"], "seat", start=0
    )
    player = F.struct("image_id", "strengths")
    pair_id = int_divide(F.col("seat"), 2)
    pairs = shuffled.groupBy("pass_no", pair_id).agg(
        F.min(player).alias("a"), F.max(player).alias("b")
    )
    return pairs.filter(F.col("a.image_id") != F.col("b.image_id")).select(
        "a.image_id",
        F.col("b.image_id").alias("partner_id"),
        "pass_no",
        F.zip_with("a.strengths", "b.strengths", lambda a, b: a >= b).alias("wins"),
    )


def _rank_after_opening(players: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Return one row per player and class, with the rank after the opening rounds in `place`."""
    joined = players.join(
        compute_ratings(_build_opening_games(players, seed)), "image_id", "left"
    )
    per_class = joined.select(
        "*", F.posexplode("strengths").alias("class_no", "strength")
    )
    rated = per_class.withColumn("rating", F.get("ratings", "class_no")).fillna(
        {"rating": START_RATING, "games": 0}
    )
    ranked = number_rows(
        rated.drop("strengths", "ratings"),
        ["class_no"],
        [F.desc("rating"), "image_id"],
        "place",
        0,
    )
    with_blocks = ranked.withColumns(
        {"block": F.col("place") % n_blocks, "kind": F.lit(_PLAYING)}
    )
    return with_blocks.select(*_ROW.names)


def play_tournament(
    players: DataFrame,
    seed: int = draws.DEFAULT_SEED,
    rounds: int = CLASS_ROUNDS,
    block_players: int = BLOCK_PLAYERS,
) -> DataFrame:
    """Run the tournament and return the final `rating`, `games` count and `finalist` flag per player and class.

    `players` must have `image_id` and `strengths`, and is scanned several times. `block_players` only controls
    partitioning and never changes the result.
    """
    players = players.select("image_id", "strengths")
    n_players = players.count()
    n_blocks = max(math.ceil(n_players / 2 / block_players), MIN_BLOCKS)
    # Schedule one extra round, paired but never played, to apply the final round's eliminations.
    first, *rest = schedule_rounds(n_players, rounds + 1)
    state = _map_batches(
        _rank_after_opening(players, n_blocks, seed),
        partial(_seat, first, n_blocks, seed),
    )

    eliminated_dfs = []
    transitions = [
        (current, upcoming)
        for current, upcoming in itertools.pairwise([first, *rest])
        if current.players
    ]
    for snapshot_rounds in itertools.batched(transitions, ROUNDS_PER_SNAPSHOT):
        for current, upcoming in snapshot_rounds:
            pair_fn = partial(_seat, upcoming, n_blocks, seed)
            played = _map_blocks(
                state, n_blocks, current.players, partial(_duel, n_blocks)
            )
            state = _map_blocks(
                played,
                n_blocks,
                current.players,
                lambda rows, pair_fn=pair_fn: pair_fn(_rank(rows)),
            )
        snapshot = materialize_to_parquet(state)
        eliminated_dfs.append(snapshot.filter(F.col("kind") == _RETIRED))
        state = snapshot.filter(F.col("kind") != _RETIRED)

    all_players = reduce(
        DataFrame.union, eliminated_dfs, state.filter(F.col("kind") != _SAMPLED)
    )
    is_finalist = (F.col("kind") == _PLAYING).alias("finalist")
    return all_players.select(
        "image_id", F.col("class_no").cast("int"), "rating", "games", is_finalist
    )
