"""Elo ratings and rankings from pairwise image comparisons, modelled as games.

Each game has `image_id`, `partner_id`, the round `pass_no`, and `wins`, a per-class array of whether the image won.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.ordered import number_rows
from kerbside.operators.preferences import verdicts
from kerbside.sources.annotations import OVERLAP_CLASSES
from kerbside.workspace import materialize_to_parquet

# Elo parameters: the initial rating, the K-factor, and the rating difference that gives 10:1 odds.
START_RATING = 1500.0
MAX_CHANGE = 32.0
TENFOLD_LEAD = 400.0


def rating_change(rating, opponent_rating, outcome):
    """Return the Elo update for one game. `outcome` is 1 for a win and 0 for a loss. Accepts columns or arrays."""
    return MAX_CHANGE * (
        outcome - 1 / (1 + 10.0 ** ((opponent_rating - rating) / TENFOLD_LEAD))
    )


def comparisons_to_games(comparisons: DataFrame) -> DataFrame:
    """Convert scored comparisons of two different images into deduplicated games. The partner wins ties."""
    valid_df = comparisons.filter(
        F.col("scores").isNotNull() & (F.col("partner_id") != F.col("image_id"))
    )
    wins = verdicts(lambda image_score, partner_score: image_score > partner_score)
    return valid_df.select(
        "image_id", "partner_id", "pass_no", wins.alias("wins")
    ).distinct()


def _compute_rating_deltas(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Return one row per game and player, with the per-class rating deltas in `gains`."""

    def compute_delta(won: Column, class_no: Column) -> Column:
        rating, opponent_rating = (
            F.coalesce(F.get(side, class_no), F.lit(0.0)) for side in ("own", "other")
        )
        return rating_change(rating, opponent_rating, won.cast("int"))

    for side, join_key in (("own", "image_id"), ("other", "partner_id")):
        games = games.join(
            standings.select(
                F.col("player").alias(join_key), F.col("gains").alias(side)
            ),
            join_key,
            "left",
        )
    deltas_df = games.select(
        "image_id", "partner_id", F.transform("wins", compute_delta).alias("gains")
    )
    player_deltas = F.array(
        F.struct(F.col("image_id").alias("player"), "gains"),
        F.struct(
            F.col("partner_id").alias("player"),
            F.transform("gains", lambda delta: -delta).alias("gains"),
        ),
    )
    return deltas_df.select(F.inline(player_deltas), F.lit(1).alias("games"))


def compute_ratings(games: DataFrame) -> DataFrame:
    """Compute each player's per-class `ratings` and number of `games` after all rounds.

    All games in a round use the ratings from the start of that round, so each round takes two joins and one aggregation.
    """
    games = materialize_to_parquet(games.sortWithinPartitions("pass_no"))
    total_deltas = F.array(
        *(F.sum(F.col("gains")[class_no]) for class_no in range(OVERLAP_CLASSES))
    )
    standings = games.sparkSession.createDataFrame(
        [], "player bigint, gains array<double>, games bigint"
    ).limit(0)
    for (pass_no,) in sorted(games.select("pass_no").distinct().collect()):
        combined_df = standings.unionByName(
            _compute_rating_deltas(games.filter(F.col("pass_no") == pass_no), standings)
        )
        standings = materialize_to_parquet(
            combined_df.groupBy("player").agg(
                total_deltas.alias("gains"), F.sum("games").alias("games")
            )
        )
    ratings = F.transform("gains", lambda delta: START_RATING + delta)
    return standings.select(
        F.col("player").alias("image_id"), ratings.alias("ratings"), "games"
    )


def rank_by_wins(games: DataFrame, class_no: int) -> DataFrame:
    """Rank the players for one class by most wins, then fewest games, then lowest ID."""
    player_games = games.select(
        F.posexplode(F.array("image_id", "partner_id")).alias("side", "image_id"),
        "wins",
    )
    won = F.col("wins")[class_no] == (F.col("side") == 0)
    player_stats = player_games.groupBy("image_id").agg(
        F.count("*").alias("games"), F.count_if(won).alias("wins")
    )
    return number_rows(
        player_stats, [], [F.desc("wins"), "games", "image_id"], "rank_no"
    )
