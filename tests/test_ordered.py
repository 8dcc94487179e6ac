"""Check that blockwise numbering, running aggregates and folds match a sequential pass over each group."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.operators import folds, ordered
from kerbside.operators.cars import THINNING_RULE
from kerbside.plans import cars, cars_sql, overlaps, overlaps_sql, series, series_sql
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    positions_by_key = {
        1: rng.sample(range(-5000, 30_000), 900),
        2: [7],
        3: [4095, 4096, 8192, 10**12],
    }
    values = [
        (key, pos, rng.choice([None, *range(-9, 9)]))
        for key, positions in positions_by_key.items()
        for pos in positions
    ]
    return spark.createDataFrame(values, "key int, at bigint, value int")


@pytest.fixture
def tiny_batches(setting):
    """Reduce the Arrow batch size so that most groups span batch boundaries."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("by_counter", [True, False])
def test_running_aggregates_match_window_functions(rows, monkeypatch, keys, by_counter):
    monkeypatch.setattr(ordered, "SORTED_BLOCK_BITS", 3)
    aggregates = ("sum", "min", "max")
    block = ordered.counter_block("at", 6) if by_counter else None
    actual_df = ordered.with_running_aggregates(
        rows,
        keys,
        ["at", "key"],
        {agg: (agg, "value") for agg in aggregates},
        block,
        size="size",
    )
    window = Window.partitionBy(*keys)
    expected_cols = (
        getattr(F, agg)("value").over(window.orderBy("at", "key")).alias(agg)
        for agg in aggregates
    )
    assert_same_rows(
        actual_df.select(*rows.columns, *aggregates, "size"),
        rows.select("*", *expected_cols, F.count("*").over(window)),
    )


def test_lag_columns_match_window_lag_across_sparse_blocks(rows):
    window = Window.partitionBy("key").orderBy("at")
    actual_df = ordered.with_lag_columns(
        rows, ["key"], "at", "value", ["one", "two", "three"]
    )
    assert_same_rows(
        actual_df,
        rows.select(
            "*", *(F.lag("value", offset).over(window) for offset in (1, 2, 3))
        ),
    )


def test_generates_each_frame_exactly_once(spark):
    last_frames = [(1, 4096), (2, 4097), (3, 0), (4, None), (5, 1)]
    last_frames_df = spark.createDataFrame(
        last_frames, "video_id int, last_frame bigint"
    )
    expected = [
        (video_id, frame)
        for video_id, last in ((1, 4096), (2, 4097), (5, 1))
        for frame in range(1, last + 1)
    ]
    assert_same_rows(ordered.generate_frames(last_frames_df), expected)


def test_fold_depending_on_full_history_converges_in_few_passes(rows, tiny_batches):
    def compute_checksums(state, values):
        sums = [
            (state := ((state or 0) * 31 + value) % 1_000_003,) for (value,) in values
        ]
        return state, sums

    filled_df = rows.fillna(1)
    fold = folds.BlockFold(
        folds.FoldRule(["value"], {"sum": pa.int64()}, compute_checksums),
        ["key"],
        ["at"],
        bits=7,
        run_up=16,
    )
    expected = []
    for key in (1, 2, 3):
        series_rows = sorted(
            map(tuple, filled_df.filter(F.col("key") == key).collect())
        )
        _, checksums = compute_checksums(None, [row[2:] for row in series_rows])
        expected += [row + checksum for row, checksum in zip(series_rows, checksums)]
    assert_same_rows(fold.run(filled_df).select("key", "at", "value", "sum"), expected)

    speculative_df = fold.guess(filled_df)
    assert fold.seams(speculative_df).count() > 256
    assert (
        len(
            list(
                fold.repairs(fold.seams(speculative_df), lambda blocks: speculative_df)
            )
        )
        <= 7
    )


def test_parked_car_trace_is_repaired_in_one_pass(spark):
    rng = random.Random(1)
    centres = [
        (1, frame, min(30 * frame, 150) + rng.randint(0, 1), 40)
        for frame in range(3000)
    ]
    fold = folds.BlockFold(THINNING_RULE, ["car_id"], ["frame"], bits=4, run_up=4)
    speculative_df = fold.guess(
        spark.createDataFrame(centres, "car_id int, frame bigint, x int, y int")
    )
    (repair,) = fold.repairs(fold.seams(speculative_df), lambda blocks: speculative_df)
    assert_same_rows(
        repair.applied_to(speculative_df).filter("kept").select("frame"),
        [(frame,) for frame in range(6)],
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (cars.car_traces, cars_sql.CAR_TRACES),
        (cars.car_exit_reasons, cars_sql.CAR_EXIT_REASONS),
        (overlaps.nearest_vehicle, overlaps_sql.NEAREST_VEHICLE),
        (series.metric_smoothing, series_sql.METRIC_SMOOTHING),
    ],
    ids=["traces", "exits", "velocities", "metrics"],
)
def test_series_split_into_blocks_match_reference_sql(
    spark, awkward_dir, monkeypatch, tiny_batches, job, statement
):
    monkeypatch.setattr(folds, "SERIES_BLOCK_BITS", 4)
    monkeypatch.setattr(folds, "SERIES_RUN_UP", 4)
    assert_same_rows(job(spark, awkward_dir), run_duckdb_query(awkward_dir, statement))
