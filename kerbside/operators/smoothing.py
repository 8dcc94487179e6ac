"""Smoothing of score and metric time series, and score-based alerting."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import argmax, to_double_array
from kerbside.operators.folds import FoldRule, fold_series, make_vectorised_rule
from kerbside.operators.ordered import FRAME, with_lag_columns

# Exponential moving average (EMA) weights as (previous average weight, new value weight).
METRIC_WEIGHTS = {"smooth_90": (0.9, 0.1), "smooth_95": (0.95, 0.05)}
ALARM_WEIGHTS = {"alarm": (0.8, 0.2)}

# Incident score weight per scene class, and the exclusive lower bounds of alarm levels 1 and 2.
INCIDENT_WEIGHTS = {1: 0.6, 2: 1.0}
ALARM_LEVELS = (0.57, 0.97)
WATCH_SCORE_THRESHOLD = 0.01


def make_ema_rule(
    column: str, weights: Mapping[str, tuple[float, float]], start: float | None = None
) -> FoldRule:
    """Build a rule computing one EMA of `column` per weight pair, initialised to `start` or else the first value."""

    def update(*args):
        *emas, value = args
        emas = [
            decay * ema + alpha * value
            for ema, (decay, alpha) in zip(emas, weights.values())
        ]
        return emas, emas

    def initialise(value):
        return (
            ([value] * len(weights),) * 2
            if start is None
            else update(*[start] * len(weights), value)
        )

    return make_vectorised_rule(
        (column,), dict.fromkeys(weights, pa.float64()), initialise, update
    )


ALARM_RULE = make_ema_rule("raw_score", ALARM_WEIGHTS, start=0.0)


def smooth_metrics(
    events: DataFrame, weights: Mapping[str, tuple[float, float]] = METRIC_WEIGHTS
) -> DataFrame:
    """Compute EMAs over each user's deduplicated, finite values in time order, numbered by `step_no`."""
    is_valid = (
        F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & (F.abs("value") < float("inf"))
    )
    series = events.filter(is_valid).select(
        "user_id", "ts", "event_id", "value", F.lit(True).alias("counts")
    )
    rule = make_ema_rule("value", weights)
    measures = {"step_no": ("sum", "counts")}
    smoothed = fold_series(
        series, ["user_id"], ["ts", "event_id", "value"], rule, measures=measures
    )
    return smoothed.select("user_id", "step_no", "event_id", *weights)


def average_scores(frame_scores: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute a trailing moving average over each video's scored frames, treating missing history as 0."""
    scored = (
        frame_scores.filter(F.col("scores").isNotNull())
        .select(*FRAME, "scores")
        .dropDuplicates(FRAME)
    )
    lag_columns = [f"earlier_{offset}" for offset in range(1, window_size)]

    def average(score: Column, class_index: Column) -> Column:
        lagged_scores = (
            F.coalesce(F.get(name, class_index).cast("double"), F.lit(0.0))
            for name in lag_columns
        )
        return sum(lagged_scores, score) / window_size

    lagged = with_lag_columns(scored, ["video_id"], "frame", "scores", lag_columns)
    averaged = lagged.select(
        *FRAME, F.transform(to_double_array("scores"), average).alias("smoothed")
    )
    return averaged.withColumn("best_class", argmax(F.col("smoothed")))


def compute_incident_scores(frame_scores: DataFrame) -> DataFrame:
    """Compute the unsmoothed `raw_score` for each scored row. Supports streaming DataFrames."""
    raw_score = sum(
        weight * F.col("scores")[index].cast("double")
        for index, weight in INCIDENT_WEIGHTS.items()
    )
    return frame_scores.filter(F.col("scores").isNotNull()).select(
        *FRAME, raw_score.alias("raw_score")
    )


def with_alarm_level(alarms: DataFrame) -> DataFrame:
    """Add `alarm_level`, the number of thresholds that the smoothed `alarm` score exceeds."""
    return alarms.withColumn(
        "alarm_level",
        sum((F.col("alarm") > cutoff).cast("int") for cutoff in ALARM_LEVELS),
    )


def build_watch_alerts(
    frame_scores: DataFrame, class_names: Sequence[str], watchlist: Sequence[int]
) -> DataFrame:
    """Emit an alert for each row where a watched class exceeds the score threshold. Supports streaming DataFrames."""
    scores = {
        class_names[index]: F.col("scores")[index].cast("double")
        for index in sorted(set(watchlist))
    }
    names = F.array_compact(
        F.array(
            *(
                F.when(score > WATCH_SCORE_THRESHOLD, name)
                for name, score in scores.items()
            )
        )
    )
    top = F.array_max(F.array(*scores.values())).cast("double")
    alerts = frame_scores.select(
        *FRAME, names.cast("array<string>").alias("class_names"), top.alias("top_score")
    )
    return alerts.filter(F.col("top_score") > WATCH_SCORE_THRESHOLD)
