"""Array expressions for score and feature vectors. Indices are zero-based."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SMOOTHING = 0.1
MIN_RANGE = 1e-9


def typed_literal(value: list | dict, ddl: str) -> Column:
    """Build a nested literal of the given DDL type in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element re-evaluation in higher-order functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def to_double_array(values: Column | str) -> Column:
    """Cast a float vector to `array<double>`, since all arithmetic uses double precision."""
    return (F.col(values) if isinstance(values, str) else values).cast("array<double>")


def take_while(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the items before the first one for which `predicate` is false."""

    def take_prefix(arr: Column) -> Column:
        mask = F.array_append(F.transform(arr, lambda item: predicate(item)), False)
        return F.slice(arr, 1, (F.array_position(mask, False) - 1).cast("int"))

    return bind(items, take_prefix)


def split_before(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Split an array into consecutive chunks, starting a new one at each item that satisfies `predicate`."""

    def split_at(starts: Column) -> Column:
        def slice_chunk(start: Column, chunk_index: Column) -> Column:
            return F.slice(
                items,
                start + 1,
                F.coalesce(F.get(starts, chunk_index + 1), F.size(items)) - start,
            )

        return F.transform(starts, slice_chunk)

    boundaries = F.transform(
        items, lambda item, i: F.when((i == 0) | predicate(item), i)
    )
    return bind(F.array_compact(boundaries), split_at)


def argmax(values: Column) -> Column:
    """Return the index of the maximum value, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def top_k_indices(values: Column, k: int) -> Column:
    """Return the top `k` indices by descending value, breaking ties by lowest index and padding with -1."""
    ranked = F.sort_array(
        F.transform(values, lambda value, i: F.struct(-value, i.alias("at")))
    )
    return F.slice(F.concat(ranked["at"], F.array_repeat(F.lit(-1), k)), 1, k)


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Apply `term` to each value and sum the results."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term(value))


def mean(values: Column) -> Column:
    """Return the mean of the values, or null for an empty array."""
    return F.try_divide(total(values), F.size(values))


def variance(values: Column) -> Column:
    """Return the population variance of the values."""
    sum_of_squares = bind(
        mean(values), lambda avg: total(values, lambda v: (v - avg) * (v - avg))
    )
    return F.try_divide(sum_of_squares, F.size(values))


def norm(values: Column) -> Column:
    """Return the Euclidean (L2) norm of the vector."""
    return F.sqrt(total(values, lambda value: value * value))


def rms(values: Column) -> Column:
    """Return the root mean square of the values."""
    return F.sqrt(
        F.try_divide(total(values, lambda value: value * value), F.size(values))
    )


def shift_and_scale(values: Column, offset: Column, scale: Column) -> Column:
    """Compute (value - offset) / scale for each value."""
    params = F.struct(offset.alias("origin"), scale.alias("unit"))
    return bind(
        params,
        lambda bound: F.transform(
            values, lambda v: (v - bound["origin"]) / bound["unit"]
        ),
    )


def standardise(values: Column) -> Column:
    """Standardise the vector to zero mean and unit variance, or return null if it is constant."""
    has_variance = F.array_max(values) > F.array_min(values)
    return F.when(
        has_variance, shift_and_scale(values, mean(values), F.sqrt(variance(values)))
    )


def unit_range(values: Column) -> Column:
    """Min-max scale the vector to [0, 1], leaving near-constant vectors unchanged."""
    min_value = F.array_min(values)
    value_range = F.array_max(values) - min_value
    return F.when(value_range < MIN_RANGE, values).otherwise(
        shift_and_scale(values, min_value, value_range)
    )


def chunks(values: Column, num_chunks: int) -> Column:
    """Split the vector into `num_chunks` consecutive chunks of equal size."""
    chunk_size = (F.size(values) / num_chunks).cast("int")
    return F.transform(
        positions(num_chunks), lambda i: F.slice(values, i * chunk_size + 1, chunk_size)
    )


def min_max_scale_per_channel(pixels: Column, num_channels: int) -> Column:
    """Apply `unit_range` to each channel of a flattened, channel-first image."""
    return F.flatten(F.transform(chunks(pixels, num_channels), unit_range))


def distance(left: Column, right: Column, stride: int = 1) -> Column:
    """Return the Euclidean distance between two vectors over indices 0, `stride`, 2 * `stride` and so on."""
    differences = F.zip_with(left, right, lambda a, b: a - b)
    return norm(
        differences
        if stride == 1
        else F.filter(differences, lambda _, i: i % stride == 0)
    )


def positions(count: int) -> Column:
    """Return an array of the indices from 0 to `count` - 1."""
    return F.sequence(F.lit(0), F.lit(count - 1))


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode `index`. A null or out-of-range index yields all zeros."""
    return multi_hot(F.array(index), size)


def multi_hot(indices: Column, size: int) -> Column:
    """Return a multi-hot vector with 1 at each of the `indices` and 0 elsewhere."""

    def encode(active_indices: Column) -> Column:
        return F.transform(
            positions(size),
            lambda i: F.when(F.array_contains(active_indices, i), 1).otherwise(0),
        )

    return bind(indices, encode)


def smooth_labels(labels: Column, smoothing: float = LABEL_SMOOTHING) -> Column:
    """Apply label smoothing, spreading a `smoothing` fraction of the weight uniformly over all classes."""
    return bind(
        labels,
        lambda bound: F.transform(
            bound, lambda y: smoothing / F.size(bound) + (1 - smoothing) * y
        ),
    )


def search_cumulative_sum(weights: Column, target: Column) -> Column:
    """Return the first index at which the cumulative sum of the non-negative weights reaches `target`."""

    def accumulate(acc: Column, weight: Column) -> Column:
        cumsum = acc["sum"] + weight
        return F.struct(
            cumsum.alias("sum"), (acc["at"] + (cumsum < target).cast("int")).alias("at")
        )

    return F.aggregate(
        weights, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("at")), accumulate
    )["at"]


def smooth_l1(error: Column) -> Column:
    """Return the smooth L1 loss: error ** 2 if |error| < 1, otherwise 2 * |error| - 1."""
    return F.when(F.abs(error) < 1, error * error).otherwise(2 * F.abs(error) - 1)


def masked_squared_error(labels: Column, scores: Column) -> Column:
    """Return the sum of squared errors, skipping elements with a null label."""
    return total(
        F.zip_with(
            labels,
            scores,
            lambda y, score: F.coalesce((y - score) * (y - score), F.lit(0.0)),
        )
    )
