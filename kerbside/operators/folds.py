"""Exact stateful folds over ordered series of any length.

Tracking, trace downsampling and truncated smoothing have no closed form, so window functions cannot express them.
Spark partitions and sorts the rows, and each task applies the rule to whole Arrow batches.

A long series is split into blocks that are folded speculatively in parallel. Each block estimates its entry
state by replaying a short warm-up (`run_up`) from the previous block. The estimate is then validated against
that block's actual exit state, and mismatched blocks are recomputed. The rules depend mostly on recent rows,
so mismatches are rare, and the result always equals that of a single sequential pass.

Some state is long-lived, such as a car that parks for hours. Propagating it block by block would make the
whole series sequential. Instead, the last verified state is used as a hint: all later blocks replay their
warm-ups from it in parallel, so each determines independently whether the car is still there.
"""

import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from kerbside.operators.joins import join_skewed_groups, broadcast_if_small
from kerbside.operators.ordered import (
    counter_block,
    get_first_per_group,
    number_rows,
    with_running_aggregates,
)
from kerbside.workspace import materialize, materialize_to_parquet, get_parallelism

SERIES_BLOCK_BITS = 16
SERIES_RUN_UP = 2048

# Only try a hint if at least this many blocks follow the mismatched block.
HINTED_BLOCKS = 4

# Vectorising across series is only worthwhile while at least this many are still active.
MIN_LOCKSTEP_SERIES = 12

# A block's boundary states, serialised as JSON.
SEAM_COLUMNS = ("entry_state", "exit_state")
NO_STATE = json.dumps(None)

_ACCUMULATE = {
    "sum": np.add.accumulate,
    "min": np.minimum.accumulate,
    "max": np.maximum.accumulate,
}


@dataclass(frozen=True)
class FoldRule:
    """The state transition logic for a fold over a series.

    `advance(state, rows)` takes consecutive rows, as tuples of the non-null `inputs`, and returns the new
    state and one tuple of `outputs` per row. A state is any JSON value, and None before the first row.
    `forget(state, position)` may prune state that is irrelevant from that position on, which reduces mismatches.
    `postpone(state, distance)` shifts a state forward by that many positions, for use as a hint there.
    `advance_all(columns, starts)`, if given, folds many complete series at once and returns the output columns.
    """

    inputs: Sequence[str]
    outputs: Mapping[str, pa.DataType]
    advance: Callable[[Any, list[tuple]], tuple[Any, list[tuple]]]
    forget: Callable[[Any, int], Any] = lambda state, position: state
    postpone: Callable[[Any, int], Any] = lambda state, distance: state
    advance_all: Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]] | None = (
        None
    )

    def output_schema(self) -> StructType:
        """Return the Spark schema of the output columns."""
        return from_arrow_schema(pa.schema(self.outputs.items()))

    def read(self, table: pa.Table) -> list[tuple]:
        """Convert the table's input columns to row tuples for `advance`."""
        return list(zip(*(table[name].to_numpy().tolist() for name in self.inputs)))

    def attach(self, table: pa.Table, results: list[tuple]) -> pa.Table:
        """Append the outputs of `advance` to the table as columns."""
        records = np.array(
            results,
            dtype=[
                (name, dtype.to_pandas_dtype()) for name, dtype in self.outputs.items()
            ],
        )
        for name in self.outputs:
            table = table.append_column(
                name, pa.array(np.ascontiguousarray(records[name]))
            )
        return table


def make_vectorised_rule(
    inputs: Sequence[str],
    outputs: Mapping[str, pa.DataType],
    init: Callable,
    step: Callable,
) -> FoldRule:
    """Build a rule that is vectorised across series, from functions that accept both scalars and arrays.

    `init(*row)` handles a series' first row and `step(*state, *row)` the rest. Both return the state and the outputs.
    """

    def advance(
        state: Sequence | None, rows: Iterable[tuple]
    ) -> tuple[list, list[tuple]]:
        results = []
        for row in rows:
            state, result = step(*state, *row) if state else init(*row)
            results.append(tuple(result))
        return list(state), results

    def advance_all(columns: list[np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
        results = [
            np.empty(len(columns[0]), dtype.to_pandas_dtype())
            for dtype in outputs.values()
        ]
        offsets, stops, state = starts, np.append(starts[1:], len(columns[0])), None
        while state is None or len(offsets) >= MIN_LOCKSTEP_SERIES:
            values = (column[offsets] for column in columns)
            state, step_outputs = step(*state, *values) if state else init(*values)
            for result, column in zip(results, step_outputs):
                result[offsets] = column
            has_next = offsets + 1 < stops
            offsets, stops, state = (
                offsets[has_next] + 1,
                stops[has_next],
                [part[has_next] for part in state],
            )
        for offset, stop, *series_state in zip(
            offsets, stops, *(part.tolist() for part in state)
        ):
            _, step_outputs = advance(
                series_state, zip(*(column[offset:stop].tolist() for column in columns))
            )
            for result, column in zip(results, zip(*step_outputs)):
                result[offset:stop] = column
        return results

    return FoldRule(inputs, outputs, advance, advance_all=advance_all)


def _extend_schema(df: DataFrame, columns: Mapping[str, pa.DataType]) -> StructType:
    return StructType([*df.schema, *from_arrow_schema(pa.schema(columns.items()))])


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(table.num_rows, dtype=bool)
    is_start[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _group_bounds(table: pa.Table, keys: Sequence[str]) -> list[tuple[int, int]]:
    return list(
        itertools.pairwise([*_group_starts(table, keys).tolist(), table.num_rows])
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans two batches. Callers must bound the group size."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table])
        last_group_start = int(_group_starts(table, keys)[-1])
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending is not None:
        yield pending


class RecomputedBlocks(NamedTuple):
    """The keys of the `blocks` recomputed in one repair pass, and their new `rows`."""

    blocks: DataFrame
    rows: DataFrame

    def applied_to(self, folded: DataFrame) -> DataFrame:
        """Replace these blocks in `folded` with their recomputed rows."""
        return folded.join(self.blocks, self.blocks.columns, "left_anti").unionByName(
            self.rows
        )


@dataclass(frozen=True)
class BlockFold:
    """A parallel fold over long series, split into blocks of 2 ** `bits` positions.

    The first column of `order` is the position, an integer such as the frame. Folded rows gain a `block` column,
    and the first row of each block records the block's entry and exit states.
    """

    rule: FoldRule
    keys: Sequence[str]
    order: Sequence[str]
    bits: int
    run_up: int

    @property
    def block_keys(self) -> list[str]:
        """The key columns that identify a block."""
        return [*self.keys, "block"]

    def block(self) -> Column:
        """Return the block number of each row."""
        return counter_block(self.order[0], self.bits)

    def run(self, df: DataFrame) -> DataFrame:
        """Run the fold and return the rows with the rule's output columns added."""
        folded = speculative = self.guess(df)
        for repair in self.repairs(self.seams(speculative), lambda blocks: speculative):
            folded = repair.applied_to(folded)
        return folded.drop("block", *SEAM_COLUMNS)

    def guess(self, df: DataFrame) -> DataFrame:
        """Fold every block speculatively, estimating its entry state from its warm-up rows."""
        block = self.block()
        target_blocks = F.when(self._runs_up(), F.array(block, block + 1)).otherwise(
            F.array(block)
        )
        partitioned = self._dealt(df.withColumn("block", F.explode(target_blocks)))
        return self._fold(
            partitioned.withColumn("entry_state", F.lit(None).cast("string")),
            chained=False,
        )

    def seams(self, folded: DataFrame) -> DataFrame:
        """Return one row per block with its boundary states, `entry_state` and `exit_state`."""
        return folded.where(F.col("exit_state").isNotNull()).select(
            *self.block_keys, *SEAM_COLUMNS
        )

    def repairs(
        self, boundaries: DataFrame, load: Callable[[DataFrame], DataFrame]
    ) -> Iterator[RecomputedBlocks]:
        """Recompute blocks until every entry state matches the previous exit state, yielding each pass.

        `load(blocks)` returns folded rows that include those blocks. A correction can invalidate the next block, so
        each pass propagates it through block ranges four times as long as in the previous pass. If a series continues
        well past its first mismatched block, that block's expected entry state is also tried as a hint on the rest.
        """
        series_window = Window.partitionBy(*self.keys).orderBy("block")
        hints = None
        window_columns = {
            "handed": F.lag("exit_state", 1, NO_STATE).over(series_window),
            "blocks_ahead": F.count("*").over(Window.partitionBy(*self.keys))
            - F.row_number().over(series_window),
        }
        for range_bits in itertools.count(0, 2):
            start_states = boundaries = materialize(
                boundaries.withColumns(window_columns)
            )
            mismatched = boundaries.where(F.col("entry_state") != F.col("handed"))
            if mismatched.isEmpty():
                return
            hint_candidates = mismatched.where(F.col("blocks_ahead") >= HINTED_BLOCKS)
            if not hint_candidates.isEmpty():
                hints = self._hints(hint_candidates, hints)
                start_states = self._guess_again(boundaries, hints, load)
            stale = broadcast_if_small(
                materialize_to_parquet(
                    self._stale_blocks(start_states, min(range_bits, 62))
                )
            )
            repair = RecomputedBlocks(
                stale.select(*self.block_keys), self._redo(load(stale), stale)
            )
            boundaries = RecomputedBlocks(
                repair.blocks, self.seams(repair.rows)
            ).applied_to(boundaries.drop(*window_columns))
            yield repair

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(get_parallelism(df.sparkSession), *self.block_keys)

    def _runs_up(self) -> Column:
        """Return whether a row is part of the next block's warm-up."""
        return (
            counter_block(F.col(self.order[0]) + self.run_up, self.bits) > self.block()
        )

    def _hints(
        self, mismatched: DataFrame, previous_hints: DataFrame | None
    ) -> DataFrame:
        """Return each series' new hint (the verified state preceding its first mismatch) and its previous hint."""
        hints = mismatched.groupBy(*self.keys).agg(
            F.min("block").alias("hint_block"),
            F.min_by("handed", "block").alias("hint"),
        )
        if previous_hints is None:
            return materialize(
                hints.withColumn("old_hint", F.lit(NO_STATE)).withColumn(
                    "old_hint_block", F.lit(0)
                )
            )
        old_hints = previous_hints.select(
            *self.keys,
            *(F.col(name).alias(f"old_{name}") for name in ("hint", "hint_block")),
        )
        return materialize(hints.join(old_hints, list(self.keys)))

    def _guess_again(
        self,
        boundaries: DataFrame,
        hints: DataFrame,
        load: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Update `handed` for each block whose warm-up produces a different entry state under the new hint."""
        remaining = boundaries.join(hints, list(self.keys)).where(
            F.col("block") >= F.col("hint_block")
        )
        tails = (
            load(remaining)
            .where(self._runs_up())
            .join(
                broadcast_if_small(hints.select(*self.keys)),
                list(self.keys),
                "left_semi",
            )
        )
        columns = dict.fromkeys([*self.keys, *self.order, *self.rule.inputs])
        # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
        run_ups = tails.select(*columns, F.col("block") + 1).toDF(*columns, "block")
        hinted = remaining.where(F.col("block") > F.col("hint_block")).toDF(
            *remaining.columns
        )
        hinted, run_ups = (
            self._dealt(side).groupBy(*self.block_keys) for side in (hinted, run_ups)
        )
        schema = boundaries.select(
            *self.block_keys, F.col("handed").alias("guess")
        ).schema.toNullable()
        estimates = hinted.cogroup(run_ups).applyInArrow(
            lambda boundary, run_up: self._new_guess(boundary, run_up), schema
        )
        estimates = estimates.union(hints.select(*self.keys, "hint_block", "hint"))
        # A new entry state makes a block's exit state stale, so defer its successor to the next pass.
        is_deferred = (
            F.lag("guess")
            .over(Window.partitionBy(*self.keys).orderBy("block"))
            .isNotNull()
        )
        start_state = F.coalesce(
            "guess", F.when(is_deferred, F.col("entry_state")), "handed"
        )
        return boundaries.join(estimates, self.block_keys, "left").withColumn(
            "handed", start_state
        )

    def _new_guess(self, boundary: pa.Table, run_up: pa.Table) -> pa.Table:
        """Re-estimate a block's entry state as `guess`; null if it is unchanged or came from the previous block."""
        estimates = [None] * len(boundary)
        if len(boundary) and len(run_up):
            rule, (block,) = self.rule, boundary.to_pylist()
            run_up = run_up.sort_by([(name, "ascending") for name in self.order])
            rows = rule.read(run_up)
            start = run_up[self.order[0]][0].as_py()

            def replay_from(hint_column: str) -> str:
                state = rule.postpone(
                    json.loads(block[hint_column]),
                    start - (block[f"{hint_column}_block"] << self.bits),
                )
                return json.dumps(
                    rule.forget(
                        rule.advance(state, rows)[0], block["block"] << self.bits
                    )
                )

            if (estimate := replay_from("hint")) != block[
                "entry_state"
            ] and replay_from("old_hint") == block["entry_state"]:
                estimates = [estimate]
        return boundary.select(self.block_keys).append_column(
            "guess", pa.array(estimates, pa.string())
        )

    def _stale_blocks(self, boundaries: DataFrame, range_bits: int) -> DataFrame:
        """Return each block range from its first mismatch onward. Only that first block keeps its `handed` state."""
        mismatched_block = F.when(
            F.col("entry_state") != F.col("handed"), F.col("block")
        )
        ranges = boundaries.withColumn("stretch", counter_block("block", range_bits))
        marked = ranges.withColumn(
            "first_wrong",
            F.min(mismatched_block).over(Window.partitionBy(*self.keys, "stretch")),
        )
        return marked.where(F.col("block") >= F.col("first_wrong")).select(
            *self.block_keys,
            "stretch",
            F.when(F.col("block") == F.col("first_wrong"), F.col("handed")).alias(
                "handed"
            ),
        )

    def _redo(self, folded: DataFrame, stale: DataFrame) -> DataFrame:
        """Recompute the stale blocks, folding each block range sequentially from its `handed` state."""
        stale_rows = folded.drop(*self.rule.outputs).join(stale, self.block_keys)
        seeded = stale_rows.withColumn(
            "entry_state", F.when(F.col("exit_state").isNotNull(), F.col("handed"))
        )
        partitioned = seeded.repartition(
            get_parallelism(stale_rows.sparkSession), *self.keys, "stretch"
        )
        return self._fold(
            partitioned.drop("exit_state", "handed", "stretch"), chained=True
        )

    def _fold(self, partitioned: DataFrame, chained: bool) -> DataFrame:
        state_types = dict.fromkeys(SEAM_COLUMNS, pa.string())
        schema = _extend_schema(
            partitioned.drop("entry_state"), {**self.rule.outputs, **state_types}
        )
        ordered = partitioned.sortWithinPartitions(*self.block_keys, *self.order)
        return materialize(
            ordered.mapInArrow(partial(self._fold_partition, chained=chained), schema)
        )

    def _fold_partition(
        self, batches: Iterable[pa.RecordBatch], chained: bool
    ) -> Iterator[pa.RecordBatch]:
        rule, state = self.rule, None
        for table in _rebatch_by_group(batches, self.block_keys):
            rows = rule.read(table)
            blocks = table["block"].to_numpy()
            in_block = table[self.order[0]].to_numpy() >> self.bits == blocks
            entry_states, exit_states = np.full((2, int(in_block.sum())), None)
            results = []
            for start, stop in _group_bounds(table, self.block_keys):
                block_start = stop - int(in_block[start:stop].sum())
                block = int(blocks[start])
                if block_start == stop:
                    continue
                if not chained:
                    state = (
                        rule.advance(None, rows[start:block_start])[0]
                        if block_start > start
                        else None
                    )
                    state = rule.forget(state, block << self.bits)
                elif seed_state := table["entry_state"][block_start].as_py():
                    state = json.loads(seed_state)
                entry_states[len(results)] = json.dumps(state)
                state, outputs = rule.advance(state, rows[block_start:stop])
                state = rule.forget(state, (block + 1) << self.bits)
                exit_states[len(results)] = json.dumps(state)
                results += outputs
            folded = rule.attach(
                table.filter(in_block).drop_columns("entry_state"), results
            )
            folded = folded.append_column(
                "entry_state", pa.array(entry_states, pa.string())
            )
            yield from folded.append_column(
                "exit_state", pa.array(exit_states, pa.string())
            ).to_batches()


def fold_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: FoldRule,
    prefer: str | None = None,
    measures: Mapping[str, tuple[str, str]] | None = None,
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Apply a rule from `make_vectorised_rule` to many, mostly short, series and add its output columns.

    Rows are deduplicated on `keys` and `order`, keeping the one with the lowest `prefer`. `measures` are running
    integer aggregates over input or output columns, as in `with_running_aggregates`. They are kept out of the rule's
    state because a count depends on the full history. Series that fit in one block need a single shuffle; the rest
    use a `BlockFold`. `derived` input columns are computed from the others, so they are added after that shuffle.
    """
    measures = measures or {}
    series_sizes = df.groupBy(*keys).count()
    long_keys = materialize(
        series_sizes.where(F.col("count") > 1 << SERIES_BLOCK_BITS).select(*keys)
    )
    if long_keys.isEmpty():
        return _fold_short_series(df, keys, order, rule, prefer, measures, derived)

    short_rows = df.join(broadcast_if_small(long_keys), list(keys), "left_anti")
    long_rows = join_skewed_groups(df, long_keys, keys)
    deduplicated = (
        get_first_per_group(long_rows, [*keys, *order], prefer)
        if prefer
        else long_rows.dropDuplicates([*keys, *order])
    )
    block_fold = BlockFold(rule, keys, ["_position"], SERIES_BLOCK_BITS, SERIES_RUN_UP)
    long_folded = block_fold.run(
        number_rows(deduplicated.select("*", *derived), keys, order, "_position")
    )
    if measures:
        aggregates = {
            name: (agg, F.col(source).cast("bigint"))
            for name, (agg, source) in measures.items()
        }
        long_folded = with_running_aggregates(
            long_folded, keys, ["_position"], aggregates, block_fold.block()
        )
    short_folded = _fold_short_series(
        short_rows, keys, order, rule, prefer, measures, derived
    )
    return short_folded.unionByName(long_folded.drop("_position"))


def _fold_short_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: FoldRule,
    prefer: str | None,
    measures: Mapping[str, tuple[str, str]],
    derived: Sequence[Column],
) -> DataFrame:
    def fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            table = table.take(_group_starts(table, [*keys, *order]))
            series_bounds, columns = _group_bounds(table, keys), [
                table[name].to_numpy() for name in rule.inputs
            ]
            upcast_columns = [
                column.astype(np.int64) if column.dtype.kind == "i" else column
                for column in columns
            ]
            for name, result in zip(
                rule.outputs,
                rule.advance_all(upcast_columns, _group_starts(table, keys)),
            ):
                table = table.append_column(name, pa.array(result))
            for name, (agg, source) in measures.items():
                values = table[source].to_numpy().astype(np.int64)
                cumulative = np.concatenate(
                    [
                        _ACCUMULATE[agg](values[start:stop])
                        for start, stop in series_bounds
                    ]
                )
                table = table.append_column(name, pa.array(cumulative))
            yield from table.to_batches()

    partitioned = df.repartition(get_parallelism(df.sparkSession), *keys)
    ordered = partitioned.sortWithinPartitions(
        *keys, *order, *filter(None, [prefer])
    ).select("*", *derived)
    schema = _extend_schema(
        ordered, {**rule.outputs, **dict.fromkeys(measures, pa.int64())}
    )
    return ordered.mapInArrow(fold_partition, schema)
