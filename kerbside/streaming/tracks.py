"""Streaming vehicle trackers. Each block summary stores its open tracks, its cars, and the count of earlier cars."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.operators.cars import CAR, turns
from kerbside.operators.cleaning import clean_detections
from kerbside.operators.counters import is_matched, get_last_frames
from kerbside.operators.folds import SEAM_COLUMNS, FoldRule
from kerbside.operators.joins import join_skewed_groups
from kerbside.operators.ordered import (
    BLOCK,
    FRAME,
    counter_block,
    generate_frames,
    upsert,
    with_running_aggregates,
)
from kerbside.operators.staged_tracking import (
    STAGED_LINKING_RULE,
    to_track_log,
    prepare_staged_input,
    build_untracked_rows,
)
from kerbside.operators.tracking import (
    CAR_KEY,
    LINKING_RULE,
    RUN_UP_FRAMES,
    TRACK_ROW_COLUMNS,
    prepare_linking_input,
    make_video_fold,
    with_car_ids,
)
from kerbside.sources.logs import TRACK_LOG_FIELDS
from kerbside.sources.sinks import write_table
from kerbside.streaming.live import (
    BLOCK_BITS,
    Catalogue,
    LiveTable,
    build_catalogued_block_stream,
)
from kerbside.streaming.sequences import (
    BOUNDARY_STATE_SCHEMA,
    reconcile_speculative_blocks,
    with_cumulative_car_count,
)
from kerbside.streaming.tables import BlockTable, UpsertTable
from kerbside.workspace import materialize

_BOX = f"frame bigint, obj_id int, {', '.join(f'{corner} int' for corner in CORNERS)}"
_LINKING_INPUT = f"{_BOX}, opens_track boolean, expiry bigint, confirm bigint"
_STAGED_INPUT = (
    f"{_LINKING_INPUT}, width int, height int, barely_side bigint, shrunk_side bigint, "
    "is_moving int, y_class int, confidence int"
)
_CAR_FIELDS = ("car_frame", "car_obj", "last_frame", "open_until", "car_id")
_CARS = "array<struct<car_frame: bigint, car_obj: int, last_frame: bigint, open_until: bigint, car_id: bigint>>"
_TURN = "dx1 double, dy1 double, dx2 double, dy2 double, dot_product double, cross_product double, direction string"


class _SummaryChangeSet(NamedTuple):
    """The block summaries touched by a batch, before and after the merge."""

    before: DataFrame
    after: DataFrame


class _Tracker:
    """An incremental tracker that applies a rule and stores the linked rows and their car IDs in a `BlockTable`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: FoldRule,
        input_schema: str,
        bits: int,
    ):
        self.fold = make_video_fold(rule, bits, min(RUN_UP_FRAMES, 1 << bits))
        row_schema = f"{input_schema}, {rule.output_schema().toDDL()}, car_id bigint, {BOUNDARY_STATE_SCHEMA}"
        self.table = BlockTable(
            spark,
            folder,
            row_schema,
            f"{BOUNDARY_STATE_SCHEMA}, cars {_CARS}, cars_before bigint",
        )

    def merge(self, vehicles: DataFrame, batch_id: int) -> _SummaryChangeSet:
        """Track whole blocks, then update any later blocks whose tracks or car IDs change as a result."""
        fold, table = self.fold, self.table
        speculative_df = fold.guess(vehicles)
        # A car with an open track was last seen within this lookback, so these summaries contain its ID.
        context = table.context(
            speculative_df,
            batch_id,
            reach=counter_block(F.col("expiry") + 1, fold.bits) + 1,
        )
        changed_df = reconcile_speculative_blocks(
            fold, table, speculative_df, context, batch_id
        )

        blocks = upsert(context.drop("cars_before"), self._summaries(changed_df), BLOCK)
        is_new = counter_block("car_frame", fold.bits) == F.col("block")
        new_cars = F.filter(
            "cars",
            lambda car: counter_block(car["car_frame"], fold.bits) == F.col("block"),
        )
        block_counts = blocks.withColumn("new_cars", F.size(new_cars))
        block_counts = block_counts.join(
            context.select(*BLOCK, "cars_before"), BLOCK, "left"
        )
        affected_blocks = materialize(
            with_cumulative_car_count(block_counts).filter("is_earlier IS NOT TRUE")
        )

        cars = affected_blocks.select(*BLOCK, "cars_before", F.inline("cars"))
        rank = F.row_number().over(Window.partitionBy(*BLOCK).orderBy(*CAR_KEY))
        existing_ids = (
            context.filter("is_earlier")
            .select("video_id", F.inline("cars"))
            .select(*CAR_KEY, "car_id")
            .distinct()
        )
        car_ids = materialize(
            existing_ids.union(
                cars.filter(is_new).select(*CAR_KEY, F.col("cars_before") + rank)
            )
        )

        renumbered_cars = cars.filter("car_id IS NOT NULL").join(
            car_ids, [*CAR_KEY, "car_id"], "left_anti"
        )
        rows = with_car_ids(
            table.load(renumbered_cars, batch_id)
            .drop("car_id")
            .unionByName(changed_df),
            car_ids,
        )
        cars_agg = F.collect_list(F.struct(*_CAR_FIELDS)).alias("cars")
        block_cars = (
            cars.drop("car_id")
            .join(car_ids, list(CAR_KEY))
            .groupBy(*BLOCK)
            .agg(cars_agg)
        )
        summaries = (
            affected_blocks.drop("cars")
            .join(block_cars, BLOCK, "left")
            .withColumn("cars", F.coalesce("cars", F.array()))
        )
        table.write(rows, summaries, batch_id)
        unchanged_df = context.filter("is_earlier").drop("is_earlier")
        return _SummaryChangeSet(
            context.drop("is_earlier"),
            unchanged_df.unionByName(table.summaries.written_by(batch_id)),
        )

    @staticmethod
    def _summaries(linked_df: DataFrame) -> DataFrame:
        """Aggregate each block's boundary states and cars, leaving `car_id` null."""
        is_car = F.col("car_obj") > 0
        state_aggs = [F.max(state).alias(state) for state in SEAM_COLUMNS]
        per_car_df = linked_df.groupBy(
            *BLOCK, *(F.when(is_car, F.col(name)).alias(name) for name in CAR_KEY[1:])
        ).agg(
            F.max("frame").alias("last_frame"),
            F.max(F.col("frame") + F.col("expiry") + 1).alias("open_until"),
            F.lit(None).cast("bigint").alias("car_id"),
        )
        entries = per_car_df.unionByName(
            linked_df.filter("exit_state IS NOT NULL").select(*BLOCK, *SEAM_COLUMNS),
            True,
        )
        cars_agg = F.collect_list(F.when(is_car, F.struct(*_CAR_FIELDS))).alias("cars")
        return entries.groupBy(*BLOCK).agg(*state_aggs, cars_agg)


def live_tracks(
    detections: DataFrame, catalogue: Catalogue, folder: str, bits: int = BLOCK_BITS
) -> LiveTable:
    """Incrementally maintain the output of `track_cars`. A late-arriving car shifts the IDs of subsequent cars."""
    tracker = _Tracker(
        detections.sparkSession, folder, LINKING_RULE, _LINKING_INPUT, bits
    )

    def merge(blocks: DataFrame, videos: DataFrame, batch_id: int) -> None:
        tracker.merge(prepare_linking_input(clean_detections(blocks, videos)), batch_id)

    def read() -> DataFrame:
        return tracker.table.rows.read().select(*TRACK_ROW_COLUMNS)

    return build_catalogued_block_stream(
        detections.drop("received_at"), catalogue, folder, bits, merge, read
    )


@dataclass
class LiveTrackLog:
    """The full tracker for a detection stream, maintaining the track log, both frame counters, and car turns."""

    detections: DataFrame
    catalogue: Catalogue
    folder: str
    bits: int = BLOCK_BITS

    def __post_init__(self) -> None:
        spark = self.detections.sparkSession
        folder = self.folder
        block_schema = "video_id bigint, block bigint"
        log_schema = ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in TRACK_LOG_FIELDS.items()
        )
        counts_schema = "frame bigint, cars_total bigint, cars_matched bigint"
        car_schema = "video_id bigint, car_id bigint, car_frame bigint, last_frame bigint, open_until bigint, is_open boolean"
        self._tracker = _Tracker(
            spark, folder, STAGED_LINKING_RULE, _STAGED_INPUT, self.bits
        )
        self._others = UpsertTable(
            spark, f"{folder}/other_rows", BLOCK, f"{block_schema}, {log_schema}"
        )
        self._counts = UpsertTable(
            spark, f"{folder}/counters", BLOCK, f"{block_schema}, {counts_schema}"
        )
        self._extents = UpsertTable(
            spark,
            f"{folder}/extents",
            ["video_id"],
            "video_id bigint, last_frame bigint",
        )
        self._cars = UpsertTable(
            spark, f"{folder}/turns", CAR, f"{car_schema}, {_TURN}"
        )
        self.log = build_catalogued_block_stream(
            self.detections.drop("received_at"),
            self.catalogue,
            folder,
            self.bits,
            self._merge,
            self._read_log,
        )

    def counters(self) -> DataFrame:
        """Return `cars_total` and `cars_matched` for every frame so far. Only frames with vehicles are stored."""
        frames = (
            generate_frames(self._extents.read())
            .join(self._counts.read().drop("block"), FRAME, "left")
            .fillna(0)
        )
        filled_df = with_running_aggregates(
            frames,
            ["video_id"],
            ["frame"],
            {"so_far": ("max", "cars_total")},
            counter_block("frame"),
        )
        return filled_df.select(
            *FRAME, F.col("so_far").alias("cars_total"), "cars_matched"
        )

    def ended_turns(self) -> DataFrame:
        """Return the turns of cars whose tracks have ended."""
        return (
            self._cars.read()
            .filter("direction IS NOT NULL")
            .drop("car_frame", "last_frame", "open_until", "is_open")
        )

    def flush_turns(self) -> DataFrame:
        """Write provisional turns for open tracks to the `open_turns` table, and return all turns."""
        open_turns = self._turns_of(
            self._cars.read().filter("is_open"), self._cars.batches()
        )
        return self.ended_turns().unionByName(
            write_table(open_turns, f"{self.folder}/open_turns")
        )

    def _read_log(self) -> DataFrame:
        return to_track_log(self._tracker.table.rows.read()).unionByName(
            self._others.read().drop("block")
        )

    def _turns_of(self, cars: DataFrame, before: int) -> DataFrame:
        block_range = F.sequence(
            counter_block("car_frame", self.bits),
            counter_block("last_frame", self.bits),
        )
        rows = self._tracker.table.load(
            cars.select("video_id", F.explode(block_range).alias("block")), before
        )
        return turns(to_track_log(join_skewed_groups(rows, cars.select(*CAR), CAR)))

    def _merge(self, blocks: DataFrame, videos: DataFrame, batch_id: int) -> None:
        cleaned_df = materialize(clean_detections(blocks, videos))
        block = counter_block("frame", self.bits)
        change_set = self._tracker.merge(prepare_staged_input(cleaned_df), batch_id)
        self._others.write(
            build_untracked_rows(cleaned_df).withColumn("block", block), batch_id
        )

        batch_extents = get_last_frames(blocks).join(videos, "video_id", "left_semi")
        stored_extents = self._extents.versions(
            batch_id, batch_extents.select("video_id")
        ).drop("batch")
        self._extents.write(
            get_last_frames(stored_extents.union(batch_extents).toDF(*FRAME)), batch_id
        )

        rewritten_df = to_track_log(
            self._tracker.table.rows.written_by(batch_id)
        ).withColumn("block", block)
        frames = rewritten_df.groupBy(*BLOCK, "frame").agg(
            F.max("car_id").alias("newest"),
            F.count_if(is_matched()).alias("cars_matched"),
        )
        # Car IDs are assigned sequentially on confirmation, so the running maximum equals the car count.
        cars_total = F.greatest(
            "cars_before",
            F.max("newest").over(Window.partitionBy(*BLOCK).orderBy("frame")),
        )
        frames_with_offsets = frames.join(
            change_set.after.select(*BLOCK, "cars_before"), BLOCK
        )
        self._counts.write(
            frames_with_offsets.withColumn("cars_total", cars_total), batch_id
        )
        self._merge_turns(
            change_set,
            rewritten_df.filter("car_id > 0").select(*CAR).distinct(),
            batch_id,
        )

    def _merge_turns(
        self, change_set: _SummaryChangeSet, rewritten_cars: DataFrame, batch_id: int
    ) -> None:
        """Upsert cars whose tracks ended, reopened, changed or were deleted, computing turns for ended tracks."""
        before_df, after_df = (
            summaries.select("video_id", F.inline("cars")) for summaries in change_set
        )
        max_aggs = (
            F.max(name).alias(name)
            for name in ("car_frame", "last_frame", "open_until")
        )
        track_spans = after_df.groupBy(*CAR).agg(*max_aggs)
        latest_frames = self._extents.written_by(batch_id).withColumnRenamed(
            "last_frame", "now"
        )
        current_df = (
            track_spans.join(latest_frames, "video_id")
            .withColumn("is_open", F.col("open_until") >= F.col("now"))
            .drop("now")
        )

        stored_df = self._cars.versions(batch_id, before_df.select(*CAR)).select(
            *current_df.columns
        )
        changed_df = current_df.subtract(stored_df).union(
            current_df.join(rewritten_cars, CAR, "left_semi").select(
                *current_df.columns
            )
        )
        tombstones = stored_df.select(*CAR).join(current_df, CAR, "left_anti")
        updates = materialize(
            changed_df.distinct().unionByName(tombstones, allowMissingColumns=True)
        )
        self._cars.write(
            updates.join(
                self._turns_of(updates.filter("NOT is_open"), batch_id + 1), CAR, "left"
            ),
            batch_id,
        )
