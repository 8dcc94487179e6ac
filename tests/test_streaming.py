"""Streams must end with the batch result, however rows arrive and wherever they are stopped."""

import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.operators.cars import turns
from kerbside.operators.counters import count_cars, get_last_frames
from kerbside.plans import live, live_sql, tracking
from kerbside.sources.tables import read_table, stream_table
from kerbside.streaming import sequences, tables, tracks
from kerbside.streaming.live import Catalogue
from kerbside.streaming.tables import UpsertTable
from kerbside.workspace import passing_snapshots, materialize_to_parquet
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    box,
    records,
    run_duckdb_query,
    video,
    write_tables,
)
from tests.test_tracking import expected_tracks

STREAMS = {
    live.label_frames_stream: "frame_cells",
    live.track_vehicles_stream: "detections",
    live.car_index_stream_upsert: "track_log",
    live.frame_counters_stream: "track_log",
    live.car_sightings_stream: "track_log",
    live.traffic_windows_stream: "detections",
    live.alarm_levels_stream: "frame_scores",
    live.watch_list_stream: "frame_scores",
}


class MicroBatchSource:
    """A data folder in which one table arrives in three files: early frames, later frames, and late rows of both."""

    def __init__(self, source: str, folder: Path, table: str):
        self.data_dir = str(folder)
        self.files = folder / f"{table}.parquet"
        self.files.mkdir(parents=True)
        for name in ("videos", "model_lists"):
            shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
        rows = pq.read_table(f"{source}/{table}.parquet").sort_by("frame")
        rng = random.Random(2)
        turns = [
            2 if rng.random() < 0.2 else 2 * at // len(rows) for at in range(len(rows))
        ]
        self.parts = [
            rows.filter([turn == part for turn in turns]) for part in range(3)
        ]

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(self.parts[part], self.files / f"{part}.parquet")


def expected(job, data_dir: str):
    if job is live.track_vehicles_stream:
        return expected_tracks(data_dir)
    return run_duckdb_query(data_dir, getattr(live_sql, job.__name__.upper()))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_late_and_repeated_rows_and_a_restart_change_nothing(
    spark, awkward_dir, tmp_path, job
):
    arrivals = MicroBatchSource(awkward_dir, tmp_path / "in", STREAMS[job])
    out = str(tmp_path / "out")
    arrivals.deliver(1)
    assert_same_rows(
        job(spark, arrivals.data_dir, out), expected(job, arrivals.data_dir)
    )
    arrivals.deliver(0, 2)
    assert_same_rows(
        job(spark, arrivals.data_dir, out, files_per_batch=1),
        expected(job, awkward_dir),
    )
    assert_same_rows(job(spark, arrivals.data_dir, out), expected(job, awkward_dir))
    assert not list(Path(out).glob("*/progress/state"))


@pytest.mark.parametrize(
    "job, last_table",
    [
        (live.car_index_stream_upsert, "cars"),
        (live.car_sightings_stream, "sightings"),
        (live.frame_counters_stream, "blocks"),
        (live.track_vehicles_stream, "blocks"),
    ],
)
def test_a_batch_replayed_after_a_crash_changes_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, last_table
):
    arrivals = MicroBatchSource(awkward_dir, tmp_path / "in", STREAMS[job])
    out = str(tmp_path / "out")
    write = UpsertTable.write

    def write_and_crash(table, rows, batch_id):
        write(table, rows, batch_id)
        if batch_id == 1 and table.folder.endswith(last_table):
            raise OSError("crashed")

    arrivals.deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(UpsertTable, "write", write_and_crash)
        job(spark, arrivals.data_dir, out, files_per_batch=2)
    assert_same_rows(job(spark, arrivals.data_dir, out), expected(job, awkward_dir))


@pytest.mark.parametrize(
    "job, build",
    [
        (
            live.track_vehicles_stream,
            lambda rows, videos, out: tracks.live_tracks(rows, videos, out, bits=4),
        ),
        (
            live.alarm_levels_stream,
            lambda rows, videos, out: sequences.live_alarms(rows, out, bits=4),
        ),
        (
            live.frame_counters_stream,
            lambda rows, videos, out: sequences.live_counters(rows, out, bits=4),
        ),
    ],
    ids=["tracks", "alarms", "counters"],
)
def test_corrections_travel_through_stored_blocks(
    spark, awkward_dir, tmp_path, monkeypatch, job, build
):
    monkeypatch.setattr(tables, "COMPACTION_FACTOR", 2)
    arrivals = MicroBatchSource(awkward_dir, tmp_path / "in", STREAMS[job])
    for part in (2, 1, 0):
        arrivals.deliver(part)
        rows = stream_table(spark, arrivals.data_dir, STREAMS[job])
        result = build(
            rows, Catalogue(spark, awkward_dir), str(tmp_path / "out")
        ).catch_up()
    assert_same_rows(result, expected(job, awkward_dir))


def run_micro_batches(spark, job, folder: Path, *batches: list[dict]) -> list[list]:
    """The job's table after each of the batches."""
    files = Path(write_tables(folder, videos=[video(1)])) / f"{STREAMS[job]}.parquet"
    files.mkdir()
    results = []
    for at, rows in enumerate(batches):
        pq.write_table(make_arrow_table(STREAMS[job], rows), files / f"{at}.parquet")
        results.append(records(job(spark, str(folder), str(folder / "out"))))
    return results


def test_a_late_car_renumbers_the_cars_of_distant_blocks(spark, tmp_path):
    late, on_time = (
        [box(1, start + step, 1, 200, 200) for step in range(8)]
        for start in (10, 50_000)
    )
    before, after = run_micro_batches(
        spark, live.track_vehicles_stream, tmp_path, on_time, late
    )
    assert {row.frame: row.car_id for row in before}[50_007] == 1
    assert {row.frame: row.car_id for row in after if row.frame in (17, 50_007)} == {
        17: 1,
        50_007: 2,
    }


def test_a_late_row_joins_two_sightings(spark, tmp_path):
    ends, middle = (
        [box(1, frame, 1, 0, 0, car_id=1) for frame in frames]
        for frames in ((4092, 4100), (4096,))
    )
    before, after = run_micro_batches(
        spark, live.car_sightings_stream, tmp_path, ends, middle
    )
    assert len(before) == 2
    assert [(row.first_frame, row.last_frame, row.frames) for row in after] == [
        (4092, 4100, 3)
    ]


def test_a_late_cell_can_leave_a_frame_without_boxes(spark, sample_dir, tmp_path):
    shutil.copyfile(
        f"{sample_dir}/model_lists.parquet", tmp_path / "model_lists.parquet"
    )
    cell = {
        "video_id": 1,
        "frame": 1,
        "tx": 0.5,
        "ty": 0.5,
        "th": -1.0,
        "class_probs": [1.0] + [0.0] * 31,
    }
    narrow = cell | {"cell": 760, "tw": -0.2, "objectness": 0.5}
    too_wide = cell | {"cell": 761, "tw": 0.0, "objectness": 0.9}
    assert list(
        map(
            len,
            run_micro_batches(
                spark, live.label_frames_stream, tmp_path, [narrow], [too_wide]
            ),
        )
    ) == [1, 0]


def test_a_table_carries_old_rows_along_so_that_readers_open_few_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FACTOR", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"], "key int, value int")
    current = {}
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        rows = [
            (key, 10 * batch_id + copy)
            for key in (batch_id % 3, 10 + batch_id)
            for copy in (0, 1)
        ]
        table.write(spark.createDataFrame(rows, table.schema), batch_id)
        current |= {key: [row for row in rows if row[0] == key] for key, _ in rows}
    assert_same_rows(table.read(), sum(current.values(), []))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "folder=7",
        "folder=8",
    }
    assert {row.key for row in records(table.written_by(7))} == {1, 17}
    assert {
        row.value for row in records(table.versions(before=7).filter("key = 2"))
    } == {50, 51}


def test_a_run_removes_its_own_superseded_folders_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FACTOR", 2)
    earlier_run, table = (
        UpsertTable(spark, str(tmp_path), ["id"], "id bigint") for _ in range(2)
    )
    for batch_id in range(6):
        (table if batch_id else earlier_run).write(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"folder={batch_id}" for batch_id in (0, 3, 4, 5)
    ]
    assert table.read().count() == 6

    with passing_snapshots(spark):
        passing = materialize_to_parquet(spark.range(1)).inputFiles()[0]
    lasting = materialize_to_parquet(spark.range(1)).inputFiles()[0]
    assert [Path(urlparse(file).path).exists() for file in (passing, lasting)] == [
        False,
        True,
    ]


def test_rows_wait_until_their_video_is_catalogued(spark, tmp_path):
    def deliver(table: str, name: str, rows: list[dict]) -> list:
        pq.write_table(
            make_arrow_table(table, rows),
            tmp_path / f"{table}.parquet" / f"{name}.parquet",
        )
        return records(
            live.track_vehicles_stream(spark, str(tmp_path), str(tmp_path / "out"))
        )

    for table in ("videos", "detections"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert not deliver(
        "detections", "early", [box(1, frame, 1, 200, 200) for frame in range(508, 517)]
    )
    assert (
        sorted(row.car_id for row in deliver("videos", "late", [video(1)]))
        == [0] * 5 + [1] * 4
    )


@pytest.mark.parametrize(
    "job",
    [live.track_vehicles_stream, live.frame_counters_stream],
    ids=lambda job: job.__name__,
)
def test_a_batch_on_time_reads_no_more_when_the_history_is_longer(
    spark, tmp_path, monkeypatch, job
):
    newest, scanned = UpsertTable._newest, []

    def counting(table, batch_ids, condition=None):
        if condition is not None:
            scanned[-1] += table._scan(batch_ids).filter(condition).count()
        return newest(table, batch_ids, condition)

    def cars(*blocks: int) -> list[dict]:
        return [
            box(1, 512 * block + step, 1, 200, 200, car_id=block)
            for block in blocks
            for step in range(8)
        ]

    monkeypatch.setattr(UpsertTable, "_newest", counting)
    for length in (4, 60):
        scanned.append(0)
        _, result = run_micro_batches(
            spark, job, tmp_path / str(length), cars(*range(1, length)), cars(length)
        )
        assert (
            max(getattr(row, "cars_total", None) or row.car_id for row in result)
            == length
        )
    assert 0 < scanned[0] == scanned[1]


def assert_matches_batch_tracker(
    spark, tracker: tracks.LiveTrackLog, data_dir: str
) -> None:
    track_log = tracking.track_vehicles_full(spark, data_dir)
    known = read_table(spark, data_dir, "detections").join(
        read_table(spark, data_dir, "videos"), "video_id"
    )
    assert_same_rows(tracker.log.read(), track_log)
    assert_same_rows(tracker.counters(), count_cars(track_log, get_last_frames(known)))
    assert_same_rows(tracker.flush_turns(), turns(track_log))


def test_the_complete_tracker_ends_as_the_batch_job_after_late_rows_and_restarts(
    spark, awkward_dir, tmp_path
):
    arrivals = MicroBatchSource(awkward_dir, tmp_path / "in", "detections")
    for part in (1, 0, 2):
        arrivals.deliver(part)
        detections = stream_table(spark, arrivals.data_dir, "detections")
        tracker = tracks.LiveTrackLog(
            detections, Catalogue(spark, awkward_dir), str(tmp_path / "out"), bits=7
        )
        tracker.log.catch_up()
    assert_matches_batch_tracker(spark, tracker, awkward_dir)


def test_a_turn_is_reported_when_the_track_ends_and_withdrawn_when_a_late_row_joins_two_cars(
    spark, tmp_path
):
    def deliver(name: str, frames: list[int]) -> list[int]:
        rows = [box(1, frame, 1, 100 + 8 * (frame - 490), 200) for frame in frames]
        pq.write_table(
            make_arrow_table("detections", rows),
            tmp_path / "detections.parquet" / f"{name}.parquet",
        )
        tracker.log.catch_up()
        return sorted(row.car_id for row in records(tracker.ended_turns()))

    folder = write_tables(tmp_path, videos=[video(1)])
    (tmp_path / "detections.parquet").mkdir()
    tracker = tracks.LiveTrackLog(
        stream_table(spark, folder, "detections"),
        Catalogue(spark, folder),
        f"{folder}/out",
    )
    assert deliver("apart", [*range(490, 510), *range(516, 540)]) == [1]
    assert sorted(row.car_id for row in records(tracker.flush_turns())) == [1, 2]
    assert deliver("between", list(range(510, 516))) == []
    assert_matches_batch_tracker(spark, tracker, folder)
