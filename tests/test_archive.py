"""Tests for archive search, the video catalog, and log file export and loading."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerbside import ingest
from kerbside.operators import search
from kerbside.operators.worker_logs import merge_logs
from kerbside.plans import archive, cars, labelling, live, tracking
from kerbside.sources import files, named_files
from kerbside.sources.archive import load_log_lines, ensure_video_view
from kerbside.sources.logs import TRACK_LOG_FIELDS
from kerbside.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    box,
    grouped,
    records,
    select,
    read_text_lines,
    video,
    write_tables,
)


def expected_catalog_entries(meta_json: str | None) -> list[tuple]:
    """Return the expected (entry_no, status, key, value) rows for one video, using Python's JSON parser."""
    if meta_json is None:
        return [(0, "missing", None, None)]
    try:
        objects = json.loads(
            meta_json,
            object_pairs_hook=tuple,
            parse_int=str,
            parse_float=str,
            parse_constant=int,
        )
    except ValueError:
        objects = None
    if not isinstance(objects, list) or not all(
        isinstance(members, tuple) for members in objects
    ):
        return [(0, "invalid", None, None)]
    members = [
        (key, json.dumps(value) if isinstance(value, bool) else value)
        for entry in objects
        for key, value in entry
    ]
    if any(isinstance(value, list | tuple) for _, value in members):
        return [(0, "invalid", None, None)]
    return [
        (entry_no, "ok", *member) for entry_no, member in enumerate(members, 1)
    ] or [(0, "empty", None, None)]


def test_catalog_matches_python_json_parser(spark, data_dir):
    expected = [
        (video.video_id, entry_no, video.video_name, *entry)
        for video in select(data_dir, "FROM videos")
        for entry_no, *entry in expected_catalog_entries(video.meta_json)
    ]
    assert_same_rows(archive.video_catalog(spark, data_dir), expected)


def answer(result_dir: Path) -> list[dict]:
    return json.loads("\n".join(read_text_lines(result_dir)))


def test_default_search_writes_json_array_in_seek_order(spark, data_dir, tmp_path):
    rows = records(archive.car_search(spark, data_dir, str(tmp_path)))
    assert rows == sorted(
        rows, key=lambda row: (row.video_id, row.start_frame, row.car_id)
    )
    expected = [
        {name: value for name, value in vars(row).items() if value is not None}
        for row in rows
    ]
    assert answer(tmp_path / "answer") == expected


def test_custom_search_writes_json_array_in_query_order(spark, awkward_dir, tmp_path):
    def run_search(condition: str) -> list[dict]:
        archive.car_search(
            spark,
            awkward_dir,
            str(tmp_path),
            "video_id, fps * 2.0",
            "videos",
            condition,
        )
        return answer(tmp_path / "answer")

    expected = [{"video_id": 2, "(fps * 2.0)": 180}, {"video_id": 1, "(fps * 2.0)": 50}]
    assert run_search("video_id < 3 ORDER BY 1 DESC") == expected
    assert run_search("video_id < 0") == []


def test_search_with_seek_times_preserves_query_order(spark, tmp_path):
    boxes = [
        box(1, 50 * car_id + i, 1, 0, 0, car_id=car_id)
        for car_id, n in ((1, 2), (2, 5), (3, 3))
        for i in range(n)
    ]
    input_dir = write_tables(tmp_path, videos=[video(1)], track_log=boxes)
    search_args = {
        "select": "video_id, car_id, min(frame) AS start_frame, count(*) AS n"
    }
    rows = records(
        archive.car_search(
            spark,
            input_dir,
            condition="true GROUP BY 1, 2 ORDER BY n DESC",
            **search_args,
        )
    )
    assert [(row.n, row.start_seconds) for row in rows] == [
        (5, 4.0),
        (3, 6.0),
        (2, 2.0),
    ]


def test_returns_grand_total_when_no_rows_match(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, videos=[video(1)], track_log=[box(1, 1, 1, 0, 0)]
    )
    assert_same_rows(
        archive.adhoc_top_results(spark, input_dir),
        [(1, '{"total_records":0,"cars":0}')],
    )


def test_search_without_condition_serializes_to_json(spark):
    spark.range(3).createOrReplaceTempView("`three rows`")
    assert (
        search.to_json_array(
            search.run_query(spark, "count(*) AS total", "three rows", " ")
        )
        == '[{"total":3}]'
    )
    assert (
        search.to_json_array(search.run_query(spark, "id", "three rows", "id > 5"))
        == "[]"
    )
    with pytest.raises(ValueError, match="more than 2 rows"):
        search.to_json_array(search.run_query(spark, "*", "three rows"), max_rows=2)


@pytest.mark.parametrize(
    "select_list, table",
    [(" ", "videos"), ("*", ""), ("*", "nowhere"), ("*", "videos` WHERE `x")],
)
def test_search_rejects_invalid_select_list_or_table(
    spark, awkward_dir, select_list, table
):
    with pytest.raises(ValueError):
        archive.car_search(spark, awkward_dir, select=select_list, table=table)


@pytest.mark.parametrize(
    "request_text, limit", [(" ; ", 10), ("SELECT 1", 201), ("SELECT 1", 0)]
)
def test_top_results_rejects_invalid_query_or_limit(spark, request_text, limit):
    with pytest.raises(ValueError):
        search.get_top_results(spark, request_text, limit)


def test_top_results_preserves_order_applies_limit_and_rejects_commands(spark):
    rows = search.get_top_results(
        spark, "SELECT id FROM range(0, 5000, 1, 8) ORDER BY id DESC -- newest first"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (i + 1, f'{{"id":{4999 - i}}}') for i in range(200)
    ]
    spark.range(1).createOrReplaceTempView("precious")
    with pytest.raises(AnalysisException):
        search.get_top_results(spark, "DROP VIEW precious")
    assert spark.catalog.tableExists("precious")


def test_exported_logs_round_trip_and_are_queryable_by_video_name(
    spark, awkward_dir, tmp_path
):
    lines_df = archive.track_log_export(spark, awkward_dir, str(tmp_path))
    for path, rows in grouped(
        records(lines_df.orderBy("line_no")), "file_path"
    ).items():
        assert (tmp_path / path.lstrip("/")).read_text() == "".join(
            f"{row.line_text}\n" for row in rows
        )

    track_log, videos = read_tables(spark, awkward_dir, "track_log", "videos")
    matched_df = (
        track_log.join(videos, "video_id")
        .select("video_name", *TRACK_LOG_FIELDS)
        .distinct()
    )
    exported_df = files.read_track_log_lines(spark, f"{tmp_path}/videos")
    loaded_df = load_log_lines(exported_df, exported_df, str(tmp_path))
    assert_same_rows(loaded_df, matched_df.dropna())
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/track_rows").count()
        == matched_df.count() - lines_df.count()
    )

    name = "Straße 4+%"
    view_df = ensure_video_view(spark, f"{tmp_path}/track_log", name)
    assert (
        view_df.count()
        == matched_df.dropna().filter(F.col("video_name") == name).count()
    )
    assert ensure_video_view(spark, f"{tmp_path}/not read again", name).columns == [
        *TRACK_LOG_FIELDS,
        "isMoving",
    ]
    assert search.run_query(spark, "max(frame)", name).first()[0] > 0
    with pytest.raises(ValueError, match="no video"):
        ensure_video_view(spark, f"{tmp_path}/track_log", "video_404")


def test_million_line_log_round_trips_as_single_file(spark, tmp_path):
    count = 2**20 + 100
    input_dir = write_tables(
        tmp_path / "in", videos=[video(1)], detections=[box(1, 1, 1, 0, 0)]
    )
    id_columns = {
        "frame": F.expr("id DIV 4 + 1"),
        "obj_id": (F.col("id") % 4 + 1).cast("int"),
        "car_id": F.col("id"),
    }
    df = read_table(spark, input_dir, "detections").withColumn(
        "id", F.expr(f"explode(sequence(0L, {count - 1}L))")
    )
    df.withColumns(id_columns | {"dx": F.lit(0), "dy": F.lit(0)}).write.parquet(
        f"{input_dir}/track_log.parquet"
    )
    archive.track_log_export(spark, input_dir, str(tmp_path / "out"))

    (log_path,) = (tmp_path / "out/videos/video_1").iterdir()
    assert [int(line.split(",")[3]) for line in read_text_lines(log_path)] == list(
        range(count)
    )
    ingest.ingest_raw_files(spark, str(tmp_path / "out"), input_dir)
    stats_df = archive.track_log_load(spark, input_dir).agg(
        F.count("*"), F.count_distinct("car_id"), F.max("frame")
    )
    assert tuple(stats_df.first()) == (count, count, count // 4)


def test_large_frame_numbers_and_car_ids_do_not_split_output_files(spark, tmp_path):
    boxes = [
        box(1, 2**18 - 10 + step, 1, 100 + 12 * step, 200, car_id=300_000)
        for step in range(30)
    ]
    input_dir = write_tables(
        tmp_path, videos=[video(1)], detections=boxes, track_log=boxes
    )
    tracking.track_vehicles_full(spark, input_dir, f"{tmp_path}/out")
    cars.turn_vectors(spark, input_dir, f"{tmp_path}/out")
    lines_by_file = {
        path.name: read_text_lines(path)
        for path in (tmp_path / "out/videos/1").iterdir()
    }
    expected_counts = {
        "out.log": 30,
        "turns.csv": 1,
        "cars_total.txt": 2**18 + 19,
        "cars_matched.txt": 2**18 + 19,
    }
    assert {
        name: len(lines) for name, lines in lines_by_file.items()
    } == expected_counts
    assert lines_by_file["turns.csv"][0].startswith("300000,")


def make_log_file_row(video_name: str, *frames: int, tail: str = "") -> dict:
    lines = "".join(
        f"{frame}, 1, 1, {frame // 10}, 2, 90, 0, 0, 9, 9, 0, 0\n" for frame in frames
    )
    return {"file_path": f"/videos/{video_name}/out.log", "body": lines + tail}


def test_rerun_clears_stale_output_when_video_becomes_empty(spark, tmp_path):
    def run_jobs(run_name: str, boxes: list[dict], logs: list[dict]) -> list[Counter]:
        videos = map(video, (1, 2, 3))
        input_dir = write_tables(
            tmp_path / run_name,
            detections=boxes,
            track_log=boxes,
            raw_files=logs,
            videos=videos,
        )
        for job in (
            tracking.track_vehicles,
            archive.track_log_export,
            archive.track_log_load,
        ):
            job(spark, input_dir, str(out_dir))
        return [
            Counter(
                row.video_id for row in records(spark.read.parquet(f"{out_dir}/tracks"))
            ),
            +Counter(
                {
                    video_id: len(
                        read_text_lines(out_dir / f"videos/video_{video_id}/out.log")
                    )
                    for video_id in (1, 2, 3)
                }
            ),
            Counter(
                row.video_name
                for row in records(spark.read.parquet(f"{out_dir}/track_log"))
            ),
        ]

    out_dir, frames = tmp_path / "out", (5, 100_000)
    initial_boxes = [
        box(video_id, frame, 1, 0, 0) for video_id in (1, 2, 3) for frame in frames
    ]
    assert (
        run_jobs(
            "first",
            initial_boxes,
            [make_log_file_row(str(video_id), *frames) for video_id in (1, 2, 3)],
        )
        == [{1: 2, 2: 2, 3: 2}] * 3
    )
    rerun_boxes = [box(1, 5, 1, 0, 0, y_class=0, dx=None), box(2, 5, 1, 0, 0)]
    assert (
        run_jobs(
            "second", rerun_boxes, [make_log_file_row("1"), make_log_file_row("2", 5)]
        )
        == [{2: 1, 3: 2}] * 3
    )


def test_video_names_are_case_sensitive(spark, tmp_path):
    base_dir = write_tables(
        tmp_path, raw_files=[make_log_file_row("gate", 1), make_log_file_row("Gate", 2)]
    )
    archive.track_log_load(spark, base_dir, base_dir)
    assert [
        ensure_video_view(spark, f"{base_dir}/track_log", name).first().frame
        for name in ("gate", "Gate")
    ] == [1, 2]
    assert [
        search.run_query(spark, f"{name}.frame", name).first().frame
        for name in ("gate", "Gate")
    ] == [1, 2]


def test_incremental_load_appends_only_new_videos(spark, tmp_path):
    catalog = [
        video(1),
        video(2, video_name="gate"),
        video(3, video_name="gate"),
        video(4, video_name="Gate"),
    ]
    existing_rows = [
        box(1, 7, 1, 0, 0, car_id=1),
        box(1, 7, 1, 0, 0, car_id=1),
        box(99, 3, 1, 0, 0, car_id=None),
    ]
    incoming_logs = [
        make_log_file_row("video_1", 50),
        make_log_file_row("gate", 5, 12, 12, 25, tail="junk"),
        make_log_file_row("nowhere", 1),
    ]
    out_dir = tmp_path / "archive"

    def load_batch(run_name: str, logs: list[dict]):
        input_dir = write_tables(
            tmp_path / run_name, videos=catalog, track_log=existing_rows, raw_files=logs
        )
        return archive.archive_add_videos(spark, input_dir, str(out_dir))

    def snapshot_part_files() -> set:
        return {
            (path, path.stat().st_mtime_ns)
            for path in out_dir.glob("track_log.parquet/part-*")
        }

    expected = [
        (1, "video_1", False, 1, 1, 7, 7),
        (99, None, False, 1, 0, 3, 3),
        (2, "gate", True, 3, 2, 5, 25),
    ]
    assert_same_rows(load_batch("first", incoming_logs), expected)
    assert live.car_index_stream_upsert(spark, str(out_dir), str(out_dir)).count() == 3
    files_before = snapshot_part_files()
    assert_same_rows(load_batch("again", incoming_logs), expected)
    assert snapshot_part_files() == files_before
    assert [
        row.line_text
        for row in records(spark.read.parquet(f"{out_dir}/quarantine/track_lines"))
    ] == ["junk"]
    assert [
        row.video_name
        for row in records(spark.read.parquet(f"{out_dir}/unknown_folders"))
    ] == ["nowhere"]

    assert_same_rows(
        load_batch("later", [make_log_file_row("Gate", 30)]),
        [*expected, (4, "Gate", True, 1, 1, 30, 30)],
    )
    assert snapshot_part_files() > files_before
    for result_df in (
        archive.car_search(spark, str(out_dir)),
        live.car_index_stream_upsert(spark, str(out_dir), str(out_dir)),
    ):
        assert_same_rows(
            result_df.select("video_id", "car_id"), [(1, 1), (2, 1), (2, 2), (4, 3)]
        )


def test_export_quarantines_video_names_with_path_traversal(spark, tmp_path):
    videos = [video(1), video(2, video_name="../../away")]
    input_dir = write_tables(
        tmp_path / "in",
        videos=videos,
        track_log=[box(1, 1, 1, 0, 0), box(2, 1, 1, 0, 0)],
    )
    assert (
        archive.track_log_export(spark, input_dir, str(tmp_path / "out")).count() == 2
    )
    assert [path.parent.name for path in tmp_path.rglob("out.log")] == ["video_1"]
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/video_paths").first().video_id
        == 2
    )


def test_load_quarantines_malformed_lines_and_lists_video_folders(
    spark, awkward_dir, tmp_path
):
    loaded_df = archive.track_log_load(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/track_log").select(*loaded_df.columns),
        loaded_df,
    )
    raw_files = select(awkward_dir, "FROM raw_files WHERE file_path LIKE '/videos/v %'")
    bodies = {row.file_path: row.body or "" for row in raw_files}
    quarantined = records(spark.read.parquet(f"{tmp_path}/quarantine/track_lines"))
    assert quarantined and all(
        row.line_text in bodies[row.file_path] for row in quarantined
    )
    assert len(quarantined) + loaded_df.count() == sum(
        bool(line.strip()) for body in bodies.values() for line in body.split("\n")
    )
    folders = {
        row.video_name
        for row in records(spark.read.parquet(f"{tmp_path}/video_folders"))
    }
    assert folders == {"deep", *(f"v {i}" for i in range(8))}


def test_merged_logs_are_valid_and_round_trip(spark, awkward_dir, tmp_path):
    boxes_df = labelling.merge_worker_logs(spark, awkward_dir, str(tmp_path))
    reloaded = merge_logs(
        files.read_worker_logs(spark, f"{tmp_path}/videos", "detector.log*")
    )
    assert_same_rows(reloaded.boxes.drop("worker"), boxes_df.drop("worker"))
    assert reloaded.quarantine.isEmpty()
    assert read_text_lines(tmp_path / "videos/3/detector.log") == ["    2   0"]
    assert read_text_lines(tmp_path / "videos/6/detector.log") == []
    headers = [
        line.split()
        for line in read_text_lines(tmp_path / "videos/1/detector.log")
        if len(line.split()) == 2
    ]
    assert headers == sorted(headers)
    reasons = {
        row.reason
        for row in records(spark.read.parquet(f"{tmp_path}/quarantine/worker_lines"))
    }
    assert {"wrong_count", "stray_line"} <= reasons


def test_audit_passes_only_videos_without_errors(spark, data_dir, tmp_path):
    errors_by_video = grouped(
        records(labelling.worker_log_audit(spark, data_dir, str(tmp_path))), "video_id"
    )
    audit_results = {
        row.video_id: row.passes
        for row in records(spark.read.parquet(f"{tmp_path}/log_verdicts"))
    }
    assert audit_results == {
        row.video_id: row.video_id not in errors_by_video
        for row in select(data_dir, "FROM worker_logs")
    }


def test_counter_files_match_results_in_frame_order(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "LOG_BLOCK_BITS", 7)
    counters_df = tracking.frame_counters(spark, awkward_dir, str(tmp_path))
    rows = records(counters_df.filter("video_id = 1").orderBy("frame"))
    for name in ("cars_total", "cars_matched"):
        (file,) = tmp_path.glob(f"videos/1/{name}.txt*")
        assert read_text_lines(file) == [
            f"{row.frame:6d} {getattr(row, name)}" for row in rows
        ]


def test_turn_files_match_results_in_car_id_order(spark, awkward_dir, tmp_path):
    turns_df = (
        cars.turn_vectors(spark, awkward_dir, str(tmp_path))
        .filter("video_id = 1")
        .drop("video_id")
    )
    lines = [
        line.split(",") for line in read_text_lines(tmp_path / "videos/1/turns.csv")
    ]
    written_rows = [
        (*map(float, numbers), direction.strip()) for *numbers, direction in lines
    ]
    assert written_rows == [tuple(row) for row in turns_df.orderBy("car_id").collect()]
    assert read_text_lines(tmp_path / "videos/11/turns.csv") == []
