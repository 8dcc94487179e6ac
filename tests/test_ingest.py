"""End-to-end tests that ingest files from disk into tables and query them through the CLI."""

import json
import shutil
import struct
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from kerbside import cli, ingest
from kerbside.plans import archive, labelling, live, tracking
from kerbside.sources import files
from kerbside.sources.logs import TRACK_LOG_FIELDS
from kerbside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_frame_image_row,
    records,
    read_text_lines,
    video,
    write_tables,
)

LOG = (
    "    3,     1,     1,     1,  2, 90,   10,   20,  110,   80,    0,    0\r\n"
    "    4,     1,     0,     1,  2, 91,   12,   20,  112,   80,    0,    0\r\n"
    "\r\n"
    "    5,     1,     0,     1,  2\r\n"
    "   50,     2,    -1,    -1,  0, 55,  300,  200,  320,  260,    0,    0"
)


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory) -> str:
    """Ingest a small synthetic archive and return the directory containing its tables."""
    metadata = {
        "title": "Gate",
        "duration": 2.0,
        "size": "640x480",
        "fps": 25,
        "camera": "gate",
    }
    root = write_files(
        tmp_path_factory.mktemp("archive"),
        {
            "Tor 1+ü/metadata.json": json.dumps(
                [metadata, {"started_at": "2025-03-01T12:00:00.7Z", "fps": 1}]
            ),
            "Tor 1+ü/out.log": LOG,
            "Tor 1+ü/deeper/out.log": LOG,
            "42/metadata.json": '[{"size": "20x10", "fps": "29.97", "duration": null}]',
            "no rate/metadata.json": '[{"size": "20x10"}]',
            "no metadata/out.log": LOG,
            "out.log": LOG,
        },
    )
    data_dir = str(tmp_path_factory.mktemp("tables"))
    for command in ("ingest_videos", "ingest_track_logs"):
        cli.main([command, root, data_dir])
    return data_dir


def test_videos_are_catalogued_from_metadata(spark, archive_dir):
    videos = {
        row.video_name: row for row in records(read_table(spark, archive_dir, "videos"))
    }
    metadata = {
        name: (row.camera, row.width, row.height, row.fps, row.frame_count)
        for name, row in videos.items()
    }
    assert metadata == {
        "Tor 1+ü": ("gate", 640, 480, 25.0, 50),
        "42": (None, 20, 10, 29.97, None),
    }
    assert videos["Tor 1+ü"].started_at == datetime(2025, 3, 1, 12, tzinfo=UTC)
    assert videos["42"].video_id == 42 and videos["42"].started_at is not None
    quarantined_df = spark.read.parquet(f"{archive_dir}/quarantine/videos")
    assert {row.video_name for row in records(quarantined_df)} == {
        "no rate",
        "no metadata",
    }


def test_ingests_only_valid_lines_from_each_video_folder(spark, archive_dir):
    track_log_df = read_table(spark, archive_dir, "track_log")
    assert sorted(row.frame for row in records(track_log_df)) == [3, 3, 4, 4, 50, 50]
    quarantined = records(spark.read.parquet(f"{archive_dir}/quarantine/track_lines"))
    assert sorted(row.file_path for row in quarantined) == [
        "/Tor 1+ü/out.log",
        "/no metadata/out.log",
    ]


def test_ingested_video_is_searchable_by_name(spark, archive_dir, tmp_path, capsys):
    options = {
        "--table": "Tor 1+ü",
        "--select": "car_id, isMoving, min(frame) AS start_frame",
        "--condition": "car_id > 0 GROUP BY car_id, isMoving ORDER BY start_frame",
        "--output-dir": str(tmp_path),
    }
    cli.main(
        [
            "car_search",
            archive_dir,
            *(arg for option in options.items() for arg in option),
        ]
    )
    assert "start_frame" in capsys.readouterr().out
    results = json.loads("".join(read_text_lines(tmp_path / "answer")))
    assert [tuple(entry.values()) for entry in results] == [(1, 1, 3), (1, 0, 4)]


def test_save_writes_result_and_refuses_to_overwrite(spark, archive_dir, tmp_path):
    arguments = [
        "frame_work_plan",
        archive_dir,
        "--nodes=1",
        "--workers-per-node=2",
        f"--save={tmp_path}/plan",
    ]
    cli.main(arguments)
    assert [row.frames for row in records(spark.read.parquet(f"{tmp_path}/plan"))] == [
        25,
        25,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(arguments)


def test_new_video_is_ingested_once_and_visible_to_searches_and_streams(
    spark, tmp_path
):
    root = tmp_path / "in"
    data_dir = str(tmp_path / "tables")
    for name, log in (("1", LOG), ("2", LOG), ("1", LOG + "\n" + LOG)):
        write_files(
            root,
            {
                f"{name}/metadata.json": '[{"size": "640x480", "fps": 3}]',
                f"{name}/out.log": log,
            },
        )
        for command in ("ingest_videos", "ingest_track_logs"):
            cli.main([command, str(root), data_dir])
        sightings_df = live.car_sightings_stream(spark, data_dir, str(tmp_path / "out"))
    assert [
        read_table(spark, data_dir, name).count() for name in ("videos", "track_log")
    ] == [2, 6]
    assert spark.read.parquet(f"{data_dir}/quarantine/track_lines").count() == 2
    assert_same_rows(
        sightings_df.select("video_id", "first_frame", "last_frame"),
        [(1, 3, 4), (2, 3, 4)],
    )
    moving_df = archive.car_search(spark, data_dir).filter("is_moving = 1")
    assert_same_rows(
        moving_df.select("video_id", "start_seconds"), [(1, 1.0), (2, 1.0)]
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_all_jobs())


def test_tracker_logs_round_trip_through_ingestion(spark, awkward_dir, tmp_path):
    track_log_df = tracking.track_vehicles_full(spark, awkward_dir, str(tmp_path))
    ingest.ingest_track_logs(spark, f"{tmp_path}/videos", str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), "track_log").select(
            "video_id", *TRACK_LOG_FIELDS
        ),
        track_log_df,
    )


def test_worker_logs_are_ingested_per_worker(spark, tmp_path):
    logs = {
        "7/boxes_0.log": "1 1\n2 0 0 9 9 80\n3 0\n",
        "7/boxes_11.log": "2 1\r\n5 1 1 8 8 70",
        "7/out.log": LOG,
    }
    ingest.ingest_worker_logs(
        spark,
        write_files(tmp_path / "in", logs | {"stray_1.log": "1 0"}),
        str(tmp_path),
    )
    assert read_table(spark, str(tmp_path), "worker_logs").count() == 5
    merged_df = labelling.merge_worker_logs(spark, str(tmp_path)).select(
        "video_id", "frame", "worker", "y_class"
    )
    assert_same_rows(merged_df, [(7, 1, 0, 2), (7, 2, 11, 5)])


def test_merged_logs_are_ingested_as_detections(spark, awkward_dir, tmp_path):
    merged_df = labelling.merge_worker_logs(spark, awkward_dir, str(tmp_path)).drop(
        "worker"
    )
    ingest.ingest_detections(spark, f"{tmp_path}/videos", str(tmp_path))
    detections_df = read_table(spark, str(tmp_path), "detections")
    assert_same_rows(
        detections_df.filter("is_moving = 1").select(*merged_df.columns), merged_df
    )


def test_ingest_detections_derives_is_moving_from_motion_masks(spark, tmp_path):
    motion_mask = np.zeros((10, 20), np.uint8)
    motion_mask[:, 10:] = 255
    frame_row = make_frame_image_row(
        7, 1, np.zeros((10, 20, 3), np.uint8), motion=motion_mask.tobytes()
    )
    data_dir = write_tables(tmp_path / "tables", frame_images=[frame_row])
    log = "1 2\n2 0 0 10 10 80\n2 10 0 20 10 80\n2 1\n2 0 0 10 10 80\n3 1\n"
    cli.main(
        [
            "ingest_detections",
            write_files(tmp_path / "in", {"7/boxes.log": log}),
            data_dir,
            "--names=boxes.log",
        ]
    )
    flags_df = read_table(spark, data_dir, "detections").select(
        "frame", "obj_id", "is_moving"
    )
    assert_same_rows(flags_df, [(1, 1, 0), (1, 2, 1), (2, 1, 1)])
    quarantined_df = spark.read.parquet(f"{data_dir}/quarantine/detector_lines").select(
        "line_text", "reason"
    )
    assert_same_rows(quarantined_df, [("3 1", "wrong_count")])


def test_cli_pipeline_from_frame_images_to_search(spark, sample_dir, tmp_path):
    def make_frame_row(frame: int) -> dict:
        image = np.full((208, 416, 3), 100, np.uint8)
        image[58:86, 98 + frame // 4 : 124 + frame // 4] = (220, 30, 30)
        return make_frame_image_row(
            1, frame, image, motion=((image[..., 0] > 200) * np.uint8(255)).tobytes()
        )

    videos = [video(1, width=416, height=208)]
    data_dir = write_tables(
        tmp_path, frame_images=map(make_frame_row, range(1, 11)), videos=videos
    )
    output_dir = f"{tmp_path}/results"
    shutil.copyfile(
        f"{sample_dir}/model_lists.parquet", tmp_path / "model_lists.parquet"
    )
    cli.main(["score_frames", data_dir, "--output-dir", data_dir])
    cli.main(["label_frames", data_dir, "--output-dir", output_dir])
    cli.main(["ingest_detections", f"{output_dir}/videos", data_dir])
    cli.main(["track_vehicles_full", data_dir, "--output-dir", output_dir])
    cli.main(["ingest_track_logs", f"{output_dir}/videos", data_dir])
    cli.main(["car_search", data_dir, "--output-dir", output_dir])
    (result,) = json.loads("".join(read_text_lines(Path(output_dir) / "answer")))
    assert (
        result["car_id"],
        result["is_moving"],
        result["start_frame"],
        result["last_frame"],
    ) == (1, 1, 6, 10)


def test_image_lists_are_ingested_with_image_dimensions(spark, tmp_path):
    # The synthetic images contain only headers, one of which is truncated.
    png = b"\x89PNG\r\n\x1a\n" + struct.pack(">I4sII", 13, b"IHDR", 640, 480)
    thumbnail = b"\xff\xc0" + struct.pack(">HBHH", 7, 8, 1, 1)
    jpeg = (
        b"\xff\xd8\xff\xe1\x00\x0b"
        + thumbnail
        + b"\xff\xff\xc2"
        + struct.pack(">HBHH", 17, 8, 375, 500)
    )
    contents = {
        "lists/boxes/2024_val.txt": "/images/b.jpg\r\n\r\n/images/a ü.png\n/images/cut.JPEG\n/images/gone.jpg",
        "lists/kinds/2023.txt": "/images/b.jpg",
        "lists/notes.txt": "/images/b.jpg",
        "images/a ü.png": png,
        "images/b.jpg": jpeg,
        "images/cut.JPEG": jpeg[:20],
    }
    ingest.ingest_images(spark, write_files(tmp_path / "in", contents), str(tmp_path))
    expected = [
        (1, "/images/b.jpg", "boxes", 2024, "val", 500, 375),
        (2, "/images/a ü.png", "boxes", 2024, "val", 640, 480),
        (5, "/images/b.jpg", "kinds", 2023, None, 500, 375),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "images"), expected)
    assert {
        row.image_id
        for row in records(spark.read.parquet(f"{tmp_path}/quarantine/images"))
    } == {3, 4}

    write_files(
        tmp_path / "in", {"lists/kinds/2023.txt": "/images/b.jpg\n/images/a ü.png"}
    )
    for _ in range(2):
        ingest.ingest_images(spark, str(tmp_path / "in"), str(tmp_path))
    new_row = (8, "/images/a ü.png", "kinds", 2023, None, 640, 480)
    assert_same_rows(read_table(spark, str(tmp_path), "images"), [*expected, new_row])


def test_raw_files_and_model_lists_are_ingested(spark, tmp_path):
    contents = {
        "a b/label.txt": "1 2\r\nü",
        "batch.bin": b"\x00\xff",
        "latin1.txt": b"\xfc",
    }
    ingest.ingest_raw_files(
        spark, write_files(tmp_path / "files", contents), str(tmp_path)
    )
    expected = [
        ("/a b/label.txt", "1 2\r\nü", None),
        ("/batch.bin", None, b"\x00\xff"),
        ("/latin1.txt", None, None),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "raw_files"), expected)

    model_lists = {"objects.names": "person\ncar\n", "anchors.txt": "1 2"}
    ingest.ingest_model_lists(
        spark, write_files(tmp_path / "lists", model_lists), str(tmp_path)
    )
    expected = [("objects", 0, "person"), ("objects", 1, "car"), ("anchors", 0, "1 2")]
    assert_same_rows(read_table(spark, str(tmp_path), "model_lists"), expected)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, setting):
    paths = [f"/pictures/{i * 7919 % 1000}.jpg" for i in range(3000)]
    root = write_files(tmp_path, {"train.txt": "\n".join(paths)})
    setting("spark.sql.files.maxPartitionBytes", "4096")
    assert_same_rows(
        files.read_lines(spark, root),
        [("/train.txt", line_no, path) for line_no, path in enumerate(paths, 1)],
    )


@pytest.mark.parametrize(
    "read",
    [
        files.read_video_folders,
        files.read_track_log_lines,
        files.read_worker_logs,
        files.read_raw_files,
    ],
)
def test_missing_folder_returns_empty_dataframe(spark, tmp_path, read):
    assert read(spark, f"{tmp_path}/nowhere").isEmpty()
