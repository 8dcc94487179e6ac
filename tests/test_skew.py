"""Skewed videos, heavy duplication and catalogues too large to broadcast must not affect results or partition balance."""

import pytest
from pyspark.sql import functions as F

from kerbside.functions.paths import LABEL_PATH
from kerbside.operators import joins
from kerbside.operators.cleaning import clean_detections
from kerbside.operators.worker_logs import merge_logs, parse_record_fragments
from kerbside.plans import (
    archive,
    cars,
    labelling,
    labels,
    live,
    stills,
    tracking,
    traffic,
)
from kerbside.sources.annotations import prefilter_files
from kerbside.sources.tables import read_tables
from tests.support import assert_same_rows, box, records, video, write_tables


@pytest.fixture
def nothing_fits(monkeypatch, setting):
    """Return a function that makes every table exceed the broadcast threshold and limits hot groups to two."""

    def disable_broadcast() -> None:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "HOT_GROUPS", 2)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    return disable_broadcast


def test_broadcast_size_estimate_includes_string_lengths(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(
        spark.range(10).withColumn("text", F.lit(None).cast("string"))
    )
    assert not joins.fits_broadcast(
        spark.range(10).withColumn("text", F.lit("x" * 100))
    )
    assert not joins.fits_broadcast(spark.range(100))


@pytest.mark.parametrize(
    "job",
    [
        labelling.frame_box_decode,
        tracking.track_vehicles,
        cars.car_exit_reasons,
        archive.track_log_export,
        traffic.origin_destination_zones,
        stills.motion_masks,
        live.traffic_windows_stream,
        labels.tag_vectors,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_when_tables_exceed_broadcast_threshold(
    spark, awkward_dir, nothing_fits, job
):
    expected = job(spark, awkward_dir).toArrow()
    nothing_fits()
    assert expected.num_rows
    assert_same_rows(job(spark, awkward_dir), expected)


def test_cleaning_spreads_skewed_video_across_partitions_with_large_catalogue(
    spark, tmp_path, nothing_fits, setting
):
    frame_counts = {1: 4000, 2: 50, 3: 50, 4: 50, 99: 500}
    rows = [
        box(video_id, frame, 1, 0, 0)
        for video_id, count in frame_counts.items()
        for frame in range(1, count + 1)
    ]
    input_dir = write_tables(tmp_path, detections=rows, videos=map(video, range(1, 5)))
    nothing_fits()
    setting("spark.sql.adaptive.enabled", "false")
    cleaned_df = clean_detections(
        *read_tables(spark, input_dir, "detections", "videos")
    )
    partitions = records(
        cleaned_df.groupBy(F.spark_partition_id().alias("task")).agg(
            F.sum("obj_id").alias("boxes")
        )
    )
    assert sum(partition.boxes for partition in partitions) == 4150
    assert max(partition.boxes for partition in partitions) < 1000


def test_record_spanning_many_blocks_is_parsed_in_bounded_fragments(spark):
    line_no = F.col("id")
    text = (
        F.when(line_no == 1, "1 20000")
        .when(line_no == 20_002, "2 0")
        .otherwise(F.concat(F.lit("2 1 1 9 9 "), "id"))
    )
    valid_df = spark.range(1, 20_003).select(
        F.lit(1).alias("video_id"), line_no.alias("line_no"), text.alias("line_text")
    )
    headerless_df = valid_df.filter("line_no BETWEEN 2 AND 10001").withColumn(
        "worker", F.lit(0)
    )
    logs_df = (
        valid_df.withColumn("worker", F.lit(1))
        .unionByName(headerless_df)
        .unionByName(headerless_df)
    )

    assert (
        parse_record_fragments(logs_df).agg(F.max(F.size("lines"))).first()[0] == 4096
    )
    merged = merge_logs(logs_df)
    assert_same_rows(merged.frames, [(1, 1, 20_000), (1, 2, 0)])
    assert_same_rows(
        merged.boxes.select("obj_id", "confidence"),
        [(obj_id, obj_id + 1) for obj_id in range(1, 20_001)],
    )
    assert_same_rows(
        merged.quarantine.groupBy("worker", "reason").count(),
        [(0, "stray_line", 10_000)],
    )


def test_unrelated_files_are_filtered_out_during_scan(
    spark, tmp_path, nothing_fits, capsys
):
    paths = [
        "/set1/labels/a.txt",
        "/set2/labels/b.txt",
        "/set1/labels/a.csv",
        "/videos/gate/out.log",
    ]
    raw_files = [{"file_path": path, "body": "0 0 0 0 0\n" * 10_000} for path in paths]
    input_dir = write_tables(
        tmp_path,
        raw_files=raw_files,
        images=[{"image_id": 1, "image_path": "/set1/images/a.jpg"}],
    )
    for expected_paths in (paths[:1], paths[:2]):
        files_df = prefilter_files(
            *read_tables(spark, input_dir, "images", "raw_files"), LABEL_PATH
        )
        files_df.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert sorted(row.file_path for row in records(files_df)) == expected_paths
        nothing_fits()
