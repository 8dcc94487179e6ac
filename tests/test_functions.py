"""Tests for column functions, using inputs whose results can be verified by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kerbside.functions import arrays, boxes, numbers, paths, text
from kerbside.functions.boxes import Box
from kerbside.functions.sql import register_functions
from kerbside.functions.vehicles import turn_direction
from tests import by_hand


@pytest.fixture(scope="module")
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def literal_box(*values: float) -> Box:
    return Box(*(F.lit(float(value)) for value in values))


@pytest.fixture(scope="module")
def box_pairs(spark):
    """Generate small boxes on a coarse grid so that many pairs are equal, nested, touching or empty."""
    rng = random.Random(8)
    rows = [tuple(float(rng.randrange(5)) for _ in range(8)) for _ in range(2000)]
    return spark.createDataFrame(rows, ["x1", "y1", "w1", "h1", "x", "y", "w", "h"])


def test_iou_is_symmetric_bounded_and_matches_sql(spark, box_pairs):
    register_functions(spark)
    a = Box(*(F.col(f"{name}1") for name in Box._fields))
    b = Box.of()
    variants = [boxes.iou(a, b), boxes.iou(b, a), boxes.edges_iou(a.edges(), b.edges())]
    variants.append(F.expr("iou_center(x1, y1, w1, h1, x, y, w, h)"))
    result_df = box_pairs.withColumns(
        {"ious": F.array(*variants), "touch": boxes.intersects(a.edges(), b.edges())}
    )
    for row in result_df.collect():
        expected = by_hand.iou(row[:4], row[4:8])
        assert row.ious == [expected] * 4 and 0 <= expected <= 1
        assert row.touch or not expected


def test_box_areas_distance_and_bounds(evaluate):
    a = literal_box(2, 2, 4, 4)
    b = literal_box(4, 4, 4, 2)
    metrics = (
        boxes.intersection_area(a.edges(), b.edges()),
        boxes.union(a, b),
        boxes.box_distance(a, b),
        boxes.iou(a, a),
    )
    assert evaluate(*metrics) == [2, 22, math.sqrt(12), 1]
    assert evaluate(*boxes.enclosing_box(a.edges(), b.edges())) == [0, 0, 6, 5]
    assert evaluate(*(boxes.clamp(F.lit(value), 0, 9) for value in (-1, 4, 12))) == [
        0,
        4,
        9,
    ]


def test_ties_resolve_to_lowest_index_and_top_k_is_padded(evaluate):
    scores = F.lit([0.25, 0.5, 0.0, 0.5])
    assert evaluate(arrays.argmax(scores), arrays.top_k_indices(scores, 3)) == [
        1,
        [1, 3, 0],
    ]
    assert evaluate(arrays.top_k_indices(scores, 6)) == [[1, 3, 0, 2, -1, -1]]


def test_channels_are_scaled_independently(evaluate):
    planes = F.lit([1.0, 2.0, 5.0, 7.0, 7.0, 7.0, 0.5, -0.5, 0.0])
    assert evaluate(arrays.min_max_scale_per_channel(planes, 3)) == [
        [0, 0.25, 1, 7, 7, 7, 1, 0, 0.5]
    ]


def test_label_encoding_and_smoothing(evaluate):
    assert evaluate(arrays.one_hot(F.lit(1), 3), arrays.one_hot(F.lit(3), 3)) == [
        [0, 1, 0],
        [0, 0, 0],
    ]
    assert evaluate(arrays.multi_hot(F.lit([2, -1, 0, 2]), 3)) == [[1, 0, 1]]
    assert evaluate(arrays.smooth_labels(F.lit([0, 1]), 0.5)) == [[0.25, 0.75]]


def test_masked_squared_error_and_smooth_l1(evaluate):
    targets = F.array(F.lit(1.0), F.lit(None), F.lit(0.0))
    assert evaluate(arrays.masked_squared_error(targets, F.lit([0.5, 9.0, 2.0]))) == [
        4.25
    ]
    assert evaluate(
        *(arrays.smooth_l1(F.lit(error)) for error in (-0.5, 1.0, -3.0))
    ) == [0.25, 1, 5]


def test_splits_are_contiguous_and_balanced(spark):
    rows = [
        (index, size, num_splits)
        for size in (1, 3, 10, 47)
        for num_splits in (1, 4, 10)
        for index in range(size)
    ]
    df = spark.createDataFrame(rows, "at bigint, size bigint, parts bigint")
    for index, size, num_splits, split in df.select(
        "*", numbers.split_index(*map(F.col, df.columns))
    ).collect():
        assert size * split // num_splits <= index < size * (split + 1) // num_splits


def test_bitmap_count_distinct_is_exact(spark):
    values = [-(2**40), -65, -64, -1, -1, 0, 63, 63, 64, 2**62]
    by_word = spark.createDataFrame([(value,) for value in values], "n bigint").groupBy(
        numbers.bitmap_word_index("n")
    )
    assert by_word.agg(numbers.bitmap_count_distinct("n").alias("count")).agg(
        F.sum("count")
    ).first()[0] == len(set(values))


def test_derive_path_replaces_only_first_occurrence(spark, evaluate):
    register_functions(spark)
    path = F.lit("/images/images/raw.jpg/a.JPG")
    column_expr = paths.derive_path(path, paths.LABEL_PATH)
    sql_expr = F.call_function("label_path", path)
    assert evaluate(column_expr, sql_expr) == ["/labels/images/labels.txt/a.txt"] * 2


def test_file_name_parsing(evaluate):
    path = F.lit("/v1.0/set_7/car_00123x.a.jpg")
    parts = (
        paths.file_stem(path),
        paths.strip_extension(paths.file_name(path)),
        paths.parse_image_id(path),
    )
    assert evaluate(*parts) == ["car_00123x", "car_00123x.a", 123]
    assert evaluate(
        *(paths.parse_image_id(F.lit(name)) for name in ("7.jpg", "a_7/b_.jpg"))
    ) == [0, 0]


def test_code_to_indices_round_trip(evaluate):
    indices = text.code_to_indices(F.lit("a09z"), 6)
    assert evaluate(indices, text.indices_to_code(indices)) == [
        [10, 0, 9, 35, 36, 36],
        "a09z..",
    ]


def test_text_is_split_stripped_and_padded(evaluate):
    assert evaluate(text.split_quoted_fields(F.lit('a,"b,c",,"d,e'))) == [
        ["a", '"b,c"', "", '"d,e']
    ]
    assert evaluate(
        text.remove_chars(F.lit(" a\tb c\n")), text.remove_chars(F.lit("a-b"), "-")
    ) == ["abc", "ab"]
    assert evaluate(text.parse_leading_integers(F.lit(" 7\t-3\r\n4x 5"))) == [[7, -3]]
    assert evaluate(text.left_pad(F.lit(-7), 4), text.left_pad(F.lit(12345), 4)) == [
        "  -7",
        "12345",
    ]


@pytest.mark.parametrize(
    "dot, cross, direction",
    [
        (0.708, 0.7, "straight"),
        (0.707, 0.7, "right"),
        (0.0, -1.0, "left"),
        (-0.71, 0.7, "U turn"),
    ],
)
def test_turn_direction_matches_sql(spark, evaluate, dot, cross, direction):
    register_functions(spark)
    products = F.lit(dot), F.lit(cross)
    assert (
        evaluate(
            turn_direction(*products), F.call_function("turn_direction", *products)
        )
        == [direction] * 2
    )
