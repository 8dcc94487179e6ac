"""Readers for image sidecar files: labels, XML annotations, masks, overlaps, tags and targets."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.functions import paths
from kerbside.functions.arrays import bind, take_while, multi_hot, positions
from kerbside.functions.boxes import Box
from kerbside.functions.text import (
    DIGITS,
    INTEGER,
    NUMBER,
    parse_first_number,
    parse_leading_integers,
    take_matching_lines,
    matches,
    build_line_pattern,
    tokens,
)
from kerbside.operators.joins import fits_broadcast

MASK_CLASSES = 32
OVERLAP_CLASSES = 20
TAG_COUNT = 40
XML_CORNERS = ("xmin", "ymin", "xmax", "ymax")
PATH_HASH_BUCKETS = 1 << 20


def _join_file(
    images: DataFrame, files: DataFrame, rule: paths.PathRule, how: str
) -> DataFrame:
    images_with_paths = images.withColumn(
        "file_path", paths.derive_path(F.col("image_path"), rule)
    )
    return images_with_paths.join(files, "file_path", how)


def _path_bucket(path: Column) -> Column:
    """Hash a path's directory and extension, ignoring digits, into one of `PATH_HASH_BUCKETS` buckets."""
    return F.pmod(
        F.xxhash64(F.regexp_replace(path, r"[0-9]+|(?<=/)[^/]*(?=\.[^./]*\z)", "")),
        F.lit(PATH_HASH_BUCKETS),
    )


def prefilter_files(
    images: DataFrame, raw_files: DataFrame, *rules: paths.PathRule
) -> DataFrame:
    """Return `file_path` and `body` for a superset of the sidecar files that `rules` derive from the image paths.

    Filtering during the scan keeps later joins from shuffling unrelated file bodies. The hashes of the required
    paths are broadcast if they fit; otherwise their hash buckets, which are bounded in number, are broadcast.
    """
    derived_paths = (paths.derive_path(F.col("image_path"), rule) for rule in rules)
    required_paths = images.select(
        F.explode(F.array(*derived_paths)).alias("file_path")
    )
    size_proxy = images.select(*(F.lit(index) for index in range(len(rules))))
    join_key = (F.xxhash64 if fits_broadcast(size_proxy) else _path_bucket)(
        F.col("file_path")
    )
    required_keys = F.broadcast(
        required_paths.select(join_key.alias("passing")).distinct()
    )
    return raw_files.select("file_path", "body").join(
        required_keys, join_key == F.col("passing"), "left_semi"
    )


def _prefilter_readable_files(
    images: DataFrame, raw_files: DataFrame, *rules: paths.PathRule
) -> DataFrame:
    return prefilter_files(images, raw_files.where(F.col("body").isNotNull()), *rules)


def with_file(
    images: DataFrame, raw_files: DataFrame, rule: paths.PathRule
) -> DataFrame:
    """Add the sidecar `file_path` derived by `rule` and the file's `body`, which is null if missing or unreadable."""
    # A left join can only broadcast the files side, whose compressed size is misleading, so force a sort-merge join.
    return _join_file(
        images,
        _prefilter_readable_files(images, raw_files, rule).hint("merge"),
        rule,
        "left",
    )


def with_readable_file(
    images: DataFrame, raw_files: DataFrame, rule: paths.PathRule
) -> DataFrame:
    """Add the same columns as `with_file`, keeping only images whose sidecar file is readable."""
    return _join_file(
        images, _prefilter_readable_files(images, raw_files, rule), rule, "inner"
    )


def find_images_without_file(
    images: DataFrame, raw_files: DataFrame, rule: paths.PathRule
) -> DataFrame:
    """Return images without a readable sidecar file, with a `reason` of 'missing' or 'unreadable'."""
    files = raw_files.select("file_path", F.col("body").isNotNull().alias("readable"))
    reason = F.when(F.col("readable").isNull(), "missing").when(
        ~F.col("readable"), "unreadable"
    )
    flagged_images = _join_file(images, files, rule, "left").withColumn(
        "reason", reason
    )
    return flagged_images.dropna(subset="reason").select(
        "image_id", "image_path", "file_path", "reason"
    )


def label_boxes(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Parse each label file's `class x y w h` lines up to the first malformed one, keeping the image columns."""
    lines = take_matching_lines(
        F.col("body"), build_line_pattern(INTEGER, NUMBER, NUMBER, NUMBER, NUMBER)
    )
    exploded = with_readable_file(images, raw_files, paths.LABEL_PATH).select(
        *images.columns,
        "file_path",
        F.posexplode(F.transform(lines, tokens)).alias("at", "fields"),
    )
    fields = F.col("fields")
    return exploded.select(
        *images.columns,
        (F.col("at") + 1).alias("box_no"),
        F.col("file_path").alias("label_path"),
        fields[0].cast("int").alias("y_class"),
        *(
            fields[index].cast("double").alias(name)
            for index, name in enumerate(Box._fields, 1)
        ),
    )


_XML_OBJECT = pa.struct(dict.fromkeys(("name", "difficult", *XML_CORNERS), pa.string()))
_XML_ANNOTATION = pa.struct(
    {"width": pa.string(), "height": pa.string(), "objects": pa.list_(_XML_OBJECT)}
)


def _parse_xml_fields(bodies: pa.Array) -> pa.Array:
    """Extract annotation fields as strings. Spark's XML reader is not used because it accepts malformed documents."""

    def parse_document(body: str) -> dict | None:
        try:
            root = ElementTree.fromstring(body)
        except (ElementTree.ParseError, ValueError):
            return None
        objects = [
            extract_fields(element, "name", "difficult")
            | extract_fields(element.find("bndbox"), *XML_CORNERS)
            for element in root.findall("object")
        ]
        return extract_fields(root.find("size"), "width", "height") | {
            "objects": objects
        }

    def extract_fields(element: ElementTree.Element | None, *tags: str) -> dict:
        return (
            {}
            if element is None
            else {tag: element.findtext(tag) or None for tag in tags}
        )

    return pa.array(map(parse_document, bodies.to_pylist()), _XML_ANNOTATION)


def parse_xml_annotations(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Parse each image's XML annotation into `width`, `height` and `objects`, with any error code in `fault`."""

    def cast_if_valid(text: Column, pattern: str, data_type: str) -> Column:
        return F.when(matches(text, build_line_pattern(pattern)), text.cast(data_type))

    def cast_object(obj: Column) -> Column:
        corners = (
            cast_if_valid(obj[tag], NUMBER, "double").alias(tag) for tag in XML_CORNERS
        )
        difficult = cast_if_valid(obj["difficult"], INTEGER, "int")
        return F.struct(
            obj["name"].alias("name"), difficult.alias("difficult"), *corners
        )

    def is_incomplete(obj: Column) -> Column:
        return F.greatest(*(obj[field.name].isNull() for field in _XML_OBJECT))

    parse_xml_udf = F.arrow_udf(_parse_xml_fields, from_arrow_type(_XML_ANNOTATION))
    parsed = with_file(images, raw_files, paths.ANNOTATION_PATH).select(
        "image_id",
        "file_path",
        F.col("body").isNull().alias("absent"),
        parse_xml_udf(F.coalesce("body", F.lit(""))).alias("xml"),
    )
    dimensions = {
        name: F.nullif(cast_if_valid(F.col("xml")[name], DIGITS, "int"), F.lit(0))
        for name in ("width", "height")
    }
    error_code = (
        F.when(F.col("absent"), "unreadable")
        .when(F.col("xml").isNull(), "not_well_formed")
        .when(F.col("width").isNull() | F.col("height").isNull(), "bad_size")
        .when(F.exists("objects", is_incomplete), "bad_object")
    )
    annotations = parsed.withColumns(
        {**dimensions, "objects": F.transform("xml.objects", cast_object)}
    )
    return annotations.select(
        "image_id", "file_path", *dimensions, "objects", error_code.alias("fault")
    )


def parse_mask_lines(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Parse the `class run,run,...` lines of each readable mask file, up to the first malformed one.

    Returns `line_no`, `y_class`, `runs` and the image's pixel count as `pixels`. A file with no parsed lines
    produces one row in which the first three are null.
    """

    def parse_line(line: Column) -> Column:
        return bind(
            tokens(line),
            lambda parts: F.struct(
                parts[0].cast("int").alias("y_class"),
                F.split(parts[1], ",").cast("array<int>").alias("runs"),
            ),
        )

    lines = F.transform(
        take_matching_lines(
            F.col("body"), build_line_pattern(INTEGER, f"{DIGITS}(?:,{DIGITS})*+")
        ),
        parse_line,
    )
    valid_lines = take_while(
        lines, lambda line: line["y_class"].between(0, MASK_CLASSES - 1)
    )
    pixel_count = F.col("width").cast("bigint") * F.col("height")
    exploded = with_readable_file(images, raw_files, paths.MASK_PATH).select(
        "image_id",
        pixel_count.alias("pixels"),
        F.posexplode_outer(valid_lines).alias("line_no", "line"),
    )
    return exploded.select("image_id", "pixels", "line_no", "line.*")


def with_class_overlaps(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Add `strengths`, the maximum overlap per class in each image's overlap file, clamped to a minimum of 0."""

    def compute_max_overlaps(lines: Column) -> Column:
        def compute_class_max(class_id: Column) -> Column:
            overlaps = F.transform(
                lines, lambda line: F.when(line[0] == class_id, line[1])
            )
            return F.greatest(F.array_max(overlaps), F.lit(0.0))

        return F.transform(positions(OVERLAP_CLASSES), compute_class_max)

    lines = take_matching_lines(
        F.coalesce("body", F.lit("")), build_line_pattern(INTEGER, NUMBER)
    )
    max_overlaps = bind(
        F.transform(lines, tokens).cast("array<array<double>>"), compute_max_overlaps
    )
    return with_file(images, raw_files, paths.OVERLAP_PATH).select(
        *images.columns, max_overlaps.alias("strengths")
    )


def encode_image_tags(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Encode each image's tags as a multi-hot vector, preferring its primary tag file over the fallback folder."""
    rules = (paths.TAG_PATH, paths.FALLBACK_TAG_PATH)
    candidate_paths = F.array(
        *(paths.derive_path(F.col("image_path"), rule) for rule in rules)
    )
    candidates = images.select(
        "image_id", F.posexplode(candidate_paths).alias("choice", "file_path")
    )
    files = _prefilter_readable_files(images, raw_files, *rules).select(
        "file_path", parse_leading_integers(F.col("body")).alias("tags")
    )
    matched_file = F.when(
        F.col("tags").isNotNull(), F.struct("choice", "file_path", "tags")
    )
    joined = candidates.join(files.hint("merge"), "file_path", "left")
    preferred_files = joined.groupBy("image_id").agg(F.min(matched_file).alias("file"))
    vector = multi_hot(F.col("file.tags"), TAG_COUNT)
    return preferred_files.select(
        "image_id",
        F.col("file.file_path").alias("tag_path"),
        vector.alias("tag_vector"),
    )


def with_regression_target(images: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Add each image's regression `target`, which is null if its target file does not start with a number."""
    target = parse_first_number(F.col("body")).alias("target")
    return with_file(images, raw_files, paths.TARGET_PATH).select(
        *images.columns, target
    )
