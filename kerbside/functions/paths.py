"""Expressions that derive annotation paths and extract metadata from image paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.arrays import typed_literal
from kerbside.functions.text import replace_first

PathRule = Sequence[tuple[str, str]]

# Path rules for the dataset layouts: (old, new) pairs applied in order, each replacing only the first occurrence.
ANNOTATION_PATH = (("JPEGImages", "Annotations"), (".jpg", ".xml"))
ANNOTATION_LABEL_PATH = (("Annotations", "labels"), (".xml", ".txt"))
LABEL_PATH = (
    ("images", "labels"),
    ("JPEGImages", "labels"),
    ("raw", "labels"),
    (".jpg", ".txt"),
    (".png", ".txt"),
    (".JPG", ".txt"),
    (".JPEG", ".txt"),
)
MASK_PATH = (
    ("images", "mask"),
    ("JPEGImages", "mask"),
    (".jpg", ".txt"),
    (".JPG", ".txt"),
    (".JPEG", ".txt"),
)
OVERLAP_PATH = (("imgs", "labels"), ("jpg", "txt"))
TAG_PATH = (("imgs", "labels"), ("_iconl.jpeg", ".txt"))
FALLBACK_TAG_PATH = (*TAG_PATH, ("labels", "labels2"))
TARGET_PATH = (
    ("images", "targets"),
    ("JPEGImages", "targets"),
    (".jpg", ".txt"),
    (".png", ".txt"),
)


def derive_path(path: Column, rule: PathRule) -> Column:
    """Derive the path of a related file by applying the replacements in `rule`."""
    for old, new in rule:
        path = replace_first(path, old, new)
    return path


def file_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def strip_extension(name: Column) -> Column:
    """Remove the last extension from a file name."""
    return F.regexp_replace(name, r"\.[^.]*+\z", "")


def parse_image_id(path: Column) -> Column:
    """Parse the image ID from up to 18 digits directly after the last underscore, defaulting to 0."""
    return F.coalesce(
        F.regexp_extract(path, r"_([0-9]{1,18}+)[^_]*+\z", 1).try_cast("bigint"),
        F.lit(0),
    )


def match_names_in_path(path: Column, names: Sequence[str]) -> Column:
    """Return a boolean array indicating whether each name is a substring of the path."""
    return F.transform(
        typed_literal(list(names), "array<string>"), lambda name: path.contains(name)
    )


def find_first_name_index(path: Column, names: Sequence[str]) -> Column:
    """Return the index of the first entry in `names` that occurs in the path, or -1 if none does."""
    return (F.array_position(match_names_in_path(path, names), True) - 1).cast("int")
