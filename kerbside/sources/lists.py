"""Readers and parsers for model lists: class names, anchors, the class tree and the vocabulary.

Their size depends on the model rather than the data volume, so they are embedded in query plans as literals.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import read_table

MAX_LIST_LINES = 200_000

Anchors = list[tuple[float, float]]


def read_lists(spark: SparkSession, data_dir: str, *names: str) -> list[list[str]]:
    """Collect each named list in line order. Raises ValueError if the total line count exceeds `MAX_LIST_LINES`."""
    model_lists = read_table(spark, data_dir, "model_lists")
    rows = (
        model_lists.filter(F.col("list_name").isin(*names))
        .limit(MAX_LIST_LINES + 1)
        .collect()
    )
    if len(rows) > MAX_LIST_LINES:
        raise ValueError(
            f"the model lists {', '.join(names)} have more than {MAX_LIST_LINES} lines"
        )
    sorted_rows = sorted(set(rows))
    return [
        [row.line_text for row in sorted_rows if row.list_name == name]
        for name in names
    ]


def read_list(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Collect a single list in line order."""
    return read_lists(spark, data_dir, name)[0]


def parse_anchors(lines: list[str]) -> Anchors:
    """Parse the (width, height) of each anchor box, measured in grid cells."""
    return [(float(width), float(height)) for width, height in map(str.split, lines)]


def read_anchors(spark: SparkSession, data_dir: str) -> Anchors:
    """Read the detector's anchor boxes."""
    return parse_anchors(read_list(spark, data_dir, "anchors"))


def parse_numbers(lines: list[str]) -> list[int]:
    """Parse one integer per line."""
    return [int(line) for line in lines]


def parse_named_values(lines: list[str]) -> list[tuple[str, float]]:
    """Parse `name value` lines into (name, value) pairs."""
    return [
        (name, float(value)) for name, value in (line.split(" ", 1) for line in lines)
    ]
