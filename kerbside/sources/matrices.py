"""Parsers for dataset files not tied to an image: numeric matrices, notes, binary image batches and token streams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import one_hot, smooth_labels
from kerbside.functions.numbers import int_divide
from kerbside.functions.text import (
    non_blank_lines,
    parse_leading_integers,
    parse_numeric_fields,
    split_quoted_fields,
    remove_chars,
)
from kerbside.operators.ordered import with_running_aggregates

NUM_CLASSES = 10

# A batch record is a label byte followed by three colour channels of 32 x 32 bytes.
RECORD_PIXELS = 3 * 32 * 32
RECORD_BYTES = 1 + RECORD_PIXELS
_RECORDS_PER_BATCH = 1024


def _filter_files_by_extension(
    raw_files: DataFrame, extension: str, content_col: str = "body"
) -> DataFrame:
    matching_files = raw_files.filter(
        F.col("file_path").endswith(extension) & F.col(content_col).isNotNull()
    )
    return matching_files.select("file_path", content_col)


def _explode_with_row_number(
    files: DataFrame, lines: Column, *columns: str
) -> DataFrame:
    rows = files.select(
        "file_path", *columns, F.posexplode(lines).alias("row_no", "line")
    )
    return rows.withColumn("row_no", F.col("row_no").cast("bigint") + 1)


def parse_numeric_rows(raw_files: DataFrame) -> DataFrame:
    """Parse `.csv` lines into `values`, truncated or zero-padded to the field count of the file's first line."""
    files = _filter_files_by_extension(raw_files, ".csv").withColumn(
        "lines", non_blank_lines(F.col("body"))
    )
    with_column_count = files.withColumn(
        "columns", F.size(F.split(F.get("lines", 0), ","))
    )
    padded_values = F.concat(
        parse_numeric_fields(F.col("line")),
        F.array_repeat(F.lit(0.0), F.col("columns")),
    )
    return _explode_with_row_number(
        with_column_count, F.col("lines"), "columns"
    ).select(
        "file_path",
        "row_no",
        F.slice(padded_values, 1, F.col("columns")).alias("values"),
    )


def split_features_and_label(
    df: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Split `values` into a label (`class_no` and `one_hot`, from the first element) and the remaining `features`."""
    label = F.col("values")[0]
    labelled = df.withColumns(
        {
            "features": F.slice("values", 2, F.size("values")),
            "class_no": F.when((label > -1) & (label < num_classes), label.cast("int")),
        }
    )
    return labelled.withColumn("one_hot", one_hot(F.col("class_no"), num_classes)).drop(
        "values"
    )


def format_matrix_line(values: Column) -> Column:
    """Format a vector as a comma-separated line, with just enough digits for the values to round-trip."""
    return F.lower(F.array_join(values.cast("array<string>"), ","))


def parse_note_fields(raw_files: DataFrame) -> DataFrame:
    """Split `.notes` lines on unquoted commas, returning each field both raw and with spaces and tabs removed."""
    lines = _explode_with_row_number(
        _filter_files_by_extension(raw_files, ".notes"), non_blank_lines(F.col("body"))
    )
    exploded_fields = F.posexplode(split_quoted_fields(F.col("line"))).alias(
        "field_no", "field_text"
    )
    fields = lines.select("file_path", "row_no", exploded_fields)
    return fields.withColumns(
        {
            "field_no": F.col("field_no") + 1,
            "stripped": remove_chars(F.col("field_text")),
        }
    )


def parse_token_files(raw_files: DataFrame) -> DataFrame:
    """Parse each `.tok` file into `tokens`, stopping at the first non-integer token."""
    return _filter_files_by_extension(raw_files, ".tok").select(
        "file_path", parse_leading_integers(F.col("body")).alias("tokens")
    )


def count_batch_records(raw_files: DataFrame) -> DataFrame:
    """Count the complete `records` in each `.bin` file and the `spare_bytes` of any trailing partial record."""
    num_bytes = F.octet_length("payload")
    return _filter_files_by_extension(raw_files, ".bin", "payload").select(
        "file_path",
        int_divide(num_bytes, RECORD_BYTES).alias("records"),
        (num_bytes % RECORD_BYTES).alias("spare_bytes"),
    )


def _split_binary_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    intensity_lookup = (np.arange(256) / 255).astype(np.float32)
    for batch in batches:
        counts = batch["records"].to_numpy()
        record_buffers = (
            np.frombuffer(payload.as_buffer(), np.uint8, count * RECORD_BYTES)
            for payload, count in zip(batch["payload"], counts)
        )
        records = np.concatenate(list(record_buffers)).reshape(-1, RECORD_BYTES)
        file_indices = np.repeat(np.arange(len(batch)), counts)
        record_numbers = (
            np.arange(len(records)) - (np.cumsum(counts) - counts)[file_indices] + 1
        )
        for start in range(0, len(records), _RECORDS_PER_BATCH):
            chunk = slice(start, start + _RECORDS_PER_BATCH)
            pixels = pa.FixedSizeListArray.from_arrays(
                intensity_lookup[records[chunk, 1:]].ravel(), RECORD_PIXELS
            )
            yield pa.record_batch(
                {
                    "file_path": batch["file_path"].take(file_indices[chunk]),
                    "record_no": record_numbers[chunk],
                    "row_no": batch["earlier"].to_numpy()[file_indices[chunk]]
                    + record_numbers[chunk],
                    "class_no": records[chunk, 0].astype(np.int32),
                    "pixels": pixels.cast(pa.list_(pa.float32())),
                }
            )


def parse_batch_records(raw_files: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Parse all `.bin` files into one numbered dataset, with pixels scaled to [0, 1] and smoothed labels.

    `record_counts` is the output of `count_batch_records`. Row numbers are derived from it to avoid sorting pixel data.
    """
    running_totals = with_running_aggregates(
        record_counts, [], ["file_path"], {"through": ("sum", "records")}
    )
    offsets = running_totals.select(
        "file_path", "records", (F.col("through") - F.col("records")).alias("earlier")
    )
    files = _filter_files_by_extension(raw_files, ".bin", "payload").join(
        offsets.filter(F.col("records") > 0), "file_path"
    )
    schema = "file_path string, record_no bigint, row_no bigint, class_no int, pixels array<float>"
    records = files.mapInArrow(_split_binary_records, schema)
    return records.withColumn(
        "smooth_label", smooth_labels(one_hot(F.col("class_no"), NUM_CLASSES))
    )
