"""Test helpers for building small tables, reading results and comparing rows."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbside.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, 11, 59, 50, tzinfo=UTC)

_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp, user_id bigint, value double",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns other than `received_at` are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, _SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist(
        [{"received_at": BASE_TIMESTAMP, **row} for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def table_names() -> list[str]:
    return list(_SCHEMAS)


def video(video_id: int, **changes) -> dict:
    defaults = {
        "video_name": f"video_{video_id}",
        "started_at": BASE_TIMESTAMP,
        "width": 1000,
        "height": 600,
        "fps": 25.0,
    }
    return {"video_id": video_id, **defaults, **changes}


def box(
    video_id: int,
    frame: int,
    obj_id: int,
    x: int,
    y: int,
    w: int = 100,
    h: int = 60,
    **changes,
) -> dict:
    """Build a `detections` or `track_log` row, defaulting to a high-confidence moving car."""
    corners = {"x_min": x, "y_min": y, "x_max": x + w, "y_max": y + h}
    defaults = {
        "y_class": 2,
        "confidence": 90,
        "is_moving": 1,
        "car_id": -1,
        "dx": 0,
        "dy": 0,
    }
    return {
        "video_id": video_id,
        "frame": frame,
        "obj_id": obj_id,
        **corners,
        **defaults,
        **changes,
    }


def make_frame_image_row(
    video_id: int, frame: int, image: np.ndarray, **changes
) -> dict:
    """Build a `frame_images` row from a (height, width, 3) byte array."""
    height, width, _ = image.shape
    size = {"width": width, "height": height}
    return {
        "video_id": video_id,
        "frame": frame,
        **size,
        "pixels": image.tobytes(),
        **changes,
    }


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def records(source: DataFrame | pa.Table) -> list[SimpleNamespace]:
    table = source.toArrow() if isinstance(source, DataFrame) else source
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def select(data_dir: str, query: str) -> list[SimpleNamespace]:
    return records(run_duckdb_query(data_dir, query))


def read_model_list(data_dir: str, list_name: str) -> list[str]:
    return [
        row.line_text
        for row in select(
            data_dir,
            f"FROM model_lists WHERE list_name = '{list_name}' ORDER BY line_no",
        )
    ]


def grouped(rows: Iterable[SimpleNamespace], *keys: str) -> dict:
    """Group rows by the given columns, using tuple keys when there is more than one column."""
    groups = defaultdict(list)
    for row in rows:
        values = tuple(getattr(row, key) for key in keys)
        groups[values if len(keys) > 1 else values[0]].append(row)
    return groups


def read_text_lines(path: Path) -> list[str]:
    """Read the lines of a file, or of a directory's part files in filename order."""
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [line for part in parts for line in part.read_text().splitlines()]


def _to_tuples(source: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(source, DataFrame | pa.Table):
        source = (tuple(vars(row).values()) for row in records(source))
    return [tuple(map(_to_naive_utc, row)) for row in source]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so rounding errors cannot reorder rows that differ in them."""
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that rows match in any order, including duplicate counts, within floating-point tolerance."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(_to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; (got, wanted): {mismatches[:2]}"
    assert not mismatches, f"(got, wanted): {mismatches[:2]}"
