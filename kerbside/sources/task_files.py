"""Direct file I/O from Spark tasks, in a folder shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from kerbside.sources.storage import qualify_path


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that a task uses to open the folder as a `TaskFolder`."""
    return quote(qualify_path(spark, folder), safe=":/@").replace("s3a://", "s3://", 1)


def is_mounted(uri: str) -> bool:
    """Return whether the URI is on a mounted file system, where several tasks can write different parts of a file."""
    return uri.startswith("file:")


class TaskFolder:
    """Executor-side access to a folder. Paths are relative to the folder and must stay inside it."""

    def __init__(self, uri: str):
        self._store, self._root = fs.FileSystem.from_uri(uri)

    def _resolve(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} would leave the output folder")
        return posixpath.join(self._root, path.lstrip("/"))

    def _draft(self, path: str, write_id: str) -> str:
        target_path = self._resolve(path)
        return posixpath.join(
            posixpath.dirname(target_path),
            f".{posixpath.basename(target_path)}.{write_id}.draft",
        )

    def names_in(self, path: str) -> list[str]:
        """Return the file names in a subfolder, or an empty list if it is missing."""
        files = self._store.get_file_info(
            fs.FileSelector(self._resolve(path), allow_not_found=True)
        )
        return [file.base_name for file in files]

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._store.open_input_file(self._resolve(path))

    @contextmanager
    def replacing(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to `path`, so a failed task leaves no partial output."""
        target_path = self._resolve(path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
        )
        self._store.create_dir(posixpath.dirname(target_path))
        with self._store.open_output_stream(temp_path) as stream:
            yield stream
        self._store.move(temp_path, target_path)

    def begin_draft(self, path: str, write_id: str) -> None:
        """Create a hidden temporary file shared by tasks with the same `write_id`. Requires a mounted file system."""
        temp_path = self._draft(path, write_id)
        self._store.create_dir(posixpath.dirname(temp_path))
        self._store.open_append_stream(temp_path).close()

    def write_into_draft(
        self, path: str, write_id: str, offset: int, data: pa.Buffer
    ) -> None:
        """Write `data` at a byte offset in the shared temporary file. This operation is idempotent."""
        with open(self._draft(path, write_id), "r+b") as stream:
            stream.seek(offset)
            stream.write(data)

    def finish_draft(self, path: str, write_id: str, expected_size: int) -> None:
        """Verify the temporary file's size and rename it to `path`, unless an earlier attempt already did."""
        temp_path = self._draft(path, write_id)
        target_path = self._resolve(path)
        if self._store.get_file_info(temp_path).size == expected_size:
            self._store.move(temp_path, target_path)
        elif self._store.get_file_info(target_path).size != expected_size:
            raise OSError(f"the draft of {path!r} is missing or incomplete")
