"""Executor-side file I/O for formats that Spark has no reader or writer for.

Tasks cannot access Spark's Hadoop file systems, so they use PyArrow's: local and mounted folders, HDFS, S3,
Google Cloud Storage and Azure. Locations are fully qualified, as returned by ``StoragePath.absolute``.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.S
)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_LINES_PER_BATCH = 512


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to a PyArrow file system and the path within it."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if not uri_match:
        raise ValueError(f"expected a location with its file system, got {location!r}")
    scheme = _SCHEME_ALIASES.get(uri_match["scheme"], uri_match["scheme"])
    return fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['host'] or ''}{quote(uri_match['path'])}"
    )


def reachable(location: str) -> bool:
    """Return whether a file or folder exists and is accessible to tasks through PyArrow."""
    try:
        file_system, path = resolve_file_system(location)
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``location``."""
    file_system, path = resolve_file_system(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def write_lines(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream (file name, line bytes) rows to files under ``folder``. Rows for the same file must be contiguous."""
    chunks = (
        batch.slice(i, _LINES_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _LINES_PER_BATCH)
    )
    rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        with new_file(f"{folder}/{file_name}") as stream:
            for _, line in file_rows:
                stream.write(line + b"\n")
    yield from ()
