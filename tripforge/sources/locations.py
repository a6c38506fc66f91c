"""Opening the locations that Spark names with the file systems of pyarrow."""

from __future__ import annotations

import os
import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system of a location, and the path inside it.

    Spark writes S3 locations as `s3a://` and local ones as `file:/folder`;
    pyarrow knows `s3://` and plain paths. Other schemes pass as they are.
    """
    if re.match(r"s3[an]://", location):
        return fs.FileSystem.from_uri("s3://" + location.split("://", 1)[1])
    local = re.match(r"file:/{0,2}(?=/)", location)
    if local or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location[local.end():] if local else location)
    return fs.FileSystem.from_uri(location)


def as_pattern(location: str) -> str:
    """`location` as a path for Spark's readers, which would take `[`, `*` and the like in a name as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", location)


def plain_location(location: str) -> str:
    """A location in one form: an absolute path on a local disk, else the location as it is."""
    return location if "://" in location and not location.startswith("file:") else file_system(location)[1]


def scanned_location(column: str) -> Column:
    """The plain location of a file that a scan names in its metadata, where names are encoded as in a URL."""
    # A plus stands for itself there.
    return F.regexp_replace(F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B"))), "^file:/+", "/")


class AtomicWriter:
    """A stream to `location` that appears under its name only when complete.

    A task that fails or runs twice leaves no partial file under the real name.
    """

    def __init__(self, location: str):
        self._fs, self._path = file_system(location)
        folder, name = posixpath.split(self._path)
        self._temporary = posixpath.join(folder, f".{uuid.uuid4().hex}-{name}")
        self._fs.create_dir(folder, recursive=True)

    def __enter__(self):
        self._stream = self._fs.open_output_stream(self._temporary, compression=None)
        return self._stream

    def __exit__(self, kind, error, trace) -> None:
        self._stream.close()
        if kind is None:
            self._fs.move(self._temporary, self._path)
        else:
            self._fs.delete_file(self._temporary)
