"""Utilities for folders and small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on another file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def iter_entries(spark: SparkSession, path: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in a folder, or of a single file. The size is None for folders.

    Marker, checksum and staging entries are skipped. A missing path yields nothing.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    listing = file_system.listStatusIterator(hadoop_path)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name, None if status.isDirectory() else status.getLen()


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains any committed entries."""
    return any(iter_entries(spark, path))


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths whose names start with '_' or '.', which Spark ignores when reading."""
    file_system, level_glob = _resolve_hadoop_path(spark, folder)
    hidden_paths = []
    while len(file_system.globStatus(level_glob.suffix("/*")) or ()):
        hidden_paths += [
            status.getPath().toString()
            for status in file_system.globStatus(level_glob.suffix("/[_.]*"))
        ]
        level_glob = level_glob.suffix("/[^_.]*")
    return sorted(hidden_paths)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the ``with`` block exits."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
