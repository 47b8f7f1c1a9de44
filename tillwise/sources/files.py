"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import batched
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CHUNKS_PER_WRITE = 1_000


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the same default scheme, host and working directory as Spark's readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the result of ``qualify_path`` as a percent-encoded URI, for use by other libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, table_path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, which indicates a completed write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_completion_time_ms(spark: SparkSession, table_path: str) -> int:
    """Return the modification time of a table's ``_SUCCESS`` marker, in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{table_path}/_SUCCESS")
    return fs.getFileStatus(hadoop_path).getModificationTime()


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Stream text chunks to a single UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        for batch in batched(chunks, _CHUNKS_PER_WRITE):
            stream.write("".join(batch).encode())


def write_json(spark: SparkSession, path: str, data: Mapping[str, object]) -> None:
    """Write a mapping to a JSON file, overwriting any existing file."""
    write_text(spark, path, [json.dumps(dict(data), indent=2), "\n"])


def write_json_atomic(
    spark: SparkSession, path: str, data: Mapping[str, object]
) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if ``path`` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, data)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _create_new_dir(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_dir_deleted_on_exit(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _create_new_dir(spark, path)
    fs.deleteOnExit(hadoop_path)


def create_dir_with_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new directory and return a cleanup callback that deletes it."""
    fs, hadoop_path = _create_new_dir(spark, path)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new directory that is deleted when the context exits."""
    cleanup = create_dir_with_cleanup(spark, path)
    try:
        yield path
    finally:
        cleanup()
