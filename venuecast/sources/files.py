"""Small-file I/O and directory listings for any Hadoop-compatible file system.

The library never deletes or overwrites data. New content is written to a hidden staging path and then renamed, so
readers never see a partial write.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from venuecast.session import run_concurrently

# Maximum bytes per call between Python and the JVM. Py4J sends them as text, which the JVM copies several times.
_TRANSFER_CHUNK_BYTES = 256 * 1024


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing, with its modification time in UTC."""

    name: str
    is_folder: bool
    modified_at: datetime


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing at {path}")
    return path


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_entries(spark: SparkSession, path: str) -> list[DirectoryEntry]:
    """List the entries directly under `path`, or return an empty list if it is not a directory."""

    def to_entry(status: Any) -> DirectoryEntry:
        modified_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )
        return DirectoryEntry(
            status.getPath().getName(), status.isDirectory(), modified_at
        )

    return [to_entry(status) for status in _entries(spark, path, "*")]


def list_folders(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the directories directly under `path` that match the glob pattern."""
    return sorted(
        entry.getPath().getName()
        for entry in _entries(spark, path, pattern)
        if entry.isDirectory()
    )


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the files directly under `path` that match the glob pattern."""
    return sorted(
        entry.getPath().getName()
        for entry in _entries(spark, path, pattern)
        if entry.isFile()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    file_system, hadoop_path = _locate(spark, require_path(spark, path))
    stream = file_system.open(hadoop_path)
    try:
        return b"".join(
            iter(lambda: bytes(stream.readNBytes(_TRANSFER_CHUNK_BYTES)), b"")
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed."""

    def write(staging_path: str) -> None:
        file_system, hadoop_path = _locate(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            for offset in range(0, len(content), _TRANSFER_CHUNK_BYTES):
                stream.write(content[offset : offset + _TRANSFER_CHUNK_BYTES])
        finally:
            stream.close()

    publish_atomically(spark, path, write)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file, creating parent directories as needed."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Snappy-compressed Parquet table, creating parent directories as needed, and read it back."""
    rows.write.parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build tables concurrently, write each to `folder/NAME`, and read them back."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    tables = run_concurrently(
        spark, *(partial(build_and_write, name) for name in builders)
    )
    return dict(zip(builders, tables, strict=True))


def write_table_if_absent(rows: DataFrame, path: str) -> None:
    """Write a Parquet table unless it already exists. Idempotent, so it is safe to retry after a failure."""
    if not exists(rows.sparkSession, path):
        publish_atomically(
            rows.sparkSession,
            path,
            lambda staging_path: rows.write.parquet(staging_path, compression="snappy"),
        )


def publish_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a hidden staging path, then rename it to `path`. An interrupted write never creates `path`."""
    file_system, target_path = _locate(spark, path)
    staging_path = f"{file_system.makeQualified(target_path).getParent().toString()}/_pending-{uuid.uuid4().hex}"
    write(staging_path)
    if file_system.exists(target_path) or not file_system.rename(
        _locate(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(f"Cannot create {path}")


def _entries(spark: SparkSession, path: str, pattern: str) -> list[Any]:
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    return list(
        file_system.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
    )


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
