"""Timestamp-versioned storage for tables, reports and models."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from venuecast.sources import files

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

_TIMESTAMP_GLOB = "[0-9]" * 8 + "_" + "[0-9]" * 6
_COMPLETE_MARKER = "_COMPLETE"


class SnapshotStore:
    """Snapshots stored in `root/YYYYMMDD_HHMMSS` directories (UTC). A snapshot is valid only once marked complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, timestamp: str) -> str:
        """Return the snapshot path for a timestamp."""
        return f"{self.root}/{timestamp}"

    def started(self) -> list[str]:
        """Return the timestamps of all snapshots, including incomplete ones, oldest first."""
        return files.list_folders(self.spark, self.root, _TIMESTAMP_GLOB)

    def stamps(self) -> list[str]:
        """Return the timestamps of complete snapshots, oldest first."""
        return [
            timestamp for timestamp in self.started() if self._is_complete(timestamp)
        ]

    def newest_stamp(self) -> str:
        """Return the latest timestamp among complete snapshots, regardless of write order."""
        for timestamp in reversed(self.started()):
            if self._is_complete(timestamp):
                return timestamp
        raise FileNotFoundError(f"No complete snapshot in {self.root}")

    def newest(self) -> str:
        """Return the path of the latest complete snapshot."""
        return self.path(self.newest_stamp())

    def free_stamp(self) -> str:
        """Return the first unused timestamp, starting from the current time and advancing by one second."""
        candidate = datetime.now(UTC)
        while files.exists(self.spark, self.path(candidate.strftime(TIMESTAMP_FORMAT))):
            candidate += timedelta(seconds=1)
        return candidate.strftime(TIMESTAMP_FORMAT)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new snapshot path and mark the snapshot complete if the block exits without an error."""
        timestamp = self.free_stamp()
        yield self.path(timestamp)
        self.complete(timestamp)

    def complete(self, timestamp: str) -> None:
        """Write the snapshot's completion marker if it does not already exist."""
        if not self._is_complete(timestamp):
            files.write_bytes(
                self.spark, f"{self.path(timestamp)}/{_COMPLETE_MARKER}", b""
            )

    def write(self, df: DataFrame, timestamp: str | None = None) -> DataFrame:
        """Write a new snapshot and read it back. An interrupted write can be retried with the same timestamp."""
        timestamp = timestamp or self.free_stamp()
        if (
            datetime.strptime(timestamp, TIMESTAMP_FORMAT).strftime(TIMESTAMP_FORMAT)
            != timestamp
        ):
            raise ValueError(f"{timestamp!r} is not written YYYYMMDD_HHMMSS")
        if files.exists(self.spark, self.path(timestamp)):
            raise FileExistsError(f"{self.path(timestamp)} is taken already")

        def write_snapshot(staging_path: str) -> None:
            df.write.parquet(staging_path, compression="snappy")
            files.write_bytes(self.spark, f"{staging_path}/{_COMPLETE_MARKER}", b"")

        files.publish_atomically(self.spark, self.path(timestamp), write_snapshot)
        return self.spark.read.schema(df.schema).parquet(
            files.literal(self.path(timestamp))
        )

    def read(self, timestamp: str | None = None) -> DataFrame:
        """Read the snapshot with the given timestamp, or the latest by default."""
        if timestamp and not self._is_complete(timestamp):
            raise FileNotFoundError(f"No complete snapshot at {self.path(timestamp)}")
        return self.spark.read.parquet(
            files.literal(self.path(timestamp) if timestamp else self.newest())
        )

    def _is_complete(self, timestamp: str) -> bool:
        return files.exists(self.spark, f"{self.path(timestamp)}/{_COMPLETE_MARKER}")


def resolve_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the latest snapshot's path if `path` is a snapshot store, otherwise `path` itself, which must exist."""
    store = SnapshotStore(spark, files.require_path(spark, path))
    return store.newest() if store.started() else path
