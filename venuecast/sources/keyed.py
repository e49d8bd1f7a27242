"""A Parquet table with upserts by key, for streams that update only a few keys per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, max_by, struct

from venuecast.sources import files

_METADATA_COLUMNS = ("_batch", "_day")


class KeyedTable:
    """A merge-on-read table: each batch writes a delta of changed rows, and reads return the latest row per key.

    Rewriting the table on every batch would have a cost proportional to the table size, however small the batch.
    Instead, it is compacted into a snapshot every `compact_every` batches, which bounds the deltas a read must merge.

    Set `by_day` if the first key is a date or timestamp. Snapshots are sorted by key, so a batch then reads only
    the dates it touches, regardless of how long the stream has been running.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_every: int = 50,
        by_day: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self._day = col(keys[0]).cast("date") if by_day else None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Idempotent: a batch replayed after a restart is written only once."""
        metadata_columns = {"_batch": lit(batch_id).cast("long")} | (
            {} if self._day is None else {"_day": self._day}
        )
        files.write_table_if_absent(
            df.withColumns(metadata_columns), self._path("changes", batch_id)
        )
        if (batch_id + 1) % self.compact_every == 0:
            snapshot = self._latest(self._folders(batch_id)).sortWithinPartitions(
                *self.keys
            )
            files.write_table_if_absent(snapshot, self._path("whole", batch_id))

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add the non-key columns of `increments` to the stored totals. A replayed batch is counted only once."""
        previous_paths = self._folders(batch_id - 1)
        if previous_paths:
            existing = self._latest(previous_paths, increments).join(
                increments.select(*self.keys), self.keys, "left_semi"
            )
            sums = [
                F.sum(name).alias(name)
                for name in increments.columns
                if name not in self.keys
            ]
            increments = (
                increments.unionByName(existing.drop(*_METADATA_COLUMNS))
                .groupBy(*self.keys)
                .agg(*sums)
            )
        self.upsert(increments, batch_id)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. With `by_day`, `near` restricts the read to its dates and null dates."""
        paths = self._folders(float("inf"))
        if not paths:
            raise FileNotFoundError(f"No batch has been stored in {self.root}")
        return self._latest(paths, near).drop(*_METADATA_COLUMNS)

    def _latest(self, paths: list[str], near: DataFrame | None = None) -> DataFrame:
        versions = self.spark.read.parquet(*map(files.literal, paths))
        if near is not None and self._day is not None:
            # The number of distinct dates is small, so they are safe to collect to the driver.
            days = near.agg(collect_set(self._day)).first()[0]
            versions = versions.where(col("_day").isin(days) | isnull("_day"))
        value_columns = [name for name in versions.columns if name not in self.keys]
        latest = versions.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), "_batch").alias("row")
        )
        return latest.select(*self.keys, "row.*")

    def _folders(self, max_batch_id: float) -> list[str]:
        """Return the paths of the latest snapshot and subsequent deltas, up to and including `max_batch_id`."""
        snapshot_ids = [
            batch for batch in self._batches("whole") if batch <= max_batch_id
        ][-1:]
        delta_ids = [
            batch
            for batch in self._batches("changes")
            if max(snapshot_ids, default=-1) < batch <= max_batch_id
        ]
        return [self._path("whole", batch) for batch in snapshot_ids] + [
            self._path("changes", batch) for batch in delta_ids
        ]

    def _batches(self, subdir: str) -> list[int]:
        return [
            int(name)
            for name in files.list_folders(
                self.spark, f"{self.root}/{subdir}", "[0-9]*"
            )
        ]

    def _path(self, subdir: str, batch_id: int) -> str:
        return f"{self.root}/{subdir}/{batch_id:012d}"
