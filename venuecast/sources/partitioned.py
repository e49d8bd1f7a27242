"""A date-partitioned Parquet table with atomic partition overwrites."""

import uuid
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_or,
    col,
    collect_set,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from venuecast.sources import files

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each non-empty partition to the IDs of the writes that contain its rows.
WriteIndex = dict[str, list[str]]


def cluster_by_day(rows: DataFrame, *date_columns: str) -> DataFrame:
    """Rebalance rows for a date-partitioned write. AQE uses one task and file for a small day and splits large ones."""
    return rows.hint("rebalance", *date_columns)


class DatePartitionedTable:
    """A table stored as `root/_writes/COLUMN=yyyy-MM-dd/write=ID`, with an index of each partition's active writes.

    Spark's dynamic partition overwrite deletes a partition before moving the new files in, cannot empty a partition
    and cannot overwrite its own input. Here writes are append-only and commit by adding a new index version, so a
    failure at any point leaves the table unchanged. Superseded writes remain in storage, so the data directory is
    hidden from Spark: reading the root directly fails instead of returning stale rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_column: str = "run_date"
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = partition_column
        self._data = f"{self.root}/_writes"

    def days(self) -> list[date]:
        """Return the dates of non-empty partitions, oldest first, excluding the null partition."""
        return sorted(
            date.fromisoformat(day)
            for day in self._index()["writes"]
            if day != _NULL_PARTITION
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Other partitions are not scanned."""
        index = self._index()
        if not index["schema"]:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        schema = StructType.fromJson(index["schema"])
        writes = index["writes"]
        return self._read(
            schema,
            writes,
            writes if days is None else map(_format_partition_value, days),
        )

    def read_latest(self) -> DataFrame:
        """Read the latest non-empty partition."""
        return self.read(self.days()[-1:])

    def replace(self, rows: DataFrame, days: Iterable[date | None] = ()) -> None:
        """Overwrite the partitions present in `rows`, and empty any partition in `days` that has no new rows."""
        index = self._index()
        new_writes = self._write(rows)
        self._commit(
            index,
            rows.schema,
            [new_writes],
            replaced={*new_writes, *map(_format_partition_value, days)},
        )

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Upsert rows by `key`, replacing existing matches in any partition. Incoming keys must be unique.

        The new rows are appended to their partitions first. Only existing keys within the incoming key range are then
        read, and partitions that contain a match are rewritten without the superseded rows.
        """
        index = self._index()
        new_writes = self._write(rows)
        matched_days = []
        read_existing = partial(self._read, rows.schema, index["writes"])
        keys_df = self._read(rows.schema, new_writes, new_writes).select(key)
        if new_writes and index["writes"]:
            in_range_df = read_existing(index["writes"]).where(
                col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
            )
            matched_days = (
                in_range_df.join(keys_df, key, "left_semi")
                .agg(self._day_names())
                .first()[0]
            )
        rewrites = (
            self._write(read_existing(matched_days).join(keys_df, key, "left_anti"))
            if matched_days
            else {}
        )
        self._commit(
            index, rows.schema, [rewrites, new_writes], replaced=set(matched_days)
        )

    def _write(self, rows: DataFrame) -> WriteIndex:
        """Write data files that remain invisible to readers until committed."""
        write_id = f"w{uuid.uuid4().hex}"
        observation = Observation()
        clustered_df = cluster_by_day(rows, self.column).observe(
            observation, self._day_names().alias("days")
        )
        writer = clustered_df.withColumn("write", lit(write_id)).write.partitionBy(
            self.column, "write"
        )
        writer.parquet(self._data, mode="append", compression="snappy")
        return {day: [write_id] for day in observation.get["days"]}

    def _commit(
        self,
        index: dict,
        schema: StructType,
        added: Iterable[WriteIndex],
        replaced: set[str],
    ) -> None:
        writes = {
            day: ids for day, ids in index["writes"].items() if day not in replaced
        }
        for new_writes in added:
            writes |= {
                day: [*writes.get(day, ()), *ids] for day, ids in new_writes.items()
            }
        version = index["version"] + 1
        new_index = {"version": version, "schema": schema.jsonValue(), "writes": writes}
        files.write_json(
            self.spark, f"{self.root}/_index/{version:010d}.json", new_index
        )

    def _read(
        self, schema: StructType, writes: WriteIndex, days: Iterable[str]
    ) -> DataFrame:
        paths = [
            f"{self._data}/{self.column}={day}/write={write_id}"
            for day in set(days)
            for write_id in writes.get(day, ())
        ]
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*map(files.literal, paths)).select(*schema.names)

    def _index(self) -> dict:
        index_files = files.list_files(self.spark, f"{self.root}/_index", "*.json")
        if not index_files:
            return {"version": 0, "schema": None, "writes": {}}
        return files.read_json(self.spark, f"{self.root}/_index/{index_files[-1]}")

    def _day_names(self) -> Column:
        """Build an aggregate that collects the distinct partition values. These are dates, so cardinality is low."""
        null_partition = when(bool_or(isnull(self.column)), _NULL_PARTITION)
        return array_compact(
            array_append(collect_set(self.column).cast("array<string>"), null_partition)
        )


def _format_partition_value(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION
