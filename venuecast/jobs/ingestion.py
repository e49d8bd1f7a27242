"""Ingestion jobs that archive, upsert, clean and quarantine raw extracts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuecast.core.staging import ensure_parallelism
from venuecast.operators.cleaning import TransactionCleaner
from venuecast.operators.extracts import rejected_transactions, cast_transactions
from venuecast.operators.names import parse_aliases
from venuecast.session import run_concurrently
from venuecast.sources import files
from venuecast.sources.landing import read_landing
from venuecast.sources.partitioned import DatePartitionedTable
from venuecast.sources.snapshots import SnapshotStore
from venuecast.sources.tables import (
    INPUT_TABLES,
    read_alias_lines,
    read_table,
    get_table_path,
)

RAW_TABLES = ("raw_transactions", "raw_members", "raw_establishments")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawExtracts:
    """The three raw extracts, with their declared schemas."""

    raw_transactions: DataFrame
    raw_members: DataFrame
    raw_establishments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "RawExtracts":
        """Read each extract from `input_dir/NAME` (the archive layout), falling back to `input_dir/NAME.parquet`."""

        def read_extract(name: str) -> DataFrame:
            path = (
                f"{input_dir}/{name}"
                if files.exists(spark, f"{input_dir}/{name}")
                else get_table_path(input_dir, name)
            )
            return read_table(spark, path, INPUT_TABLES[name])

        return cls(
            *run_concurrently(
                spark, *(partial(read_extract, name) for name in RAW_TABLES)
            )
        )

    def archive(self, root: str) -> dict[str, DataFrame]:
        """Write each extract as a new snapshot under `root/NAME`, and return the stored tables."""
        spark = self.raw_transactions.sparkSession
        write_tasks = [
            partial(SnapshotStore(spark, f"{root}/{name}").write, getattr(self, name))
            for name in RAW_TABLES
        ]
        return dict(zip(RAW_TABLES, run_concurrently(spark, *write_tasks), strict=True))


def ingest(
    spark: SparkSession,
    landing: str,
    archive: str,
    days: Sequence[date] | None = None,
    master_days: Sequence[date] | None = None,
) -> dict[str, DataFrame]:
    """Archive extracts from the landing zone for the given dates (default: all), leaving their values unchanged.

    Members and establishments arrive less often than transactions; use `master_days` if their dates differ.
    """
    days_by_table = dict(
        zip(RAW_TABLES, (days, master_days or days, master_days or days), strict=True)
    )
    extracts = {
        name: read_landing(
            spark, landing, name, INPUT_TABLES[name], days_by_table[name]
        )
        for name in RAW_TABLES
    }
    return RawExtracts(**extracts).archive(archive)


def merge_load(raw_df: DataFrame, table_root: str) -> DatePartitionedTable:
    """Cast a raw batch and upsert it by `txn_id` into a table partitioned by payment date. Reruns are idempotent."""
    table = DatePartitionedTable(raw_df.sparkSession, table_root, "visit_day")
    typed_df = cast_transactions(ensure_parallelism(raw_df), with_load_date=True)
    table.upsert(typed_df.withColumn("visit_day", col("diaid").cast("date")), "txn_id")
    return table


def clean_extracts(
    spark: SparkSession, raw: str, aliases: str, output: str, archive: str | None = None
) -> DataFrame:
    """Clean the raw extracts and write a new snapshot, with the row count after each step in `_row_counts.json`.

    The extracts are also archived, by default under `output/raw`, unless they were read from that archive.
    """
    extracts = RawExtracts.read(spark, raw)
    alias_lookup = parse_aliases(read_alias_lines(spark, aliases))

    def write_clean_table() -> DataFrame:
        cleaner = TransactionCleaner(
            extracts.raw_transactions,
            extracts.raw_members,
            extracts.raw_establishments,
            alias_lookup,
        )
        with SnapshotStore(spark, output).new_version() as snapshot_dir:
            stored_df, row_counts = run_concurrently(
                spark,
                lambda: files.write_table(cleaner.clean_rows(), snapshot_dir),
                cleaner.row_counts,
            )
            files.write_json(spark, f"{snapshot_dir}/_row_counts.json", row_counts)
        log.info("Rows after each cleaning step: %s", row_counts)
        return stored_df

    archive_tasks = (
        []
        if archive == raw
        else [partial(extracts.archive, archive or f"{output}/raw")]
    )
    return run_concurrently(spark, write_clean_table, *archive_tasks)[0]


def quarantine(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Write raw transactions that cannot be enriched to a new snapshot, each with its rejection reason."""
    extracts = RawExtracts.read(spark, raw)
    rejected_df = rejected_transactions(
        extracts.raw_transactions, extracts.raw_members, extracts.raw_establishments
    )
    return SnapshotStore(spark, output).write(rejected_df)
