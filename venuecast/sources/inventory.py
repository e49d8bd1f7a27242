"""Summaries computed by reading stored data back, for source-to-target reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    inline,
    isnull,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from venuecast.schemas import get_columns_by_type
from venuecast.sources.partitioned import DatePartitionedTable
from venuecast.sources.snapshots import SnapshotStore


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `n_rows`, `n_nulls` and, for strings, `n_chars` per table and column. Each table is scanned once."""
    profiles = (
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def summarize_history_versions(store: SnapshotStore) -> DataFrame:
    """Return the row count, member count and last visit time of each history snapshot, flagging the latest one."""
    latest_stamp = store.newest_stamp()
    summaries = (
        store.read(stamp).agg(
            lit(stamp).alias("stamp"),
            count("*").alias("n_rows"),
            count_distinct("id_persona").alias("n_members"),
            F.max("hora_inicio").alias("last_visit"),
            lit(stamp == latest_stamp).alias("is_newest"),
        )
        for stamp in store.stamps()
    )
    return reduce(DataFrame.union, summaries)


def summarize_run_dates(table: DatePartitionedTable) -> DataFrame:
    """Return the transaction count and ID range of each non-empty date partition, flagging the latest date."""
    by_date = table.read().groupBy(table.column)
    return by_date.agg(
        count("*").alias("n_rows"),
        F.min("txn_id").alias("min_txn_id"),
        F.max("txn_id").alias("max_txn_id"),
        col(table.column).isin(table.days()[-1:]).alias("is_latest"),
    )


def summarize_payment_days(table: DatePartitionedTable) -> DataFrame:
    """Summarize merged loads by date: payment count, late arrivals (loaded over a day later) and total amount."""
    by_date = table.read().groupBy(table.column)
    return by_date.agg(
        count("*").alias("n_rows"),
        count_if(date_diff("load_date", table.column) > 1).alias("n_late"),
        F.sum("monto").alias("total_monto"),
    )


def _profile_table(df: DataFrame) -> DataFrame:
    char_counts = {
        name: coalesce(F.sum(length(name)), lit(0))
        for name in get_columns_by_type(df, StringType)
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
            char_counts.get(name, lit(None)).alias("n_chars"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("tallies")).select(inline("tallies"))
