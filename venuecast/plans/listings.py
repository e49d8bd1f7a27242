"""Queries over the object store listing."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.sources import listing
from venuecast.sources.tables import load


def pick_newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per storage area and stage, based on the timestamp in its object key."""
    return listing.get_latest_snapshots(load(spark, data_dir, "store_listing"))


def pick_latest_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each run output from the dated directories in each storage area."""
    return listing.get_latest_run_outputs(load(spark, data_dir, "store_listing"))
