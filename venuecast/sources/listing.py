"""Select the latest files written by external tools from an object store listing."""

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    endswith,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    startswith,
    struct,
    substring_index,
    translate,
)

from venuecast.core.staging import create_local_df
from venuecast.functions.times import combine_date_and_time, parse_day, wall_micros
from venuecast.sources import files

# File name prefixes of each stage's snapshots, and the output file names in a run directory.
STAGE_PREFIXES = ("df_extendida_clean", "df_sampled", "df_features")
RUN_OUTPUTS = ("features.parquet", "sampled_data.parquet", "metrics.json")

# A date with optional separators, optionally followed by HHMMSS.
_TIMESTAMP_PATTERN = r"([0-9]{4}[-_]?[0-9]{2}[-_]?[0-9]{2})(?:[-_]?([0-9]{6}))?"
_UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
# Markers that Spark and Hadoop leave in a table directory for committed and in-progress writes.
_FINISHED, _UNFINISHED = "_SUCCESS", "_temporary"


def key_stamp(key: Column) -> Column:
    """Parse a timestamp from the first date-like substring of an object key, or return null if the date is invalid.

    A missing or invalid time of day defaults to midnight.
    """
    day = parse_day(translate(regexp_extract(key, _TIMESTAMP_PATTERN, 1), "_", "-"))
    time_of_day = regexp_replace(
        regexp_extract(key, _TIMESTAMP_PATTERN, 2), "(..)(..)(..)", "$1:$2:$3"
    )
    return coalesce(combine_date_and_time(day, time_of_day), day.cast("timestamp_ntz"))


def get_latest_snapshots(
    listing_df: DataFrame, prefixes: Sequence[str] = STAGE_PREFIXES
) -> DataFrame:
    """Return the object key with the latest timestamp for each area and file name prefix.

    Modification times are used only when no key in the group has a timestamp, because copying a file changes them.
    """
    file_name = substring_index("object_key", "/", -1)
    candidates_df = _with_area(listing_df).withColumn(
        "prefix", explode(lit(list(prefixes)))
    )
    return _get_latest_per_group(
        candidates_df.where(startswith(file_name, col("prefix"))), ["area", "prefix"]
    )


def get_latest_run_outputs(
    listing_df: DataFrame, file_names: Sequence[str] = RUN_OUTPUTS
) -> DataFrame:
    """For each area and output file name, return the greatest key under `AREA/runs/` that ends with that name."""
    runs_df = _with_area(listing_df).where(col("object_key").rlike("^[^/]*/runs/"))
    candidates_df = runs_df.withColumn("file_name", explode(lit(list(file_names))))
    return (
        candidates_df.where(endswith("object_key", "file_name"))
        .groupBy("area", "file_name")
        .agg(
            count("*").alias("n_files"),
            F.max(struct("object_key", "size_bytes")).alias("latest"),
        )
        .select("area", "file_name", "n_files", "latest.*")
    )


class TableLocation(NamedTuple):
    """A table's path, its key relative to the search root, and the timestamp in that key, if any."""

    path: str
    object_key: str
    snapshot_at: datetime | None


def find_latest_table(
    spark: SparkSession, root: str, prefix: str = "", starts_with: str = ""
) -> TableLocation:
    """Recursively search `root/prefix` for the latest Parquet table whose name begins with `starts_with`.

    A table is a `.parquet` file or a directory of part files, regardless of which tool wrote it. Keys relative to
    `root` are ranked as in `get_latest_snapshots`. Raises `FileNotFoundError` if no table matches.
    """
    root = root.rstrip("/")
    prefix = f"{prefix.strip('/')}/".lstrip("/")
    tables = list(_iter_tables(spark, root, prefix, starts_with))
    if not tables:
        raise FileNotFoundError(
            f"No table in {root}/{prefix} has a name that begins with {starts_with!r}"
        )
    latest = _get_latest_per_group(
        create_local_df(spark, tables, "object_key string, modified_at timestamp_ntz"),
        [],
    ).first()
    return TableLocation(
        f"{root}/{latest.object_key}", latest.object_key, latest.snapshot_at
    )


def has_versioned_tables(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains timestamped tables at any depth and is not itself a table."""
    if files.exists(spark, f"{directory}/{_FINISHED}"):
        return False
    return any(
        _has_timestamp(key)
        for key, _ in _iter_tables(spark, directory.rstrip("/"), "", "")
    )


def _iter_tables(
    spark: SparkSession, root: str, prefix: str, starts_with: str
) -> Iterator[tuple[str, datetime]]:
    """Yield each matching table's key and modification time, without listing the part files of committed tables."""
    for name, is_dir, modified_at in _filter_data_entries(
        files.list_entries(spark, f"{root}/{prefix}")
    ):
        key = prefix + name
        if not is_dir:
            is_table = name.lower().endswith(".parquet")
        elif not (is_table := files.exists(spark, f"{root}/{key}/{_FINISHED}")):
            children = files.list_entries(spark, f"{root}/{key}")
            if not children or _UNFINISHED in (entry.name for entry in children):
                continue
            is_table = name.startswith(starts_with) and _are_part_files(
                name, _filter_data_entries(children)
            )
            if not is_table:
                yield from _iter_tables(spark, root, f"{key}/", starts_with)
        if is_table and name.startswith(starts_with):
            yield key, modified_at


def _filter_data_entries(
    entries: Iterable[files.DirectoryEntry],
) -> list[files.DirectoryEntry]:
    """Exclude hidden entries and partition directories, since partitions belong to their parent table."""
    return [
        entry
        for entry in entries
        if entry.name[0] not in "_." and not (entry.is_folder and "=" in entry.name)
    ]


def _are_part_files(dir_name: str, entries: list[files.DirectoryEntry]) -> bool:
    """Return whether all entries are part files. Timestamped files in an untimestamped directory count as versions."""
    are_versions = not _has_timestamp(dir_name) and any(
        _has_timestamp(entry.name) for entry in entries
    )
    return not are_versions and not any(entry.is_folder for entry in entries)


def _has_timestamp(key: str) -> bool:
    """Check for a timestamp more strictly than `key_stamp`, to avoid matching digits in random part file names."""
    return bool(
        re.search(
            rf"(?<![^\W_])(?=19|20){_TIMESTAMP_PATTERN}(?![^\W_])",
            re.sub(_UUID_PATTERN, "", key),
        )
    )


def _with_area(listing_df: DataFrame) -> DataFrame:
    key = col("object_key")
    return listing_df.where(key.contains("/")).withColumn(
        "area", substring_index(key, "/", 1)
    )


def _get_latest_per_group(listing_df: DataFrame, group_columns: list[str]) -> DataFrame:
    timestamped_df = listing_df.withColumn("snapshot_at", key_stamp(col("object_key")))
    age = -wall_micros(coalesce("snapshot_at", "modified_at"))
    latest = F.min(struct(isnull("snapshot_at"), age, "object_key", "snapshot_at"))
    latest_df = timestamped_df.groupBy(*group_columns).agg(
        count("*").alias("n_files"), latest.alias("best")
    )
    return latest_df.select(
        *group_columns, "n_files", "best.object_key", "best.snapshot_at"
    )
