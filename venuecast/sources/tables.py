"""Read input tables and conform them to their declared schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_replace
from pyspark.sql.types import StructType

from venuecast import schemas
from venuecast.core.staging import alias_columns
from venuecast.sources import files
from venuecast.sources.listing import has_versioned_tables, find_latest_table
from venuecast.sources.snapshots import resolve_snapshot_path

INPUT_TABLES = {
    "raw_transactions": schemas.LOADED_TRANSACTIONS,
    "raw_members": schemas.RAW_MEMBERS,
    "raw_establishments": schemas.RAW_ESTABLISHMENTS,
    "alias_lines": schemas.ALIAS_LINES,
    "visit_history": schemas.VISITS,
    "opening_hours": schemas.OPENING_HOURS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "rec_requests": schemas.REQUESTS,
    "request_bodies": schemas.REQUEST_BODIES,
    "store_listing": schemas.STORE_LISTING,
}


def find_table(spark: SparkSession, path: str) -> str:
    """Resolve a job's input path to a single table, raising an error if none is found. Versions are never mixed.

    - `DIRECTORY/PREFIX*`: the latest table at any depth in the directory whose name begins with the prefix.
    - A snapshot store: its latest complete snapshot.
    - Any other directory with timestamped files or subdirectories: the latest of those.
    - Anything else: the path itself, as an unversioned table.
    """
    if path.endswith("*"):
        directory, separator, starts_with = path.removesuffix("*").rpartition("/")
        return find_latest_table(
            spark, directory if separator else ".", starts_with=starts_with
        ).path
    resolved = resolve_snapshot_path(spark, path)
    return (
        find_latest_table(spark, path).path
        if resolved == path and has_versioned_tables(spark, path)
        else resolved
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet table resolved by `find_table` and conform it to `schema`, if given."""
    return _read(spark, find_table(spark, path), schema)


def read_latest_tables(
    spark: SparkSession,
    root: str,
    prefixes: Sequence[str],
    starts_with: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Union the latest table under each prefix, adding `prefix`, `object_key` and `snapshot_at` columns."""

    def read_latest(prefix: str) -> DataFrame:
        path, key, timestamp = find_latest_table(spark, root, prefix, starts_with)
        snapshot_at = lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
        lineage_columns = {
            "prefix": lit(prefix),
            "object_key": lit(key),
            "snapshot_at": snapshot_at,
        }
        return _read(spark, path, schema).select(*alias_columns(lineage_columns), "*")

    return reduce(DataFrame.unionByName, map(read_latest, prefixes))


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load one of the `INPUT_TABLES` from `data_dir`."""
    return read_table(
        spark, get_table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def read_folder(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Read a directory's top-level `.parquet` files as one table, optionally only the first `max_files` by name.

    Columns are matched by name, and those missing from a file are null. The result is empty if there are no files.
    """
    file_names = files.list_files(
        spark, files.require_path(spark, directory), "*.parquet"
    )[:max_files]
    return spark.read.schema(schema).parquet(
        *(files.literal(f"{directory}/{name}") for name in file_names)
    )


def read_alias_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the alias dictionary as numbered lines from a `.parquet` table or a UTF-8 text file."""
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schemas.ALIAS_LINES)
    # A block has fewer lines than bytes, so its byte offset plus the row index preserves file order.
    line_no = col("_metadata.file_block_start") + monotonically_increasing_id() % (
        1 << 33
    )
    line_without_bom = regexp_replace("value", "^\N{BYTE ORDER MARK}", "")
    lines_df = spark.read.text(files.literal(files.require_path(spark, path)))
    return lines_df.select(line_no.alias("line_no"), line_without_bom.alias("line"))


def _read(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    df = spark.read.parquet(files.literal(path))
    return schemas.conform_to_schema(df, schema) if schema else df
