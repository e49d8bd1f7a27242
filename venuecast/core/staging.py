"""Checkpoint intermediate tables to shared storage and collect size statistics in the same pass."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from venuecast.session import BROADCAST_BYTES, ensure_checkpoint_dir, get_size_limit

_WORD_BYTES = 8

T = TypeVar("T")


@dataclass(frozen=True)
class Sized:
    """A materialized table with size statistics that determine whether it can be broadcast."""

    rows: DataFrame
    n_rows: int
    column_bytes: Mapping[str, int]

    @property
    def n_bytes(self) -> int:
        """The table's in-memory size in Spark, in bytes."""
        return _WORD_BYTES * self.n_rows + sum(self.column_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= get_size_limit(self.rows.sparkSession, BROADCAST_BYTES)

    def select(self, *columns: str) -> "Sized":
        """Select columns. The projection may be small enough to broadcast even if the full table is not."""
        return self.renamed(**{name: name for name in columns})

    def renamed(self, **new_names: str) -> "Sized":
        """Select only the given columns and rename them."""
        renamed_df = self.rows.selectExpr(
            *(f"`{old}` AS `{new}`" for old, new in new_names.items())
        )
        return Sized(
            renamed_df,
            self.n_rows,
            {new: self.column_bytes[old] for old, new in new_names.items()},
        )

    def where(self, condition: Column) -> "Sized":
        """Filter rows. For a large table, recompute the size, as the result may be small enough to broadcast."""
        filtered_df = self.rows.where(condition)
        return (
            replace(self, rows=filtered_df)
            if self.is_small
            else measure_size(filtered_df)
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so they are computed once and survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_columns(aggregates)))
    return materialized_df, observation.get


def stage(rows: DataFrame) -> Sized:
    """Materialize a table and collect its size statistics in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, sizes=_size_stats_expr(rows.schema)
    )
    return _to_sized(materialized_df, metrics["sizes"])


def stage_parts(
    rows: DataFrame, part_columns: Mapping[str, Sequence[str]], **aggregates: Column
) -> tuple[dict[str, Sized], dict[str, Any]]:
    """Stage multiple tables in a single pass and collect aggregate metrics over all rows.

    The `part` column identifies each row's table, and `part_columns` maps each table to its columns.
    """
    conditions = {name: f"part = '{name}'" for name in part_columns}
    size_exprs = {
        name: _size_stats_expr(rows.select(*columns).schema, conditions[name])
        for name, columns in part_columns.items()
    }
    materialized_df, metrics = materialize_with_metrics(
        rows, **size_exprs, **aggregates
    )
    tables = {
        name: _to_sized(
            materialized_df.where(conditions[name]).select(*part_columns[name]),
            metrics[name],
        )
        for name in part_columns
    }
    return tables, {name: metrics[name] for name in aggregates}


def measure_size(rows: DataFrame) -> Sized:
    """Compute size statistics for an already materialized table."""
    return _to_sized(rows, rows.agg(_size_stats_expr(rows.schema)).first()[0])


def ensure_parallelism(rows: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan has too few partitions.

    `rows` must be a plain scan or be derived from `scan_df`. A scan of many files is never shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if scan_df is None else scan_df).rdd.getNumPartitions()
    return rows.repartition(n_cores) if 2 * n_partitions <= n_cores else rows


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Isolate expensive column expressions from downstream operators without materializing `rows`.

    Spark otherwise inlines the expressions into later filters and join conditions, and fuses them with later
    joins into a generated method too large for the JVM to compile. It does neither across an observation.
    """
    return rows.observe(f"fence_{uuid.uuid4().hex}", count("*"))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    `factory` and its closure are broadcast, so the caller must check their size first.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["result"]

    return get_or_create


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, it needs no Python workers to be read."""
    return create_sized_df(spark, records, ddl).rows


def create_sized_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], ddl: str
) -> Sized:
    """Create a DataFrame as in `create_local_df`, with size statistics computed without a Spark job."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    column_bytes = {
        name: arrow_table[name].nbytes + 2 * _WORD_BYTES * len(rows)
        for name in schema.names
    }
    return Sized(
        spark.createDataFrame(arrow_table, schema).coalesce(1), len(rows), column_bytes
    )


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def _size_stats_expr(schema: StructType, condition: str = "true") -> Column:
    """Build an aggregate over rows matching a SQL condition: an array of the row count, then bytes per column."""
    count_sql = f"count_if({condition})"
    column_bytes_sql = (
        f"{_WORD_BYTES} * {count_sql} + coalesce(sum(if({condition}, {_variable_length_bytes_sql(field)}, 0)), 0)"
        for field in schema
    )
    return expr(f"array({count_sql}, {', '.join(column_bytes_sql)})")


def _to_sized(rows: DataFrame, size_stats: Sequence[int]) -> Sized:
    n_rows, *column_bytes = size_stats
    return Sized(rows, n_rows, dict(zip(rows.columns, column_bytes, strict=True)))


def _variable_length_bytes_sql(field: StructField) -> str:
    """Return SQL for a value's variable-length size in bytes, excluding the fixed word each field uses in a row."""
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name}) + {_WORD_BYTES - 1}"
    if isinstance(data_type, AtomicType):
        return "0"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"(array_size({name}) + 2) * {_WORD_BYTES}"
    if data_type.simpleString() == "map<string,bigint>":
        return f"octet_length(array_join(map_keys({name}), '')) + (3 * size({name}) + 4) * {_WORD_BYTES}"
    raise TypeError(
        f"Cannot measure column {field.name} of type {data_type.simpleString()}"
    )
