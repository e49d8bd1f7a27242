"""Shared test helpers for building small tables, running DuckDB queries and comparing rows in any order."""

import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuecast import schemas
from venuecast.core.staging import create_local_df
from venuecast.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    PAIR_BLOCK_ROWS,
    SINGLE_TASK_ROWS,
)
from venuecast.sources.tables import INPUT_TABLES

# Settings that force small tables through the large-scale code paths.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "20",
    PAIR_BLOCK_ROWS: "3",
    SINGLE_TASK_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A synthetic visit record; tests override the columns they exercise.
DEFAULT_VISIT = {
    "diaid": datetime(2024, 3, 4),
    "id_persona": 1,
    "id_establecimiento": 1,
    "especialidad": "Grill",
    "hora_inicio": datetime(2024, 3, 4, 13),
    "hora_fin": datetime(2024, 3, 4, 14),
    "localizacion_externa": "Local",
    "monto": 10.0,
    "neteo_mensual": 0.0,
    "neteo_diario": 0.0,
    "estado_civil": "Single",
    "edad": 30.0,
    "genero": "F",
    "rol": "holder",
    "antiguedad_socio_unico": 5,
    "segmento_comercial": "Basic",
    "ciudad": "Alba",
    "zona": "North",
    "region": "Coast",
    "cadena": "Chain",
    "establecimiento": "Place",
}


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(
    records: Iterable[Mapping[str, Any]], schema: StructType
) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_visit_records(overrides: Iterable[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Build one record per set of overrides to `DEFAULT_VISIT`, numbering `txn_id` from 1."""
    return [
        {"txn_id": txn_id, **DEFAULT_VISIT, **override}
        for txn_id, override in enumerate(overrides, start=1)
    ]


def make_visits_df(
    spark: SparkSession, overrides: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a visits DataFrame from `make_visit_records`."""
    return table(spark, make_visit_records(overrides), schemas.VISITS)


def write_parquet(
    path: Path, records: Iterable[Mapping[str, Any]], schema: StructType
) -> str:
    """Write records as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)
    return str(path)


def evaluate(
    spark: SparkSession, function: Any, values: Iterable[Any], data_type: str = "string"
) -> list[Any]:
    """Apply a column function to each value and collect the results."""
    result: Column = function(col("value"))
    return column(
        create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        ).select(result)
    )


def column(df: DataFrame) -> list[Any]:
    """Collect the values of a single-column DataFrame."""
    return [row[0] for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Before execution, this is the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_shuffle_records(node: Any) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return n_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@dataclass
class JobMetrics:
    """Shuffle records written per stage and physical query plans for a set of Spark jobs."""

    shuffled_rows: list[int] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)

    def n_scans(self, table_name: str) -> int:
        """Count the queries that scan the given input table."""
        return sum(
            bool(re.search(rf"Location: .*/{table_name}\.parquet", plan))
            for plan in self.plans
        )


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Capture metrics for the jobs run in a block. They are read from the event log only after the block exits."""
    [log_path], metrics = (
        Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"),
        JobMetrics(),
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        complete_lines = log_file.read().split(b"\n")[:-1]
    for event in (
        json.loads(line) for line in complete_lines if line.startswith(b'{"Event":')
    ):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        elif event["Event"] == "SparkListenerStageCompleted":
            accumulators = {
                acc.get("Name"): acc["Value"]
                for acc in event["Stage Info"]["Accumulables"]
            }
            metrics.shuffled_rows.append(
                int(
                    accumulators.get("internal.metrics.shuffle.write.recordsWritten", 0)
                )
            )


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in a directory and return the result."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables match within floating-point tolerance, ignoring row and column order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema,
        key=lambda field: pa.types.is_floating(field.type)
        or pa.types.is_nested(field.type),
    )
    names = [field.name for field in sort_fields]
    actual_rows, expected_rows = (
        sorted(data.select(names).to_pylist(), key=_sort_key)
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        differences = {
            name: (row[name], expected_row[name])
            for name in names
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def _sort_key(row: dict[str, Any]) -> list[str]:
    return [
        f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    return actual == expected
