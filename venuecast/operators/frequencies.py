"""Frequency tables and the exact statistics derived from them.

Counting values first lets Spark partially aggregate hot keys before any shuffle. Quantiles are then computed from
running totals, whereas Spark's exact `percentile` would collect all distinct values of a column in one task.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, create_map, expr, lit, min_by, struct
from pyspark.sql.types import DoubleType, FloatType

from venuecast.core.ordering import add_running_totals
from venuecast.functions.numbers import finite
from venuecast.schemas import get_columns_by_type


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite(col(name))
            for name in get_columns_by_type(df, DoubleType, FloatType)
        }
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`. The columns must share a common type."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def lookup_by_column_name(mapping: Mapping[str, int]) -> Column:
    """Look up an unpivoted row's `column_name` in `mapping`."""
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[
        col("column_name")
    ]


def count_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, as `n_rows`, for each combination of values in `columns`."""
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` per `by`, `column_name` and `value` in one scan. Missing values are counted under null."""
    unpivoted = melt(null_non_finite(df.select(*by, *columns)), columns, by)
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        count("*").alias("n_rows")
    )


def with_cumulative_counts(
    counts: DataFrame,
    group: Sequence[str] = ("column_name",),
    n_stored: int | None = None,
) -> DataFrame:
    """Prepare numeric value counts for `quantile`: drop nulls and add each group's running totals.

    `position` is the cumulative count, `position_total` is the group's total count, and `mean` is the group's mean.
    For `n_stored`, see `add_running_totals`.
    """
    n_rows = col("n_rows")
    non_null_counts = counts.where(col("value").isNotNull())
    weighted_value = col("value").cast("double") * n_rows
    totals = add_running_totals(
        non_null_counts,
        ["value"],
        group,
        n_stored,
        position=n_rows,
        mass=weighted_value,
    )
    return totals.withColumn("mean", col("mass_total") / col("position_total")).drop(
        "mass", "mass_total"
    )


def quantile(percent: float) -> Column:
    """Build an exact, linearly interpolated percentile aggregate over the output of `with_cumulative_counts`."""
    scaled_rank = f"((position_total - 1) * {percent})"
    lower = f"double(min(value) FILTER (WHERE position > {scaled_rank} DIV 100))"
    upper = f"double(min(value) FILTER (WHERE position > {scaled_rank} DIV 100 + 1))"
    return expr(
        f"{lower} + coalesce(({upper} - {lower}) * (max({scaled_rank} % 100) / 100D), 0)"
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, breaking ties by smallest value. Columns with only missing values are omitted."""
    counts = value_counts(df, columns).where(col("value").isNotNull())
    mode = min_by("value", struct(-col("n_rows"), "value"))
    return dict(counts.groupBy("column_name").agg(mode).collect())
