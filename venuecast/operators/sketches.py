"""Approximate column profiling with fixed-size sketches. The input is scanned once and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from venuecast.core.staging import materialize, create_local_df
from venuecast.operators.frequencies import melt, null_non_finite

# These give a rank error of 1/10,000 for quantiles and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 10_000
_DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per column and `pct`, with the exact `n_values` and an `estimate` that occurs in the column."""
    quantiles_df = quantile_points(
        df,
        columns,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "pct")
    )
    return exploded_df.select(
        "column_name", "pct", "n_values", get("points", "index").alias("estimate")
    )


def quantile_points(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_values` and the approximate quantiles (`points`) at `probabilities` for each `by` group and column."""
    probability_array = expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )

    def summarise_column(name: str) -> Column:
        quantiles = percentile_approx(
            col(name).cast("double"), probability_array, accuracy
        )
        return struct(count(name).alias("n_values"), quantiles.alias("points")).alias(
            name
        )

    summary_df = (
        null_non_finite(df.select(*by, *columns))
        .groupBy(*by)
        .agg(*map(summarise_column, columns))
    )
    return melt(summary_df, columns, by).select(*by, "column_name", "value.*")


def approx_distinct(df: DataFrame, columns: Sequence[str], period: Column) -> DataFrame:
    """Return the exact `n_values` and the approximate distinct count for each `period` and column.

    The 'all' period merges the HyperLogLog sketches of every period, including rows with a null period.
    """

    def summarise_column(name: str) -> Column:
        sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _DISTINCT_SKETCH_BITS
        )
        return struct(count(name).alias("n_values"), sketch.alias("sketch")).alias(name)

    summary_df = (
        null_non_finite(df)
        .groupBy(period.alias("period"))
        .agg(*map(summarise_column, columns))
    )
    per_period_df = materialize(melt(summary_df, columns, ["period"]))
    overall_df = create_local_df(
        df.sparkSession,
        [("all", name) for name in columns],
        "period string, column_name string",
    )
    overall_df = overall_df.join(per_period_df.drop("period"), "column_name", "left")
    grouped = (
        per_period_df.where(isnotnull("period"))
        .unionByName(overall_df)
        .groupBy("period", "column_name")
    )
    return grouped.agg(
        coalesce(F.sum("value.n_values"), lit(0)).alias("n_values"),
        hll_sketch_estimate(hll_union_agg("value.sketch")).alias("approx_unique"),
    )
