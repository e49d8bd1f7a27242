"""Exploratory aggregates for choosing cleaning thresholds: value shares, group sizes, box plots and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from venuecast.core.lookup import lookup
from venuecast.core.ordering import add_row_numbers, add_running_totals, top_k_per_group
from venuecast.core.staging import materialize, create_local_df, stage
from venuecast.operators.frequencies import (
    with_cumulative_counts,
    lookup_by_column_name,
    quantile,
    value_counts,
)
from venuecast.operators.profiling import fences, quartiles

SIZE_PERCENTS = (10, 20, 25, 30, 40, 50, 75)


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's count, percentage and frequency rank within its column, breaking ties by value."""
    counts = value_counts(df, columns).where(isnotnull("value"))
    ranked = add_running_totals(
        counts,
        [desc("n_rows"), "value"],
        ["column_name"],
        rank=lit(1),
        seen=col("n_rows"),
    )
    percentage = 100.0 * col("n_rows") / col("seen_total")
    return ranked.select(
        "column_name", "value", "n_rows", percentage.alias("percentage"), "rank"
    )


def most_and_least_frequent(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return each column's `n` most and `n` least frequent values, breaking ties by value.

    The `end` column labels each row as 'most' or 'least'.
    """
    counts = value_counts(df, columns).where(isnotnull("value"))
    labeled_counts = counts.withColumn("end", explode(lit(["most", "least"])))
    sort_key = when(col("end") == "most", -col("n_rows")).otherwise(col("n_rows"))
    ranked = top_k_per_group(
        labeled_counts, n, [sort_key, "value"], ["column_name", "end"]
    )
    return ranked.select("column_name", "end", "rank", "value", "n_rows")


def group_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count groups by size for each column: `value` is the group size and `n_rows` is the number of groups."""
    counts = value_counts(df, columns).where(isnotnull("value"))
    return counts.groupBy("column_name", col("n_rows").alias("value")).agg(
        count("*").alias("n_rows")
    )


def group_size_distribution(
    df: DataFrame, thresholds: Sequence[tuple[str, int]]
) -> DataFrame:
    """Summarize group sizes for each (column, minimum size), counting the groups and rows below the minimum."""
    size_counts = with_cumulative_counts(group_sizes(df, list(dict(thresholds))))
    thresholds_df = create_local_df(
        df.sparkSession, thresholds, "column_name string, min_rows int"
    )
    size, n_groups = col("value"), col("n_rows")
    n_below = when(size < col("min_rows"), n_groups)
    variance = try_divide(
        F.sum(n_groups * (size - col("mean")) ** 2), F.sum(n_groups) - 1
    )
    # n rows yield fewer than sqrt(2n) distinct group sizes, so each join key matches only a small number of rows.
    grouped = thresholds_df.join(size_counts, "column_name", "left").groupBy(
        "column_name", "min_rows"
    )
    return grouped.agg(
        F.sum(n_groups).alias("n_groups"),
        F.max("mean").alias("mean"),
        sqrt(variance).alias("std"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
        *(quantile(percent).alias(f"q{percent}") for percent in SIZE_PERCENTS),
        F.sum(n_below).alias("groups_below"),
        F.sum(n_below * size).alias("rows_below"),
    ).fillna(0, ["n_groups", "groups_below", "rows_below"])


def box_stats(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Compute the mean, quartiles and whiskers of `measure` for each category in `columns`, ranked by median."""
    group_keys = ["column_name", "category"]
    counts = value_counts(df, columns, by=[measure]).where(isnotnull("value"))
    cumulative = with_cumulative_counts(
        counts.withColumnRenamed("value", "category").withColumnRenamed(
            measure, "value"
        ),
        group_keys,
    )
    quartile_stats = stage(
        cumulative.groupBy(*group_keys).agg(*quartiles()).withColumns(fences())
    )
    value = col("value")
    stats = lookup(cumulative, quartile_stats, group_keys).groupBy(*group_keys)
    stats = stats.agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.max(name).alias(name) for name in ("mean", "q25", "median", "q75")),
        F.min(when(value >= col("lower_bound"), value)).alias("whisker_low"),
        F.max(when(value <= col("upper_bound"), value)).alias("whisker_high"),
    )
    ranked = add_row_numbers(
        stats, "rank", [desc("median"), "category"], ["column_name"]
    )
    return ranked.withColumnRenamed("category", "value")


def histogram(
    counts: DataFrame, n_bins: Mapping[str, int], weights: Sequence[str] = ("n_rows",)
) -> DataFrame:
    """Sum the `weights` of value counts into equal-width bins per `column_name`, including empty bins.

    Bins span the minimum to the maximum value, or 0.5 on either side of a constant. The last bin includes its
    upper edge. Integers are binned using exact arithmetic.
    """
    non_null_counts = materialize(counts.where(isnotnull("value")))
    ranges = non_null_counts.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    ranges = stage(ranges.withColumn("n_bins", lookup_by_column_name(n_bins)))

    binned = lookup(non_null_counts, ranges, ["column_name"]).withColumn(
        "bin", _bin_index(non_null_counts)
    )
    bin_totals = binned.groupBy("column_name", "bin").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    all_bins = ranges.rows.withColumn(
        "bin", explode(sequence(lit(0), col("n_bins") - 1))
    )
    edges = [
        _bin_edge(col("bin")).alias("lower_edge"),
        _bin_edge(col("bin") + 1).alias("upper_edge"),
    ]
    joined = all_bins.join(bin_totals, ["column_name", "bin"], "left")
    return joined.select("column_name", "bin", *edges, *weights).fillna(
        0, list(weights)
    )


def _bin_index(counts: DataFrame) -> Column:
    if isinstance(counts.schema["value"].dataType, IntegralType):
        index_sql = "(n_bins * (CAST(value AS DECIMAL(20)) - low)) DIV (CAST(high AS DECIMAL(20)) - low)"
    else:
        index_sql = "floor((n_bins * (value - low)) / (high - low))"
    return expr(f"int(if(low = high, n_bins DIV 2, least({index_sql}, n_bins - 1)))")


def _bin_edge(index: Column) -> Column:
    margin = when(col("low") == col("high"), 0.5).otherwise(0.0)
    low = col("low") - margin
    high = col("high") + margin
    return when(index == col("n_bins"), high).otherwise(
        low + index * (high - low) / col("n_bins")
    )
