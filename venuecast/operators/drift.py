"""Feature drift between a baseline and a current slice of the visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    sqrt,
    trunc,
    try_divide,
    when,
)

from venuecast.core.lookup import lookup
from venuecast.core.ordering import add_running_totals
from venuecast.core.staging import materialize, stage
from venuecast.functions.features import calendar_parts, log_amount
from venuecast.functions.times import month_label
from venuecast.operators.exploration import histogram
from venuecast.operators.frequencies import with_cumulative_counts, value_counts
from venuecast.operators.profiling import describe, tally
from venuecast.operators.sketches import quantile_points
from venuecast.session import run_concurrently

# The monitored features, and the distance above which a feature is flagged as drifted.
NUMERIC_FEATURES = (
    "hora",
    "dia_semana",
    "mes",
    "edad",
    "antiguedad_socio_unico",
    "log_monto",
)
CATEGORICAL_FEATURES = (
    "ciudad",
    "especialidad",
    "estado_civil",
    "genero",
    "segmento_comercial",
)
DRIFT_THRESHOLD = 0.1

# These bound the error of a month's CDF at 1/500 + 1/2,000, and the error of a distance at twice that.
_SKETCH_POINTS = 250
_SKETCH_ACCURACY = 2_000


def with_monitored_features(visits: DataFrame) -> DataFrame:
    """Add the monitored features that must be derived from the visit columns."""
    return visits.withColumns({**calendar_parts(), "log_monto": log_amount()})


class SliceComparison:
    """Compares rows with `slice` = 'baseline' to those with `slice` = 'current', scanning each column once."""

    def __init__(
        self,
        df: DataFrame,
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
        categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
    ):
        self._numbers, self._categories = run_concurrently(
            df.sparkSession,
            lambda: materialize(value_counts(df, numeric_features, by=["slice"])),
            lambda: materialize(value_counts(df, categorical_features, by=["slice"])),
        )

    def drift(self, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
        """Compute each feature's drift: Kolmogorov-Smirnov distance if numeric, Jensen-Shannon if categorical."""
        numeric = _kolmogorov_smirnov(_pivot_slice_counts(self._numbers)).withColumn(
            "kind", lit("numeric")
        )
        slice_counts = _pivot_slice_counts(self._categories)
        totals = slice_counts.groupBy("column_name").agg(
            F.sum("n_baseline").alias("baseline_total"),
            F.sum("n_current").alias("current_total"),
        )
        categorical = jensen_shannon(
            lookup(slice_counts, stage(totals), ["column_name"]), ["column_name"]
        )
        distances = numeric.unionByName(
            categorical.withColumn("kind", lit("categorical"))
        )
        return distances.select(
            col("column_name").alias("feature"),
            *("kind", "n_baseline", "n_current", "distance"),
            (col("distance") > threshold).alias("drifted"),
        )

    def quality(self) -> DataFrame:
        """Return row, missing and distinct counts per slice and feature, plus summary statistics if numeric."""
        group_keys = ["slice", "column_name"]
        counts = tally(self._numbers, ["slice"]).union(
            tally(self._categories, ["slice"])
        )
        stats = describe(with_cumulative_counts(self._numbers, group_keys), group_keys)
        stats = stats.select(
            *group_keys, "mean", "std", "min_value", "median", "max_value"
        )
        return counts.join(stats, group_keys, "left").withColumnRenamed(
            "column_name", "feature"
        )


def slice_histograms(
    df: DataFrame, features: Sequence[str], n_bins: int = 30
) -> DataFrame:
    """Compute histograms of numeric features for the baseline and current slices, using the same bins for both."""
    slice_counts = _pivot_slice_counts(value_counts(df, features, by=["slice"]))
    binned = histogram(
        slice_counts, dict.fromkeys(features, n_bins), ["n_baseline", "n_current"]
    )
    return binned.withColumnRenamed("column_name", "feature")


def jensen_shannon(slice_counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's slice totals and `distance`, the square root of the base-2 Jensen-Shannon divergence.

    `slice_counts` has one row per value, with `n_baseline`, `n_current` and the group's `baseline_total` and
    `current_total`. Baseline-only values may be omitted: each contributes half its probability, and their
    combined mass is derived from the total.
    """
    p_baseline = try_divide("n_baseline", "baseline_total")
    p_current = try_divide("n_current", "current_total")

    def kl_term(p: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p_baseline + p_current))).otherwise(0.0)

    n_baseline = F.max("baseline_total")
    n_current = F.max("current_total")
    omitted_mass = try_divide(n_baseline - F.sum("n_baseline"), n_baseline)
    divergence = (F.sum(kl_term(p_baseline) + kl_term(p_current)) + omitted_mass) / 2
    distance = when(
        (n_baseline > 0) & (n_current > 0), sqrt(greatest(divergence, lit(0.0)))
    )
    return slice_counts.groupBy(*group_keys).agg(
        n_baseline.alias("n_baseline"),
        n_current.alias("n_current"),
        distance.alias("distance"),
    )


def monthly_numeric_drift(
    df: DataFrame, features: Sequence[str], time_column: str = "hora_inicio"
) -> DataFrame:
    """Estimate each feature's month-over-month Kolmogorov-Smirnov distance to within 0.005.

    A single scan reduces each month and feature to 250 evenly spaced quantiles, and only those are compared.
    """
    with_month = df.where(isnotnull(time_column)).withColumn(
        "month", trunc(col(time_column).cast("date"), "month")
    )
    probabilities = [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    sketches = quantile_points(
        with_month, features, probabilities, _SKETCH_ACCURACY, by=["month"]
    )

    is_previous = col("lag") == 1
    cdf_steps = sketches.withColumn("lag", explode(lit([0, 1]))).select(
        month_label(add_months("month", "lag")).alias("month"),
        col("column_name").alias("feature"),
        when(~is_previous, col("n_values")).alias("n_current"),
        when(is_previous, col("n_values")).alias("n_previous"),
        when(is_previous, -1).otherwise(1).alias("step"),
        explode("points").alias("point"),
    )
    cdf_diff = (
        F.abs(
            F.sum("step").over(Window.partitionBy("month", "feature").orderBy("point"))
        )
        / _SKETCH_POINTS
    )
    grouped = cdf_steps.withColumn("distance", cdf_diff).groupBy("month", "feature")
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("n_current", "n_previous", "distance"))
    ).dropna()


def _pivot_slice_counts(counts: DataFrame) -> DataFrame:
    """Pivot value counts to one column per slice. Nulls are kept with counts of 0, so no feature is dropped."""

    def count_for_slice(slice_name: str) -> Column:
        is_counted = (col("slice") == slice_name) & isnotnull("value")
        return when(is_counted, col("n_rows")).otherwise(0)

    wide = counts.withColumns(
        {
            "n_baseline": count_for_slice("baseline"),
            "n_current": count_for_slice("current"),
        }
    )
    return wide.groupBy("column_name", "value").agg(
        *(F.sum(name).alias(name) for name in ("n_baseline", "n_current"))
    )


def _kolmogorov_smirnov(slice_counts: DataFrame) -> DataFrame:
    count_columns = {"baseline": col("n_baseline"), "current": col("n_current")}
    running_totals = add_running_totals(
        slice_counts, ["value"], ["column_name"], **count_columns
    )
    cdf_diff = F.abs(
        try_divide("baseline", "baseline_total")
        - try_divide("current", "current_total")
    )
    return running_totals.groupBy("column_name").agg(
        F.sum("n_baseline").alias("n_baseline"),
        F.sum("n_current").alias("n_current"),
        F.max(cdf_diff).alias("distance"),
    )
