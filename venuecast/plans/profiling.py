"""Queries that profile the visit history and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuecast import schemas
from venuecast.functions.features import calendar_parts
from venuecast.functions.times import month_label
from venuecast.jobs import preparation, reports
from venuecast.operators import exploration, profiling, sketches
from venuecast.operators.correlation import correlations
from venuecast.operators.filtering import MIN_GROUP_ROWS
from venuecast.operators.frequencies import value_counts
from venuecast.schemas import TENURE_COLUMN
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path

MEASURES = ("monto", "neteo_mensual", "neteo_diario", "edad", TENURE_COLUMN)
NUMERIC_COLUMNS = ("id_persona", "id_establecimiento", *MEASURES)
RANKED_COLUMNS = ("ciudad", "segmento_comercial", "cadena", "establecimiento")
VISIT_COLUMNS = tuple(name for name in schemas.VISITS.names if name != "txn_id")


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and validation jobs and return the profile of the feature table."""
    scratch_dir = make_scratch_path(spark, "validation")
    preparation.fit_features(
        spark,
        get_table_path(data_dir, "visit_history"),
        f"{scratch_dir}/features",
        f"{scratch_dir}/state",
    )
    return reports.validate(spark, f"{scratch_dir}/features", f"{scratch_dir}/report")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visit history's rows, columns, columns with missing values and columns with outliers."""
    return profiling.dataset_summary(_load_visits(spark, data_dir), VISIT_COLUMNS)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that have missing values by descending missing count."""
    return profiling.missing_values(_load_visits(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, exact distinct count and first values."""
    return profiling.column_profile(_load_visits(spark, data_dir), VISIT_COLUMNS)


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics for each numeric column."""
    return profiling.distribution_stats(_load_visits(spark, data_dir), NUMERIC_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in each numeric column using the 1.5 * IQR rule."""
    return profiling.iqr_outliers(_load_visits(spark, data_dir), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns, hour, weekday and month."""
    calendar_columns = calendar_parts()
    return correlations(
        _load_visits(spark, data_dir).withColumns(calendar_columns),
        [*NUMERIC_COLUMNS, *calendar_columns],
    )


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles used to choose trimming thresholds."""
    return profiling.quantile_summary(
        _load_visits(spark, data_dir),
        [TENURE_COLUMN, "edad", "monto"],
        [0, 25, 50, 75, 98, 99, 100],
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities, segments, chains and establishments by their share of visits."""
    return exploration.value_shares(_load_visits(spark, data_dir), RANKED_COLUMNS)


def busiest_and_quietest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five cities, segments, chains and establishments by visit count."""
    return exploration.most_and_least_frequent(
        _load_visits(spark, data_dir), RANKED_COLUMNS, 5
    )


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize city, chain and establishment group sizes, and what default and stricter minimums would drop."""
    thresholds = [*MIN_GROUP_ROWS.items(), ("establecimiento", 14)]
    return exploration.group_size_distribution(
        _load_visits(spark, data_dir), thresholds
    )


def group_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for tenure by segment and by city, ranked by median."""
    return exploration.box_stats(
        _load_visits(spark, data_dir), ["segmento_comercial", "ciudad"], TENURE_COLUMN
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of tenure, visits per chain and visits per establishment."""
    series_names = {
        TENURE_COLUMN: "tenure",
        "cadena": "chain_size",
        "establecimiento": "name_size",
    }
    visits = _load_visits(spark, data_dir).withColumnsRenamed(series_names)
    counts = value_counts(visits, ["tenure"]).union(
        exploration.group_sizes(visits, ["chain_size", "name_size"])
    )
    binned = exploration.histogram(
        counts, {"tenure": 10, "chain_size": 10, "name_size": 30}
    )
    return binned.withColumnsRenamed({"column_name": "series", "n_rows": "n_values"})


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and trimming percentiles for each measure."""
    return sketches.approx_quantiles(
        _load_visits(spark, data_dir), MEASURES, [25, 50, 75, 98, 99]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's approximate distinct count, per month and overall."""
    return sketches.approx_distinct(
        _load_visits(spark, data_dir), VISIT_COLUMNS, month_label(col("hora_inicio"))
    )


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "visit_history")
