"""Queries that measure feature drift between earlier and later visits."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.jobs import reports
from venuecast.operators import drift
from venuecast.operators.sampling import with_time_slice
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return its per-feature drift report."""
    return reports.monitor_drift(
        spark,
        get_table_path(data_dir, "visit_history"),
        make_scratch_path(spark, "drift"),
    )


def slice_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monitored features in the baseline and current slices to help diagnose drift alerts."""
    return drift.SliceComparison(
        with_time_slice(_load_monitored_visits(spark, data_dir))
    ).quality()


def compare_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of five features between the baseline and current slices."""
    sliced_visits = with_time_slice(_load_monitored_visits(spark, data_dir))
    return drift.slice_histograms(
        sliced_visits, ["hora", "dia_semana", "mes", "monto", "edad"]
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-over-month drift for each numeric feature except the month itself."""
    features = [name for name in drift.NUMERIC_FEATURES if name != "mes"]
    return drift.monthly_numeric_drift(
        _load_monitored_visits(spark, data_dir), features
    )


def _load_monitored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.with_monitored_features(load(spark, data_dir, "visit_history"))
