"""Shared helpers for loading query inputs from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.jobs import serving
from venuecast.model.bundle import Model
from venuecast.model.recommender import Recommender
from venuecast.operators.catalogue import infer_home_cities, with_opening_hours
from venuecast.operators.sampling import split_at
from venuecast.sources.tables import load, get_table_path

# Queries that use a time-based split fit on the first three quarters of the history.
CUTOFF_DATE = "2024-10-01"


def split_visits_at_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split visits into those before `CUTOFF_DATE` and the rest; null timestamps go in the second set."""
    return split_at(load(spark, data_dir, "visit_history"), CUTOFF_DATE)


def load_stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model stored in `data_dir`."""
    return Model.load(spark, get_table_path(data_dir, "model_weights"))


def load_recommender(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    requests: str | None = None,
) -> Recommender:
    """Load a recommender from the visit history and opening hours, defaulting to the model in `data_dir`."""
    history_path = get_table_path(data_dir, "visit_history")
    hours_path = get_table_path(data_dir, "opening_hours")
    model_path = model_path or get_table_path(data_dir, "model_weights")
    return serving.load_recommender(
        spark, model_path, history_path, hours_path, requests=requests
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the establishment catalogue from the visit history and opening hours in `data_dir`."""
    return with_opening_hours(
        infer_home_cities(load(spark, data_dir, "visit_history")),
        load(spark, data_dir, "opening_hours"),
    )
