"""Queries that sample and split the visit history."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.jobs import preparation
from venuecast.operators import sampling
from venuecast.operators.filtering import keep_frequent
from venuecast.operators.vocabulary import MIN_CLASS_ROWS
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def sample_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sampling job and return the 2,000 visits it writes."""
    return preparation.sample(
        spark,
        get_table_path(data_dir, "visit_history"),
        make_scratch_path(spark, "sample"),
    )


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the visit history."""
    return sampling.sample_by_fraction(load(spark, data_dir, "visit_history"), 0.1)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each visit to the training (70%), validation (15%) or test (15%) split."""
    return sampling.split_random(
        load(spark, data_dir, "visit_history").select("txn_id")
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified split with 70% of each frequent establishment's visits in the training set."""
    visits = load(spark, data_dir, "visit_history").select("txn_id", "establecimiento")
    return sampling.split_stratified(
        keep_frequent(visits, "establecimiento", MIN_CLASS_ROWS)
    )


def split_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the visits chronologically and assign each to the baseline or current slice."""
    visits = load(spark, data_dir, "visit_history").select("txn_id", "hora_inicio")
    return sampling.split_positional(visits).drop("hora_inicio")
