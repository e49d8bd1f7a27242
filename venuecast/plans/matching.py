"""Queries that fuzzy-match establishment names by character n-gram similarity."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.jobs import preparation
from venuecast.operators import matching
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character n-gram TF-IDF vectors for the names in the visit history."""
    return matching.char_tfidf(_load_distinct_names(spark, data_dir, "visit_history"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all name pairs in the visit history that are likely spelling variants of the same establishment."""
    return matching.similar_pairs(
        _load_distinct_names(spark, data_dir, "visit_history")
    )


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate name similarity join on the full establishment extract, trading a little recall for speed."""
    return matching.similar_pairs(
        _load_distinct_names(spark, data_dir, "raw_establishments"), exact=False
    ).drop("count_1", "count_2")


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visit history names into connected components of similar pairs and write a proposed alias file."""
    return preparation.propose_aliases(
        spark,
        get_table_path(data_dir, "visit_history"),
        make_scratch_path(spark, "aliases"),
    )


def match_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new name in the establishment extract to the most similar name in the visit history."""
    known_names = _load_distinct_names(spark, data_dir, "visit_history")
    return matching.match_new_names(
        _load_distinct_names(spark, data_dir, "raw_establishments"), known_names
    )


def _load_distinct_names(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return matching.distinct_names(load(spark, data_dir, table))
