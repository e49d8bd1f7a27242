"""Data cleaning queries: type casting, joins, normalisation and filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from venuecast.jobs import ingestion
from venuecast.operators import extracts, filtering, names, peeling
from venuecast.operators.cleaning import TransactionCleaner
from venuecast.schemas import get_columns_by_type
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transactions to their target types. Invalid ids, amounts, days and times become null."""
    return extracts.cast_transactions(load(spark, data_dir, "raw_transactions"))


def prepare_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast member ids and fill missing tenure, city, zone and region values."""
    return extracts.prepare_members(load(spark, data_dir, "raw_members"))


def build_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich typed transactions with member and establishment attributes."""
    raw = ingestion.RawExtracts.read(spark, data_dir)
    dimensions = extracts.Dimensions.from_raw(raw.raw_members, raw.raw_establishments)
    return dimensions.extend(extracts.cast_transactions(raw.raw_transactions))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transactions excluded from the extended table, with their rejection reasons."""
    quarantined_df = ingestion.quarantine(
        spark, data_dir, make_scratch_path(spark, "quarantine")
    )
    return quarantined_df.select("txn_id", "load_date", "reason")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the clean table it writes."""
    scratch_dir = make_scratch_path(spark, "cleaning")
    return ingestion.clean_extracts(
        spark,
        data_dir,
        get_table_path(data_dir, "alias_lines"),
        f"{scratch_dir}/clean",
        f"{scratch_dir}/archive",
    )


def filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step."""
    raw = ingestion.RawExtracts.read(spark, data_dir)
    aliases_df = parse_alias_dictionary(spark, data_dir)
    return TransactionCleaner(
        raw.raw_transactions, raw.raw_members, raw.raw_establishments, aliases_df
    ).attrition()


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the visit history's string columns to unaccented letters and consistent case."""
    visits_df = load(spark, data_dir, "visit_history")
    return names.normalize_text(
        visits_df.select("txn_id", *get_columns_by_type(visits_df, StringType))
    )


def parse_alias_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the alias file into a table of variants and canonical names."""
    return names.parse_aliases(load(spark, data_dir, "alias_lines"))


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling in the establishment extract to the canonical name used by the model."""
    establishments_df = load(spark, data_dir, "raw_establishments")
    return names.canonical_spellings(
        establishments_df, parse_alias_dictionary(spark, data_dir)
    )


def filter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the visit history's text and drop tenure outliers and low-frequency cities, chains and names."""
    return filtering.filter_history(load(spark, data_dir, "visit_history"))


def filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest subset of the visit history in which every city, chain and name meets its minimum row count."""
    visits_df = load(spark, data_dir, "visit_history")
    return peeling.filter_until_stable(
        visits_df.select("txn_id", *filtering.MIN_GROUP_ROWS), filtering.MIN_GROUP_ROWS
    )
