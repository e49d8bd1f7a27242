"""Turn raw documents into packed training sequences: filter, deduplicate, redact secrets, pack.

Each stage consumes the output of the previous one. All stages but the last preserve the input schema, and empty
input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuecast.llm import packing, quality, secrets, simhash
from venuecast.llm.documents import materialize_parquet, tokenizer_path
from venuecast.llm.queries import PACKING_TOKENIZER, build_quality_rules, read_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, such as those with toxic, null or empty text."""
    return quality.drop_rejected(
        docs, quality.plan_cascade(docs, build_quality_rules(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster, also dropping exact duplicates of that row."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. No rows are dropped, and clean rows are unchanged."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.pack_layout(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
