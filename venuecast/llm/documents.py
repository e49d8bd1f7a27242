"""Shared Spark helpers for the corpus operators: input handling, sampling and intermediate tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    log2,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from venuecast.core.staging import alias_columns
from venuecast.session import BROADCAST_BYTES, make_scratch_path, get_size_limit
from venuecast.sources import files

_ROW_OVERHEAD_BYTES = 32


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars`, if present, for rows whose text changed."""
    old_and_new = docs.select(struct("*").alias("old"), text.alias("new"))
    columns = {name: col("old")[name] for name in docs.columns} | {"text": col("new")}
    if "n_chars" in columns:
        new_length = length("new").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            expr("new <=> old.text"), columns["n_chars"]
        ).otherwise(new_length)
    return old_and_new.select(*alias_columns(columns))


def sample_texts(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return the `text` of the `max_rows` documents with the smallest id hashes.

    The ids are sampled first, reading only their column, so the scan can skip most of the stored text.
    """
    sampled_ids = (
        docs.select("doc_id")
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .collect()
    )
    is_sampled = expr(
        f"doc_id IN ({', '.join(f'{row.doc_id:d}' for row in sampled_ids) or 'NULL'})"
    )
    return (
        docs.where(is_sampled)
        .groupBy("doc_id")
        .agg(F.min(sanitize_text()).alias("text"))
        .select("text")
    )


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame in shared scratch storage as Parquet, which is far smaller than a checkpoint."""
    return files.write_table(df, make_scratch_path(df.sparkSession, label))


def build_broadcast_filter(
    df: DataFrame, frequency_col: str, row_bytes: Column
) -> Column:
    """Build a predicate selecting the most frequent rows of a materialized table for broadcast to Python workers.

    The selected rows total at most half the session's broadcast limit. Values in `frequency_col` must be positive.
    """
    remaining_bytes = get_size_limit(df.sparkSession, BROADCAST_BYTES) // 2
    frequency_bucket = floor(2 * log2(frequency_col))
    bucket_sizes = (
        df.groupBy(frequency_bucket)
        .agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))
        .collect()
    )
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URI. Executors receive its contents by broadcast."""
    return files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
