"""Normalize category and establishment names, and resolve aliases to canonical names."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, max_by, split
from pyspark.sql.types import StringType

from venuecast.core.lookup import lookup
from venuecast.core.staging import stage
from venuecast.functions.text import plain_letters, plain_title, strip, title_case
from venuecast.schemas import get_columns_by_type


def normalize_text(
    df: DataFrame,
    columns: Collection[str] | None = None,
    lower_case: Collection[str] = ("rol",),
    null_text: str | None = None,
) -> DataFrame:
    """Normalize string columns (all by default) to words of ASCII letters, title-cased unless in `lower_case`.

    Nulls are preserved unless `null_text` provides a replacement.
    """
    normalized = {}
    for name in columns or get_columns_by_type(df, StringType):
        text = col(name) if null_text is None else coalesce(name, lit(null_text))
        normalized[name] = (
            plain_letters(text) if name in lower_case else plain_title(text)
        )
    return df.withColumns(normalized)


def tidy_text(df: DataFrame, exclude: Collection[str] = ("rol",)) -> DataFrame:
    """Trim and title-case string columns not in `exclude`, preserving accents, digits and punctuation."""
    return df.withColumns(
        {
            name: title_case(col(name))
            for name in get_columns_by_type(df, StringType)
            if name not in exclude
        }
    )


def parse_aliases(lines: DataFrame) -> DataFrame:
    """Split numbered lines on the first colon into `variant` and `canonical`, keeping the last line per variant."""
    parts = split("line", ":", 2)
    entries = lines.where(col("line").contains(":"))
    return entries.groupBy(strip(parts[0]).alias("variant")).agg(
        max_by(strip(parts[1]), "line_no").alias("canonical")
    )


def with_canonical(df: DataFrame, aliases: DataFrame, name_column: str) -> DataFrame:
    """Add the `canonical` name and an `aliased` flag by looking up the normalized `name_column` in `aliases`.

    Unmatched names are used as is. Aliases are not resolved transitively.
    """
    joined = lookup(
        df, stage(aliases.withColumnRenamed("variant", name_column)), [name_column]
    )
    return joined.select(
        *df.columns,
        coalesce("canonical", name_column).alias("canonical"),
        isnotnull("canonical").alias("aliased"),
    )


def canonical_spellings(establishments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct spelling with its row count, normalized form and the canonical name used by the model."""
    spellings = establishments.where(isnotnull("establecimiento")).groupBy(
        "establecimiento"
    )
    counts = spellings.agg(
        count("*").alias("n_rows"),
        plain_letters(col("establecimiento")).alias("plain_name"),
    )
    return with_canonical(counts, aliases, "plain_name")
