"""Text normalisation using Unicode rules for whitespace and case."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    initcap,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_SEPARATOR_PATTERN = rf"[{_CASED_CHARS}]++|[^{_CASED_CHARS}]++"
# Fast paths: most values are already clean, and checking is cheaper than normalising. These patterns match
# capitalised ASCII words, and Latin-1 text in which only the first letter of each word is uppercase.
_ASCII_TITLE_CASE_PATTERN = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"
_LATIN1_TITLE_CASE_PATTERN = (
    r"^(?:[ -@]*+[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+(?![A-ZÀ-ÖØ-Þ]))*+(?:[ -@]*[!-@])?\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Unlike `trim`, this includes tabs and other Unicode whitespace."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` uses the JVM locale, which may map 'I' to a dotless 'i'."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def plain_letters(text: Column) -> Column:
    """Lowercase text, replace each run of characters outside a-z (even accented ones) with a space, and trim."""
    return trim(regexp_replace(lower_case(text), "[^a-z]+", " "))


def plain_title(text: Column) -> Column:
    """`plain_letters` with each word capitalised: " D'OLMER-vask #12" gives 'D Olmer Vask'."""
    return when(text.rlike(_ASCII_TITLE_CASE_PATTERN), text).otherwise(
        initcap(plain_letters(text))
    )


def title_case(text: Column) -> Column:
    """Stripped text with each run of letters capitalised: "d'olmer-VASK 2b" gives "D'Olmer-Vask 2B".

    `initcap` starts words only after spaces, so it is applied run by run, to the values that need it.
    """
    segments = regexp_extract_all(strip(text), lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    title_cased = array_join(transform(segments, lambda segment: initcap(segment)), "")
    return when(text.rlike(_LATIN1_TITLE_CASE_PATTERN), ltrim(text)).otherwise(
        title_cased
    )


def match_key(text: Column) -> Column:
    """Normalise a name for matching: lowercase, trim and collapse whitespace, preserving accents."""
    return trim(regexp_replace(lower_case(text), r"(?U)\s+", " "))
