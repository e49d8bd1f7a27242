"""Strict JSON parsing and typed field extraction.

`from_json` accepts single quotes and trailing text, and cannot distinguish "17" from 17 or null from a missing field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one valid JSON object."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # and append its own hash as a sentinel.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == sentinel
    return when(
        is_single_value & text.rlike(r"^\s*+\{"),
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def has_field(document: Column, name: str) -> Column:
    """Check whether the object contains the top-level field, even if its value is null."""
    return _get_field(document, name).isNotNull()


def get_field_as_text(document: Column, name: str) -> Column:
    """Return a top-level field of any JSON type as a string, or null if it is missing or null."""
    return try_variant_get(document, f"$.{name}", "string")


def get_string_field(document: Column, name: str) -> Column:
    """Return the top-level field if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(_get_field(document, name)) == "STRING",
        get_field_as_text(document, name),
    )


def _get_field(document: Column, name: str) -> Column:
    return try_variant_get(document, f"$.{name}", "variant")
