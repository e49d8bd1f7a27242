"""Small array literals, built without the several JVM calls per element that `F.lit` would make."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(
        f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS array<long>)"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of strings, hex-encoded so that quotes and backslashes are not parsed as SQL."""
    literals = (f"X'{value.encode().hex()}'" for value in values)
    return expr(f"CAST(array({', '.join(literals)}) AS array<string>)")
