"""Row-level features computed from a single visit."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    day,
    lit,
    log1p,
    month,
    sin,
    weekday,
    when,
)

from venuecast.functions.numbers import finite

# Age buckets: bin edges, feature table labels and model input labels.
AGE_EDGES = (0, 25, 35, 45, 55, 100)
AGE_GROUP_LABELS = ("Joven", "Adulto_Joven", "Adulto", "Maduro", "Senior")
AGE_RANGES = ("18-25", "26-35", "36-45", "46-55", "55+")


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the (lower, upper] bucket containing the value, or null if it is out of range."""
    label = when(value <= edges[0], lit(None).cast("string"))
    for upper, name in zip(edges[1:], labels, strict=True):
        label = label.when(value <= upper, name)
    return label


def time_band(hour: Column) -> Column:
    """Return the feature table's time-of-day bucket: hours 0-6, 7-12, 13-18 or 19-23."""
    return bucketize(
        hour, (-1, 6, 12, 18, 23), ("Madrugada", "Manana", "Tarde", "Noche")
    )


def time_slot(hour: Column) -> Column:
    """Return the model's time-of-day bucket: hours 6-11, 12-17 or 18-21, defaulting to early morning."""
    return coalesce(
        bucketize(hour, (5, 11, 17, 21), ("Manana", "Tarde", "Noche")), lit("Madrugada")
    )


def calendar_parts() -> dict[str, Column]:
    """Extract the hour, weekday (Monday = 0) and month from the visit start time."""
    return {
        "hora": F.hour("hora_inicio"),
        "dia_semana": weekday("hora_inicio"),
        "mes": month("hora_inicio"),
    }


def encode_cyclical(prefix: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical value as sine and cosine, so that the end of a period is adjacent to its start."""
    angle = value * (2 * math.pi) / period
    return {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}


def log_amount() -> Column:
    """Return ln(1 + amount), or null for refunds of 1 or more."""
    return log1p(finite(col("monto")))


def amount_features() -> dict[str, Column]:
    """Build the log-transformed and squared amount features."""
    amount = col("monto")
    return {"log_monto": log_amount(), "monto_squared": finite(amount * amount)}


def temporal_features() -> dict[str, Column]:
    """Build the feature table's ten temporal columns from the visit start time."""
    parts = calendar_parts()
    return {
        **parts,
        "franja_horaria": time_band(parts["hora"]),
        **encode_cyclical("hora", parts["hora"], 24),
        **encode_cyclical("dia", parts["dia_semana"], 7),
        **encode_cyclical("mes", parts["mes"], 12),
    }


def model_time_features() -> dict[str, Column]:
    """Build the model's eleven numeric time features from the visit start time."""
    parts = calendar_parts()
    return {
        **parts,
        "dia_mes": day("hora_inicio"),
        "es_fin_semana": when(parts["dia_semana"] >= 5, 1).otherwise(0),
        **encode_cyclical("hora", parts["hora"], 24),
        **encode_cyclical("dia_semana", parts["dia_semana"], 7),
        **encode_cyclical("mes", parts["mes"], 12),
    }


def scaled_tenure(max_tenure: float | None) -> Column:
    """Normalize tenure by `max_tenure`, or return 0 if the maximum is missing or not positive."""
    if max_tenure is None or max_tenure <= 0:
        return lit(0.0)
    return col("antiguedad_socio_unico") / float(max_tenure)
