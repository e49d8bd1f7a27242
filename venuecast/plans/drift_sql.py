"""The drift queries in DuckDB SQL."""

from venuecast.operators.drift import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from venuecast.plans.common_sql import VISITS_WITH_FEATURES, unpivot
from venuecast.plans.sampling_sql import SPLIT_POSITIONAL

_SLICED_CTE = f"WITH sliced AS (SELECT * FROM {VISITS_WITH_FEATURES} JOIN ({SPLIT_POSITIONAL}) USING (txn_id))"
_NUMERIC_VALUES = unpivot("sliced", NUMERIC_FEATURES, "DOUBLE", "slice,")
_CATEGORICAL_VALUES = unpivot("sliced", CATEGORICAL_FEATURES, "TEXT", "slice,")

JENSEN_SHANNON = """sqrt(greatest(0, sum(
    CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
    + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2))"""


def _build_distance_query(
    values_query: str, kind: str, window_suffix: str, distance_expr: str
) -> str:
    return f"""
    SELECT column_name AS feature, '{kind}' AS kind, sum(a)::BIGINT AS n_baseline, sum(b)::BIGINT AS n_current,
        CASE WHEN n_baseline > 0 AND n_current > 0 THEN {distance_expr} END AS distance, distance > 0.1 AS drifted
    FROM (
        SELECT *, sum(a) OVER part / nullif(sum(a) OVER whole, 0) AS p,
            sum(b) OVER part / nullif(sum(b) OVER whole, 0) AS q
        FROM (
            SELECT column_name, value, count(value) FILTER (slice = 'baseline') AS a,
                count(value) FILTER (slice = 'current') AS b
            FROM {values_query} GROUP BY column_name, value
        )
        WINDOW whole AS (PARTITION BY column_name), part AS (PARTITION BY column_name {window_suffix})
    )
    GROUP BY column_name"""


DRIFT_REPORT = f"""
    {_SLICED_CTE}
    {_build_distance_query(_NUMERIC_VALUES, "numeric", "ORDER BY value", "max(abs(p - q))")}
    UNION ALL
    {_build_distance_query(_CATEGORICAL_VALUES, "categorical", ", value", JENSEN_SHANNON)}"""

_PROFILE_COUNTS = """slice, column_name AS feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct"""

SLICE_QUALITY_PROFILE = f"""
    {_SLICED_CTE}
    SELECT {_PROFILE_COUNTS}, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
        median(value) AS median, max(value) AS max_value
    FROM {_NUMERIC_VALUES} GROUP BY slice, column_name
    UNION ALL BY NAME
    SELECT {_PROFILE_COUNTS} FROM {_CATEGORICAL_VALUES} GROUP BY slice, column_name"""

COMPARE_HISTOGRAMS = f"""
    {_SLICED_CTE},
    numbers AS (
        SELECT * FROM {unpivot("sliced", ["hora", "dia_semana", "mes", "monto", "edad"], "DOUBLE", "slice,")}
        WHERE value IS NOT NULL
    ),
    bins AS (
        SELECT column_name, unnest(range(30))::INT AS bin, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM numbers GROUP BY column_name
    ),
    placed AS (
        SELECT *, bin = least(floor((30 * (value - low)) / (high - low)), 29) AS is_inside
        FROM bins JOIN numbers USING (column_name)
    )
    SELECT column_name AS feature, bin, low + bin * (high - low) / 30 AS lower_edge,
        low + (bin + 1) * (high - low) / 30 AS upper_edge,
        count(*) FILTER (is_inside AND slice = 'baseline') AS n_baseline,
        count(*) FILTER (is_inside AND slice = 'current') AS n_current
    FROM placed GROUP BY column_name, bin, low, high"""
