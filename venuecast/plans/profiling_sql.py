"""DuckDB SQL equivalents of the profiling queries."""

from venuecast.operators.features import FEATURE_TABLE
from venuecast.plans.common_sql import (
    VISITS_WITH_FINITE_VALUES,
    VISITS_WITH_FEATURES,
    expand_template,
    unpivot,
)
from venuecast.plans.features_sql import FIT_FEATURES
from venuecast.plans.profiling import NUMERIC_COLUMNS, VISIT_COLUMNS

_QUARTILES = "quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75"
_FENCES = (
    "q25 - 1.5 * (q75 - q25) AS lower_bound, q75 + 1.5 * (q75 - q25) AS upper_bound"
)
_IS_OUTLIER = "value < lower_bound - 1e-9 OR value > upper_bound + 1e-9"
_STAT_COLUMNS = "mean, std, min_value, q25, median, q75, max_value, skewness, kurtosis"
_BINNED_COLUMNS = ("franja_horaria", "edad_grupo")


def _build_stats_ctes(table: str, columns: list[str] | tuple[str, ...]) -> str:
    """Build the `numbers`, `moments` and `described` CTEs. `described` has one row per numeric column."""
    return f"""
    numbers AS (
        SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS centred
        FROM {unpivot(table, columns, "DOUBLE")}
    ),
    moments AS (
        SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
            min(value) AS min_value, {_QUARTILES}, max(value) AS max_value, {_FENCES},
            CASE WHEN n_values >= 3 THEN if(min_value = max_value, 0, skewness(centred)) END AS skewness,
            CASE WHEN n_values >= 4 THEN if(min_value = max_value, 0, kurtosis(centred)) END AS kurtosis,
            count(*) AS n_rows, count(DISTINCT round(value, 9) + 0) AS n_distinct
        FROM numbers GROUP BY column_name
    ),
    described AS (
        SELECT *, (SELECT count(*) FROM numbers WHERE column_name = m.column_name AND ({_IS_OUTLIER})) AS n_outliers
        FROM moments m
    )"""


_VISIT_STATS_CTES = f"WITH visits AS {VISITS_WITH_FINITE_VALUES}, {_build_stats_ctes('visits', NUMERIC_COLUMNS)}"

DISTRIBUTION_STATS = (
    f"{_VISIT_STATS_CTES} SELECT column_name, n_values, {_STAT_COLUMNS} FROM described"
)

IQR_OUTLIERS = f"""
    {_VISIT_STATS_CTES}
    SELECT column_name, lower_bound, upper_bound, n_outliers AS outlier_count,
        100 * n_outliers / n_rows AS outlier_percentage
    FROM described WHERE n_outliers > 0"""

VALIDATE_FEATURES = f"""
    WITH features AS MATERIALIZED ({FIT_FEATURES}),
    {_build_stats_ctes("features", [*NUMERIC_COLUMNS, *(name for name in FEATURE_TABLE.columns if name not in _BINNED_COLUMNS)])}
    SELECT column_name, n_rows, n_rows - n_values AS n_missing, n_distinct, {_STAT_COLUMNS}, n_outliers FROM described
    UNION ALL BY NAME
    SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct
    FROM {unpivot("features", [*(name for name in VISIT_COLUMNS if name not in NUMERIC_COLUMNS), *_BINNED_COLUMNS], "TEXT")}
    GROUP BY column_name"""

MISSING_VALUE_REPORT = f"""
    WITH visits AS {VISITS_WITH_FINITE_VALUES}
    SELECT column_name, count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_percentage,
        row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank
    FROM {unpivot("visits", VISIT_COLUMNS, "TEXT")} GROUP BY column_name HAVING missing_count > 0"""

DATASET_SUMMARY = f"""
    SELECT count(*) AS n_rows, {len(VISIT_COLUMNS)}::BIGINT AS n_columns,
        (SELECT count(*) FROM ({MISSING_VALUE_REPORT})) AS n_columns_with_missing,
        (SELECT count(*) FROM ({IQR_OUTLIERS})) AS n_columns_with_outliers
    FROM visit_history"""

CORRELATION_MATRIX = f"""
    WITH visits AS {VISITS_WITH_FEATURES},
    numbers AS {unpivot("visits", [*NUMERIC_COLUMNS, "hora", "dia_semana", "mes"], "DOUBLE", "txn_id,")}
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
        nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM numbers a JOIN numbers b USING (txn_id) GROUP BY column_a, column_b"""

QUANTILE_SUMMARY = f"""
    WITH numbers AS {unpivot(VISITS_WITH_FINITE_VALUES, ["antiguedad_socio_unico", "edad", "monto"], "DOUBLE")}
    {expand_template(
        "SELECT column_name, @ AS pct, quantile_cont(value, @ / 100) AS value FROM numbers GROUP BY column_name",
        [0, 25, 50, 75, 98, 99, 100],
        " UNION ALL ",
    )}"""

_GROUP_SIZES = f"""(
    SELECT column_name, value, count(*) AS n_rows
    FROM {unpivot("visit_history", ["ciudad", "segmento_comercial", "cadena", "establecimiento"], "TEXT")}
    WHERE value IS NOT NULL GROUP BY column_name, value
)"""

VALUE_SHARES = f"""
    SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS percentage,
        row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS rank
    FROM {_GROUP_SIZES}"""

BUSIEST_AND_QUIETEST = f"""
    SELECT column_name, "end", value, n_rows,
        row_number() OVER (PARTITION BY column_name, "end" ORDER BY sign * n_rows, value)::INT AS rank
    FROM {_GROUP_SIZES}, (VALUES ('most', -1), ('least', 1)) ends ("end", sign)
    QUALIFY rank <= 5"""

GROUP_SIZE_DISTRIBUTION = f"""
    SELECT column_name, min_rows, count(n_rows) AS n_groups, avg(n_rows) AS mean, stddev_samp(n_rows) AS std,
        min(n_rows) AS min_size, max(n_rows) AS max_size,
        {expand_template("quantile_cont(n_rows, @ / 100) AS q@", [10, 20, 25, 30, 40, 50, 75])},
        count(*) FILTER (n_rows < min_rows) AS groups_below,
        coalesce(sum(n_rows) FILTER (n_rows < min_rows), 0)::BIGINT AS rows_below
    FROM (VALUES ('ciudad', 26), ('cadena', 7), ('establecimiento', 7), ('establecimiento', 14))
        thresholds (column_name, min_rows)
    LEFT JOIN {_GROUP_SIZES} USING (column_name)
    GROUP BY column_name, min_rows"""

GROUP_BOX_STATS = f"""
    WITH tenures AS (
        SELECT column_name, value AS category, antiguedad_socio_unico AS value
        FROM {unpivot("visit_history", ["segmento_comercial", "ciudad"], "TEXT", "antiguedad_socio_unico,")}
    ),
    boxes AS (SELECT column_name, category, {_QUARTILES}, {_FENCES} FROM tenures GROUP BY column_name, category)
    SELECT column_name, category AS value, count(*) AS n_rows, avg(t.value) AS mean, q25, median, q75,
        min(t.value) FILTER (t.value >= lower_bound) AS whisker_low,
        max(t.value) FILTER (t.value <= upper_bound) AS whisker_high,
        row_number() OVER (PARTITION BY column_name ORDER BY median DESC, category) AS rank
    FROM tenures t JOIN boxes USING (column_name, category)
    GROUP BY column_name, category, q25, median, q75"""

HISTOGRAMS = f"""
    WITH points AS (
        SELECT 'tenure' AS series, 10 AS n_bins, antiguedad_socio_unico AS x FROM visit_history
        UNION ALL SELECT 'chain_size', 10, count(*) FROM visit_history GROUP BY cadena
        UNION ALL SELECT 'name_size', 30, count(*) FROM visit_history GROUP BY establecimiento
    ),
    bins AS (
        SELECT series, n_bins, unnest(range(n_bins))::INT AS bin,
            min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM points GROUP BY series, n_bins
    )
    SELECT series, bin, low + bin * (high - low) / b.n_bins AS lower_edge,
        low + (bin + 1) * (high - low) / b.n_bins AS upper_edge,
        count(*) FILTER (
            (x - low) * b.n_bins >= bin * (high - low)
            AND ((x - low) * b.n_bins < (bin + 1) * (high - low) OR bin = b.n_bins - 1)) AS n_values
    FROM bins b JOIN points USING (series) GROUP BY series, bin, low, high, b.n_bins"""
