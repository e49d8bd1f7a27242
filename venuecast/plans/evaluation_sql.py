"""The scoring and evaluation queries in DuckDB SQL."""

from venuecast.plans.common_sql import (
    IS_BEFORE_CUTOFF,
    VISITS_WITH_FEATURES,
    expand_template,
    finite_or_null,
)

_NUMERIC_COLUMNS = ("hora", "dia_semana", "log_monto", "edad", "antiguedad_socio_unico")
_ONE_HOT_COLUMNS = ("ciudad", "especialidad", "segmento_comercial")

CATALOGUE = """
    SELECT establecimiento, ciudad, n_rows, n_home_rows, open_hour, close_hour
    FROM (
        SELECT establecimiento, ciudad, count(*) AS n_home_rows,
            (sum(count(*)) OVER (PARTITION BY establecimiento))::BIGINT AS n_rows
        FROM visit_history GROUP BY establecimiento, ciudad
        QUALIFY row_number() OVER (PARTITION BY establecimiento ORDER BY count(*) DESC, ciudad) = 1
    ) LEFT JOIN opening_hours USING (establecimiento)"""

IS_OPEN = "(open_hour IS NULL OR (open_hour <= hora AND hora < close_hour))"


def build_scoring_ctes(table: str, key_column: str) -> str:
    """Build CTEs ending in `scores`, which has a logit, probability and rank (`place`) per `id` and `class`."""
    return f"""
    weights AS (SELECT * REPLACE (coalesce({finite_or_null("weight")}, 0) AS weight) FROM model_weights),
    inputs AS (
        SELECT {key_column} AS id,
            unnest(['bias', {expand_template("'@'", _NUMERIC_COLUMNS)}, {expand_template("'@=' || @", _ONE_HOT_COLUMNS)}]) AS from_unit,
            unnest([1, {expand_template("coalesce(@, 0)::DOUBLE", _NUMERIC_COLUMNS)}, 1, 1, 1]) AS value
        FROM {table}
    ),
    units AS (SELECT to_unit AS unit FROM weights WHERE layer = 1 UNION SELECT 'bias'),
    sums AS (
        SELECT id, to_unit AS unit, sum(weight * value) AS total
        FROM inputs JOIN weights USING (from_unit) WHERE layer = 1 GROUP BY id, unit
    ),
    hidden AS (
        SELECT id, list(if(unit = 'bias', 1, greatest(coalesce(total, 0), 0)) ORDER BY unit) AS activations
        FROM (SELECT {key_column} AS id, unnest((SELECT list(unit) FROM units)) AS unit FROM {table})
        LEFT JOIN sums USING (id, unit) GROUP BY id
    ),
    classes AS (
        SELECT class, list(coalesce(weight, 0) ORDER BY unit) AS incoming
        FROM (
            SELECT DISTINCT to_unit AS class, unnest((SELECT list(unit) FROM units)) AS unit
            FROM weights WHERE layer = 2
        )
        LEFT JOIN weights ON layer = 2 AND to_unit = class AND from_unit = unit GROUP BY class
    ),
    odds AS (
        SELECT id, class, list_dot_product(activations, incoming) AS logit,
            exp(logit - max(logit) OVER (PARTITION BY id)) AS odds
        FROM hidden, classes
    ),
    scores AS (
        SELECT *, odds / sum(odds) OVER (PARTITION BY id) AS probability,
            row_number() OVER (PARTITION BY id ORDER BY logit DESC, class)::INT AS place
        FROM odds
    )"""


_RANKED_CTES = f"""
    WITH visits AS {VISITS_WITH_FEATURES}, {build_scoring_ctes("visits", "txn_id")},
    ranked AS (
        SELECT visits.*, place AS label_rank, n_higher, n_tied, coalesce(probability, 0) AS label_probability
        FROM visits LEFT JOIN (
            SELECT *, (rank() OVER (PARTITION BY id ORDER BY logit DESC) - 1)::INT AS n_higher,
                (count(*) OVER (PARTITION BY id, logit))::INT AS n_tied
            FROM scores
        ) ON id = txn_id AND class = establecimiento
    )"""

_RECALL = "avg(if(label_rank <= @, 1, 0))"
_MRR = "avg(coalesce(1 / label_rank, 0))"
_NDCG = """avg(coalesce(
    list_sum([1 / log2(p + 1) FOR p IN generate_series(n_higher + 1, least(n_higher + n_tied, @))]) / n_tied, 0))"""

SCORE_BATCH = f"""
    {_RANKED_CTES}
    SELECT txn_id, class AS predicted, logit, probability, label_probability
    FROM ranked JOIN scores ON id = txn_id AND place = 1"""

LABEL_RANKS = f"{_RANKED_CTES} SELECT txn_id, n_higher, n_tied, label_rank FROM ranked"

EVALUATE_MODEL = f"""
    {_RANKED_CTES}
    SELECT count(*) AS n_rows, {expand_template(_RECALL, [1])} AS accuracy, {expand_template(_NDCG + " AS ndcg_at_@", [3, 5, 10])},
        coalesce(accuracy >= 0.65, false) AS passed
    FROM ranked"""

_METRICS = {
    "accuracy": expand_template(_RECALL, [1]),
    **{f"recall@{k}": expand_template(_RECALL, [k]) for k in (1, 3, 5, 10)},
    **{f"hit_rate@{k}": expand_template(_RECALL, [k]) for k in (3, 5)},
    **{f"precision@{k}": expand_template(_RECALL + " / @", [k]) for k in (3, 5)},
    **{f"ndcg@{k}": expand_template(_NDCG, [k]) for k in (3, 5, 10)},
    "mrr": _MRR,
    "log_loss": "avg(-ln(greatest(label_probability, 1e-15)))",
}

RANKING_METRICS = f"""
    {_RANKED_CTES}
    SELECT unnest({list(_METRICS)}) AS metric, unnest([{", ".join(_METRICS.values())}]) AS value FROM ranked"""

METRICS_BY_SLICE = f"""
    {_RANKED_CTES}
    SELECT dimension, value, count(*) AS n_rows, count(*) - count(label_rank) AS n_unknown,
        {expand_template(_RECALL, [1])} AS accuracy, {expand_template(_RECALL, [3])} AS recall_at_3, {_MRR} AS mrr
    FROM (
        SELECT label_rank, unnest(['ciudad', 'segmento_comercial', 'month']) AS dimension,
            unnest([ciudad, segmento_comercial, strftime(hora_inicio, '%Y-%m')]) AS value
        FROM ranked
    )
    WHERE value IS NOT NULL GROUP BY dimension, value"""

CONSTRAINED_REPLAY_METRICS = f"""
    {_RANKED_CTES},
    filtered AS (
        SELECT id, class, row_number() OVER (PARTITION BY id ORDER BY place) AS place
        FROM scores JOIN visits v ON id = txn_id
        JOIN ({CATALOGUE}) c ON c.establecimiento = class AND c.ciudad = v.ciudad
        WHERE {IS_OPEN}
    )
    SELECT ciudad, count(*) AS n_rows, count(place) AS n_reachable, count(*) FILTER (place <= 5) AS hits_filtered,
        count(*) FILTER (label_rank <= 5) AS hits_unfiltered
    FROM ranked LEFT JOIN filtered ON id = txn_id AND class = establecimiento
    WHERE hora_inicio IS NOT NULL GROUP BY ciudad"""

POPULARITY_BASELINE_METRICS = f"""
    SELECT count(*) AS n_rows, count(*) - count(label_rank) AS n_unranked,
        {expand_template(_RECALL + " AS recall_at_@", [1, 3, 5, 10])}, {_MRR} AS mrr
    FROM visit_history LEFT JOIN (
        SELECT ciudad, establecimiento,
            row_number() OVER (PARTITION BY ciudad ORDER BY count(*) DESC, establecimiento) AS label_rank
        FROM visit_history WHERE {IS_BEFORE_CUTOFF} GROUP BY ciudad, establecimiento
    ) USING (ciudad, establecimiento)
    WHERE hora_inicio >= TIMESTAMP '2024-10-01'"""
