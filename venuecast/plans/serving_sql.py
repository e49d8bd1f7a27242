"""DuckDB SQL equivalents of the serving queries."""

from venuecast.operators.members import FALLBACK_CATEGORIES, TEMPLATE_COLUMNS
from venuecast.plans.common_sql import (
    VISITS_WITH_FINITE_VALUES,
    IS_BEFORE_CUTOFF,
    expand_template,
)
from venuecast.plans.evaluation_sql import CATALOGUE, IS_OPEN, build_scoring_ctes

ITEM_CATALOGUE = CATALOGUE

VALIDATE_REQUESTS = """
    SELECT request_id, count(*) AS n_deliveries, id_persona, ciudad, hora, coalesce(k, 5) AS k, CASE
        WHEN id_persona IS NULL THEN 'missing_member' WHEN ciudad IS NULL THEN 'missing_city'
        WHEN hora IS NULL THEN 'missing_hour' WHEN hora NOT BETWEEN 0 AND 23 THEN 'bad_hour'
        WHEN k NOT BETWEEN 1 AND 20 THEN 'bad_k' END AS reject_reason
    FROM rec_requests GROUP BY request_id, id_persona, ciudad, hora, rec_requests.k"""

IS_VALID = """coalesce(
    id_persona IS NOT NULL AND ciudad IS NOT NULL AND hora BETWEEN 0 AND 23 AND coalesce(k, 5) BETWEEN 1 AND 20,
    false)"""
_VALID_REQUESTS = f"(SELECT DISTINCT * REPLACE (coalesce(k, 5) AS k) FROM rec_requests WHERE {IS_VALID})"

MEMBER_HISTORY = f"""
    SELECT txn_id, id_persona, hora_inicio, ciudad, especialidad, establecimiento, monto
    FROM {VISITS_WITH_FINITE_VALUES} WHERE id_persona IN (SELECT id_persona FROM rec_requests)"""

LATEST_ROW_PER_MEMBER = f"""
    SELECT * FROM {VISITS_WITH_FINITE_VALUES} WHERE id_persona IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY hora_inicio DESC NULLS LAST, txn_id DESC) = 1"""

_MODE_TEMPLATE = "(SELECT @ FROM visit_history WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
_MODE_COLUMNS = ", ".join(
    expand_template(f"coalesce({_MODE_TEMPLATE}, '{fallback}') AS @", [name])
    for name, fallback in FALLBACK_CATEGORIES.items()
)

COLD_START_PROFILE = f"""
    SELECT 'median' AS profile, median(monto) AS monto, trunc(median(edad)) AS edad,
        median(antiguedad_socio_unico) AS antiguedad_socio_unico, {_MODE_COLUMNS}, 'INDEPENDIENTE' AS cadena,
        'UNKNOWN_USER' AS establecimiento
    FROM {VISITS_WITH_FINITE_VALUES}
    UNION ALL
    SELECT 'mean', avg(monto), trunc(avg(edad)), trunc(avg(antiguedad_socio_unico)), {_MODE_COLUMNS},
        {expand_template(_MODE_TEMPLATE, ["cadena"])}, NULL
    FROM {VISITS_WITH_FINITE_VALUES}"""


def _build_request_rows_sql(profile: str) -> str:
    return f"""
    SELECT request_id, id_persona, r.ciudad, hora, k, received_at::DATE + to_hours(hora) AS hora_inicio,
        txn_id IS NOT NULL AS used_real_user_data,
        {expand_template("if(used_real_user_data, latest.@, stranger.@) AS @", TEMPLATE_COLUMNS)}
    FROM {_VALID_REQUESTS} r LEFT JOIN ({LATEST_ROW_PER_MEMBER}) latest USING (id_persona)
    JOIN ({COLD_START_PROFILE}) stranger ON profile = '{profile}'"""


def _build_scored_requests_cte(profile: str) -> str:
    return f"""
    WITH requests AS (
        SELECT *, isodow(hora_inicio) - 1 AS dia_semana, CASE WHEN monto > -1 THEN ln(1 + monto) END AS log_monto
        FROM ({_build_request_rows_sql(profile)})
    ),
    {build_scoring_ctes("requests", "request_id")}"""


BUILD_REQUEST_ROWS = _build_request_rows_sql("median")

RECOMMEND = f"""
    {_build_scored_requests_cte("median")},
    candidates AS (
        SELECT r.*, class, place, exp(logit - max(logit) OVER (PARTITION BY id)) AS odds
        FROM requests r JOIN scores ON id = request_id
        JOIN ({CATALOGUE}) c ON c.establecimiento = class AND c.ciudad = r.ciudad
        WHERE {IS_OPEN}
    )
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS rank,
        class AS establecimiento, odds / sum(odds) OVER (PARTITION BY request_id) AS probability, ciudad,
        used_real_user_data
    FROM candidates QUALIFY rank <= k"""

RECOMMEND_RESPONSES = f"""
    SELECT request_id, coalesce(picks, []) AS recommendations, true AS filtered_by_location,
        EXISTS (FROM opening_hours) AS filtered_by_time,
        EXISTS (FROM visit_history WHERE id_persona = r.id_persona) AS used_real_user_data
    FROM {_VALID_REQUESTS} r LEFT JOIN (
        SELECT request_id, list(struct_pack(establecimiento, probability, ciudad) ORDER BY rank) AS picks
        FROM ({RECOMMEND}) GROUP BY request_id
    ) USING (request_id)"""

SERVING_BACKTEST = f"""
    WITH rec_requests AS (
        SELECT txn_id AS request_id, hora_inicio AS received_at, id_persona, ciudad, hour(hora_inicio) AS hora,
            5 AS k, establecimiento AS visited
        FROM main.visit_history WHERE NOT {IS_BEFORE_CUTOFF}
    ),
    visit_history AS (SELECT * FROM main.visit_history WHERE {IS_BEFORE_CUTOFF}),
    outcomes AS (
        SELECT r.ciudad, id_persona, count(rank) AS n_picks, min(rank) FILTER (establecimiento = visited) AS place
        FROM {_VALID_REQUESTS} r LEFT JOIN ({RECOMMEND}) USING (request_id)
        GROUP BY request_id, r.ciudad, id_persona
    )
    SELECT ciudad, EXISTS (FROM visit_history WHERE id_persona = outcomes.id_persona) AS used_real_user_data,
        count(*) AS n_requests, count(*) FILTER (n_picks = 0) AS n_unanswered,
        count(*) FILTER (place = 1) / count(*) AS accuracy, count(place) / count(*) AS hit_rate,
        avg(coalesce(1 / place, 0)) AS mrr
    FROM outcomes GROUP BY ciudad, used_real_user_data"""

RECOMMEND_UNCONSTRAINED = f"""
    {_build_scored_requests_cte("mean")}
    SELECT id AS request_id, place AS rank, class AS establecimiento, probability, 100 * probability AS confidence_pct
    FROM scores WHERE place <= 3"""

RECOMMEND_POPULAR = f"""
    SELECT id_persona, rank, c.establecimiento, ciudad, probability
    FROM ({LATEST_ROW_PER_MEMBER}) JOIN (
        SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY ciudad) AS probability,
            (row_number() OVER (PARTITION BY ciudad ORDER BY n_rows DESC, establecimiento))::INT AS rank
        FROM ({CATALOGUE}) QUALIFY rank <= 5
    ) c USING (ciudad)"""

CANDIDATE_COVERAGE = f"""
    WITH catalogue AS ({CATALOGUE})
    SELECT ciudad, hora, count(*) AS n_requests, n_in_city, n_open, count(*) FILTER (k > n_open) AS n_short
    FROM (
        SELECT *, (SELECT count(*) FROM catalogue WHERE ciudad = r.ciudad) AS n_in_city,
            (SELECT count(*) FROM catalogue WHERE ciudad = r.ciudad AND {IS_OPEN}) AS n_open
        FROM {_VALID_REQUESTS} r
    )
    GROUP BY ciudad, hora, n_in_city, n_open"""
