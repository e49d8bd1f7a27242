"""The feature queries in DuckDB SQL."""

from venuecast.operators.features import (
    CODE_COLUMNS,
    FEATURE_TABLE,
    INTERACTION_COLUMNS,
    MODEL_INPUTS,
    TEMPORAL_COLUMNS,
    USER_COLUMNS,
)
from venuecast.operators.habits import SPENDING_FEATURES
from venuecast.plans.cleaning_sql import CLEAN_TRANSACTIONS
from venuecast.plans.common_sql import (
    VISITS_WITH_FINITE_VALUES,
    IS_BEFORE_CUTOFF,
    VISITS_WITH_FEATURES,
    expand_template,
    finite_or_null,
)
from venuecast.schemas import VISITS

_TEXT_COLUMNS = "especialidad estado_civil genero rol segmento_comercial ciudad zona region cadena establecimiento".split()
_CATEGORY_FILL_VALUES = {
    **dict.fromkeys(_TEXT_COLUMNS, "None"),
    "franja_horaria": "nan",
    "edad_grupo": "nan",
}

_TABLE_BINS = """
    CASE WHEN hora <= 6 THEN 'Madrugada' WHEN hora <= 12 THEN 'Manana' WHEN hora <= 18 THEN 'Tarde'
        WHEN hora <= 23 THEN 'Noche' END AS franja_horaria,
    CASE WHEN edad <= 0 THEN NULL WHEN edad <= 25 THEN 'Joven' WHEN edad <= 35 THEN 'Adulto_Joven'
        WHEN edad <= 45 THEN 'Adulto' WHEN edad <= 55 THEN 'Maduro' WHEN edad <= 100 THEN 'Senior'
        END AS edad_grupo"""
_MODEL_BINS = """
    CASE WHEN hora BETWEEN 6 AND 11 THEN 'Manana' WHEN hora BETWEEN 12 AND 17 THEN 'Tarde'
        WHEN hora BETWEEN 18 AND 21 THEN 'Noche' ELSE 'Madrugada' END AS franja_horaria,
    CASE WHEN edad <= 0 THEN NULL WHEN edad <= 25 THEN '18-25' WHEN edad <= 35 THEN '26-35'
        WHEN edad <= 45 THEN '36-45' WHEN edad <= 55 THEN '46-55' WHEN edad <= 100 THEN '55+' END AS edad_grupo"""

MEMBER_SPENDING = """
    coalesce(avg(monto), 0) AS user_avg_spending, coalesce(stddev_samp(monto), 0) AS user_std_spending,
    coalesce(min(monto), 0) AS user_min_spending, coalesce(max(monto), 0) AS user_max_spending"""

_VOCABULARIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, value, row_number() OVER (ORDER BY value) - 1 AS code
        FROM (SELECT DISTINCT coalesce({name}, '{fill_value}') AS value FROM fitted)"""
    for name, fill_value in _CATEGORY_FILL_VALUES.items()
)
_CODE_LOOKUPS = ", ".join(
    f"(SELECT code FROM vocabularies WHERE feature = '{name}' AND value = coalesce(v.{name}, '{fill_value}'))"
    f" AS {name}_code"
    for name, fill_value in _CATEGORY_FILL_VALUES.items()
)


def _fitted_count(*keys: str) -> str:
    return f"(SELECT count(*) FROM fitted f WHERE {expand_template('f.@ = v.@', keys, ' AND ')})"


def _build_feature_query(
    final_select: str, bins: str = _TABLE_BINS, is_fitted: str = "true"
) -> str:
    """Build a query over the `featured` CTE: all features for every visit, fitted on rows matching `is_fitted`."""
    return f"""
    WITH visits AS (SELECT *, {bins} FROM {VISITS_WITH_FEATURES}),
    fitted AS (SELECT * FROM visits WHERE {is_fitted}),
    vocabularies AS ({_VOCABULARIES}),
    spending AS (SELECT id_persona, {MEMBER_SPENDING} FROM fitted GROUP BY id_persona),
    looked_up AS (
        SELECT v.*, {_CODE_LOOKUPS},
            {expand_template("coalesce(user_@_spending, 0) AS user_@_spending", ["avg", "std", "min", "max"])},
            {_fitted_count("id_persona", "establecimiento")} AS user_establishment_freq,
            {_fitted_count("id_persona", "especialidad")} AS user_specialty_freq,
            {_fitted_count("id_persona", "ciudad")} AS user_city_freq,
            {_fitted_count("establecimiento")} AS establishment_popularity,
            {_fitted_count("especialidad")} AS specialty_popularity,
            {_fitted_count("ciudad")} AS city_popularity,
            (SELECT max(antiguedad_socio_unico) FROM fitted) AS max_tenure
        FROM visits v LEFT JOIN spending USING (id_persona)
    ),
    featured AS (
        SELECT *, {expand_template("coalesce(@_code, 0) AS @_encoded", _CATEGORY_FILL_VALUES)},
            {expand_template("(@_code IS NULL)::INT", _CATEGORY_FILL_VALUES, " + ")} AS n_unseen,
            {expand_template("@(2 * pi() * hora / 24) AS hora_@, @(2 * pi() * mes / 12) AS mes_@", ["sin", "cos"])},
            {expand_template("@(2 * pi() * dia_semana / 7) AS dia_@, dia_@ AS dia_semana_@", ["sin", "cos"])},
            day(hora_inicio)::INT AS dia_mes, if(dia_semana >= 5, 1, 0) AS es_fin_semana,
            {finite_or_null("monto * monto")} AS monto_squared, edad_grupo_encoded AS grupo_edad_encoded,
            if(max_tenure > 0, antiguedad_socio_unico / max_tenure, 0) AS antiguedad_normalizada,
            hora * ciudad_encoded AS hora_ciudad_interaction,
            coalesce((monto - user_avg_spending) / (user_std_spending + 1), 0) AS spending_deviation,
            coalesce(monto / nullif(user_avg_spending + 1, 0), 0) AS spending_ratio
        FROM looked_up
    )
    {final_select}"""


def _build_all_visits_query(columns: tuple[str, ...], bins: str = _TABLE_BINS) -> str:
    return _build_feature_query(
        f"SELECT txn_id, {', '.join(columns)} FROM featured", bins
    )


def _build_new_visits_query(*columns: str) -> str:
    return _build_feature_query(
        f"SELECT txn_id, {', '.join(columns)} FROM featured WHERE NOT {IS_BEFORE_CUTOFF}",
        is_fitted=IS_BEFORE_CUTOFF,
    )


TEMPORAL_FEATURES = _build_all_visits_query(TEMPORAL_COLUMNS)
USER_FEATURES = _build_all_visits_query(USER_COLUMNS)
INTERACTION_FEATURES = _build_all_visits_query(INTERACTION_COLUMNS)
RELATIVE_SPENDING = _build_all_visits_query(SPENDING_FEATURES)
MEMBER_ONLY_FEATURES = _build_all_visits_query(MODEL_INPUTS.columns, _MODEL_BINS)
FIT_LABEL_VOCABULARIES = _build_feature_query("SELECT * FROM vocabularies")
FIT_FEATURES = _build_feature_query(
    f"""SELECT * FROM (SELECT {", ".join([*VISITS.names, *FEATURE_TABLE.columns])} FROM featured)
    WHERE COLUMNS(*) IS NOT NULL"""
)
FEATURIZE_RAW_EXTRACTS = f"WITH visit_history AS MATERIALIZED ({CLEAN_TRANSACTIONS}) SELECT * FROM ({FIT_FEATURES})"
ASSEMBLE_FEATURES = _build_feature_query(
    f"""SELECT txn_id, [{expand_template("coalesce(@, 0)::FLOAT", MODEL_INPUTS.columns)}] AS features,
        establecimiento_encoded AS label
    FROM featured""",
    _MODEL_BINS,
)

TRANSFORM_FEATURES = _build_new_visits_query(*FEATURE_TABLE.columns)
LOOKUP_FITTED_STATS = _build_new_visits_query(
    "user_specialty_freq", "user_city_freq", *SPENDING_FEATURES
)
LABEL_ENCODE_APPLY = _build_new_visits_query(
    *CODE_COLUMNS,
    "n_unseen",
    """(SELECT value FROM vocabularies WHERE feature = 'establecimiento' AND code = establecimiento_encoded)
        AS establecimiento_decoded""",
)

FITTED_STATE_TABLES = f"""
    SELECT id_persona, count(*) AS n_rows, count(DISTINCT especialidad) AS n_specialties,
        count(DISTINCT ciudad) AS n_cities, {MEMBER_SPENDING}
    FROM {VISITS_WITH_FINITE_VALUES} WHERE id_persona IS NOT NULL GROUP BY id_persona"""

ITEM_TICKET_STATS = f"""
    SELECT txn_id, establecimiento, avg(monto) OVER same_name AS establishment_avg_ticket,
        count(monto) OVER same_name AS establishment_popularity
    FROM {VISITS_WITH_FINITE_VALUES} WINDOW same_name AS (PARTITION BY establecimiento)"""

REINDEX_FREQUENT_CLASSES = """
    SELECT txn_id, establecimiento, old_code, dense_rank() OVER (ORDER BY establecimiento) - 1 AS new_code
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY establecimiento) - 1 AS old_code FROM visit_history
        QUALIFY count(*) OVER (PARTITION BY establecimiento) >= 10
    )"""
