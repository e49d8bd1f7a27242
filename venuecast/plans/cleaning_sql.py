"""The cleaning queries in DuckDB SQL."""

from venuecast.plans.common_sql import (
    VISITS_WITH_FINITE_VALUES,
    expand_template,
    finite_or_null,
    strip_whitespace,
)

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_PARSE_ID = f"""CASE WHEN regexp_full_match(@, {_NUMBER_PATTERN}) AND try_cast(@ AS DECIMAL(38, 19)) % 1 = 0
    THEN try_cast(try_cast(@ AS DECIMAL(38, 19)) AS BIGINT) END AS @"""
_PARSE_TIME = """CASE WHEN regexp_full_match(@, ' *([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
    THEN day::DATE + try_cast(trim(@) AS TIME) END AS @"""
_NORMALIZE_TEMPLATE = "trim(regexp_replace(lower(@), '[^a-z]+', ' ', 'g'))"
_TITLE_CASE_COLUMNS = "especialidad localizacion_externa estado_civil genero segmento_comercial ciudad zona region cadena".split()


def _normalize(expr: str) -> str:
    return expand_template(_NORMALIZE_TEMPLATE, [f"coalesce({expr}, 'none')"])


def _title_case(expr: str) -> str:
    words = rf"regexp_extract_all({expr}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[\s\S]')"
    return f"if({expr} = '', '', array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ''))"


def _filter_steps(table: str, name_expr: str) -> str:
    return f"""
        tenure AS (
            SELECT * FROM {table}
            WHERE antiguedad_socio_unico < (SELECT quantile_cont(antiguedad_socio_unico, 0.99) FROM {table})
        ),
        city AS (SELECT * FROM tenure QUALIFY count(*) OVER (PARTITION BY ciudad) > 25),
        chain AS (SELECT * FROM city QUALIFY count(*) OVER (PARTITION BY cadena) >= 7),
        renamed AS (SELECT * REPLACE ({name_expr} AS establecimiento) FROM chain),
        name AS (SELECT * FROM renamed QUALIFY count(*) OVER (PARTITION BY establecimiento) >= 7)"""


TYPE_TRANSACTIONS = f"""
    SELECT txn_id, day AS diaid, {expand_template(_PARSE_ID, ["id_persona", "id_establecimiento"])}, especialidad,
        {expand_template(_PARSE_TIME, ["hora_inicio", "hora_fin"])}, localizacion_externa,
        CASE WHEN regexp_full_match(monto, {_NUMBER_PATTERN}) THEN {finite_or_null("try_cast(monto AS DOUBLE)")} END AS monto,
        {expand_template(finite_or_null("@") + " AS @", ["neteo_mensual", "neteo_diario"])}
    FROM (
        SELECT *, CASE WHEN regexp_full_match(diaid, ' *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}}) *')
            THEN try_strptime(replace(trim(diaid), '-', ''), '%Y%m%d') END AS day
        FROM raw_transactions
    )"""

_FILL_WITH_MODE = """coalesce(@, (
    SELECT @ FROM raw_members WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)) AS @"""

PREPARE_MEMBERS = f"""
    SELECT {expand_template(_PARSE_ID, ["id_persona"])}, estado_civil, {finite_or_null("edad")} AS edad, genero, rol,
        coalesce(tenure, avg(tenure) OVER ()) AS antiguedad_socio_unico, segmento_comercial,
        {expand_template(_FILL_WITH_MODE, ["ciudad", "zona", "region"])}
    FROM (SELECT *, {finite_or_null("antiguedad_socio_unico")} AS tenure FROM raw_members)"""

_PREPARED_CTES = f"""
    typed AS ({TYPE_TRANSACTIONS}),
    people AS ({PREPARE_MEMBERS}),
    branches AS (SELECT {expand_template(_PARSE_ID, ["id_establecimiento"])}, cadena, establecimiento FROM raw_establishments),
    members AS (SELECT * FROM typed JOIN people USING (id_persona)),
    establishments AS (SELECT * FROM members JOIN branches USING (id_establecimiento)),
    required AS (
        SELECT * FROM establishments
        WHERE {expand_template("@ IS NOT NULL", ["cadena", "establecimiento", "especialidad", "localizacion_externa"], " AND ")}
    )"""

BUILD_EXTENDED = f"WITH {_PREPARED_CTES} SELECT * FROM required"

REJECTED_TRANSACTIONS = f"""
    WITH {_PREPARED_CTES}
    SELECT txn_id, raw.load_date, CASE
        WHEN t.id_persona IS NULL THEN 'bad_member_id'
        WHEN txn_id NOT IN (SELECT txn_id FROM members) THEN 'unknown_member'
        WHEN t.id_establecimiento IS NULL THEN 'bad_establishment_id'
        WHEN txn_id NOT IN (SELECT txn_id FROM establishments) THEN 'unknown_establishment'
        WHEN txn_id NOT IN (SELECT txn_id FROM establishments WHERE cadena || establecimiento IS NOT NULL)
            THEN 'incomplete_establishment'
        WHEN t.especialidad IS NULL THEN 'no_specialty'
        ELSE 'no_location' END AS reason
    FROM typed t JOIN raw_transactions raw USING (txn_id)
    WHERE txn_id NOT IN (SELECT txn_id FROM required)"""

NORMALIZE_TEXT = f"""
    SELECT txn_id, {expand_template(_NORMALIZE_TEMPLATE + " AS @", ["rol"])},
        {expand_template(_title_case(_NORMALIZE_TEMPLATE) + " AS @", [*_TITLE_CASE_COLUMNS, "establecimiento"])}
    FROM visit_history"""

PARSE_ALIAS_DICTIONARY = f"""
    SELECT {strip_whitespace("line[:strpos(line, ':') - 1]")} AS variant,
        arg_max({strip_whitespace("line[strpos(line, ':') + 1:]")}, line_no) AS canonical
    FROM alias_lines WHERE contains(line, ':') GROUP BY variant"""

CANONICALIZE_NAMES = f"""
    SELECT establecimiento, n_rows, plain_name, coalesce(canonical, plain_name) AS canonical,
        variant IS NOT NULL AS aliased
    FROM (
        SELECT establecimiento, count(*) AS n_rows, {_normalize("establecimiento")} AS plain_name
        FROM raw_establishments WHERE establecimiento IS NOT NULL GROUP BY establecimiento
    ) LEFT JOIN ({PARSE_ALIAS_DICTIONARY}) ON plain_name = variant"""

_CANONICAL = "coalesce((SELECT canonical FROM aliases WHERE variant = establecimiento), establecimiento)"
_CLEANED_CTES = f"""
    {_PREPARED_CTES},
    aliases AS ({PARSE_ALIAS_DICTIONARY}),
    plain AS (
        SELECT * REPLACE (
            trunc(antiguedad_socio_unico)::BIGINT AS antiguedad_socio_unico,
            {expand_template(_normalize("@") + " AS @", ["rol", "establecimiento"])},
            {expand_template(_title_case(_normalize("@")) + " AS @", _TITLE_CASE_COLUMNS)})
        FROM required
    ),
    {_filter_steps("plain", _CANONICAL)}"""

CLEAN_TRANSACTIONS = f"WITH {_CLEANED_CTES} SELECT * FROM name"

_STEP_COUNTS = " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS rows_after FROM {step}"
    for step_no, step in enumerate(
        "typed members establishments required tenure city chain name".split()
    )
)

FILTER_ATTRITION = f"""
    WITH {_CLEANED_CTES}
    SELECT step_no, step, lag(rows_after) OVER (ORDER BY step_no) AS rows_before, rows_after,
        rows_before - rows_after AS removed, 100 * removed / nullif(rows_before, 0) AS removed_pct
    FROM ({_STEP_COUNTS}) QUALIFY step_no > 0"""

FILTER_HISTORY = f"""
    WITH tidy AS (
        SELECT * REPLACE ({expand_template(_title_case(strip_whitespace("@")) + " AS @", [*_TITLE_CASE_COLUMNS, "establecimiento"])})
        FROM {VISITS_WITH_FINITE_VALUES}
    ),
    {_filter_steps("tidy", "establecimiento")}
    SELECT * FROM name"""

FILTER_UNTIL_STABLE = """
    WITH RECURSIVE peeled AS (
        SELECT txn_id, ciudad, cadena, establecimiento, false AS is_stable FROM visit_history
        UNION ALL
        SELECT txn_id, ciudad, cadena, establecimiento, bool_and(is_kept) OVER ()
        FROM (
            SELECT *, count(*) OVER (PARTITION BY ciudad) > 25 AND count(*) OVER (PARTITION BY cadena) >= 7
                AND count(*) OVER (PARTITION BY establecimiento) >= 7 AS is_kept
            FROM peeled WHERE NOT is_stable
        )
        QUALIFY is_kept
    )
    SELECT * EXCLUDE (is_stable) FROM peeled WHERE is_stable"""
