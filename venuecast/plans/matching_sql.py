"""Exact, brute-force versions of the name matching queries in DuckDB SQL."""

from venuecast.plans.common_sql import WHITE_SPACE


def _build_names_query(table: str) -> str:
    return f"""
    SELECT trim(regexp_replace(lower(establecimiento), '{WHITE_SPACE}+', ' ', 'g')) AS name, count(*) AS n_rows
    FROM {table} WHERE establecimiento IS NOT NULL GROUP BY name"""


def _build_similarity_ctes(names_query: str) -> str:
    """Build the `names`, `vectors` and `links` CTEs; `links` contains each similar pair in both directions."""
    return f"""
    WITH RECURSIVE names AS ({names_query}),
    grams AS (
        SELECT name, unnest([name[i:i + 1] FOR i IN range(1, length(name))]
            || [name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS gram
        FROM names
    ),
    raw AS (
        SELECT name, gram,
            count(*) * (ln((1 + (SELECT count(*) FROM names)) / (1 + count(*) OVER (PARTITION BY gram))) + 1) AS w
        FROM grams GROUP BY name, gram
    ),
    vectors AS (SELECT name, gram, w / sqrt(sum(w * w) OVER (PARTITION BY name)) AS weight FROM raw),
    links AS (
        SELECT a.name AS name_1, b.name AS name_2, sum(a.weight * b.weight) AS similarity
        FROM vectors a JOIN vectors b ON a.gram = b.gram AND a.name <> b.name
        GROUP BY name_1, name_2 HAVING similarity > 0.78
    )"""


CHAR_TFIDF = f"{_build_similarity_ctes(_build_names_query('visit_history'))} SELECT * FROM vectors"

SIMILAR_NAME_PAIRS = f"""
    {_build_similarity_ctes(_build_names_query("visit_history"))}
    SELECT links.*, a.n_rows AS count_1, b.n_rows AS count_2
    FROM links JOIN names a ON a.name = name_1 JOIN names b ON b.name = name_2 WHERE name_1 < name_2"""

SIMILAR_EXTRACT_NAMES = f"{_build_similarity_ctes(_build_names_query('raw_establishments'))} SELECT * FROM links WHERE name_1 < name_2"

NAME_CLUSTERS = f"""
    {_build_similarity_ctes(_build_names_query("visit_history"))},
    reached AS (
        SELECT name, name AS other FROM names
        UNION SELECT name, name_2 FROM reached JOIN links ON other = name_1
    )
    SELECT own.name, own.n_rows, first(other ORDER BY peer.n_rows DESC, other) AS canonical,
        count(*) AS cluster_names, sum(peer.n_rows)::BIGINT AS cluster_rows
    FROM names own JOIN reached USING (name) JOIN names peer ON peer.name = other
    GROUP BY own.name, own.n_rows"""

_KNOWN_AND_NEW = f"""
    SELECT name, extract.n_rows, known.n_rows IS NULL AS is_new
    FROM ({_build_names_query("raw_establishments")}) extract FULL JOIN ({_build_names_query("visit_history")}) known USING (name)"""

MATCH_NEW_NAMES = f"""
    {_build_similarity_ctes(_KNOWN_AND_NEW)},
    closest AS (
        SELECT * FROM links WHERE name_2 IN (SELECT name FROM names WHERE NOT is_new)
        QUALIFY similarity >= max(similarity) OVER (PARTITION BY name_1) - 1e-9
    )
    SELECT name, n_rows, min(name_2) AS known_name, arg_min(similarity, name_2) AS similarity
    FROM names LEFT JOIN closest ON name = name_1 WHERE is_new GROUP BY name, n_rows"""
