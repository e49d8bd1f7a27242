"""DuckDB reference query for the vector search. It scores every pair, so it is only suitable for small tables."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.steps, found.steps)::BIGINT AS score,
        (row_number() OVER (PARTITION BY asked.vec_id ORDER BY score DESC, found.vec_id))::INT AS rank
    FROM vectors asked JOIN vectors found ON asked.vec_id % 50 = 0 AND asked.vec_id <> found.vec_id
    QUALIFY rank <= 5"""
