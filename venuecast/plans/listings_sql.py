"""The listing queries in DuckDB SQL."""

_TIMESTAMP_PATTERN = "'([0-9]{4}[-_]?[0-9]{2}[-_]?[0-9]{2})([-_]?[0-9]{6})?'"

PICK_NEWEST_SNAPSHOT = f"""
    WITH parts AS (
        SELECT *, split_part(object_key, '/', 1) AS area, regexp_extract(object_key, {_TIMESTAMP_PATTERN}, 1) AS day,
            right(regexp_extract(object_key, {_TIMESTAMP_PATTERN}, 2), 6) AS clock
        FROM store_listing JOIN (VALUES ('df_extendida_clean'), ('df_sampled'), ('df_features')) stages (prefix)
            ON starts_with(split_part(object_key, '/', -1), prefix)
        WHERE contains(object_key, '/')
    ),
    stamped AS (
        SELECT *, CASE WHEN length(day) IN (8, 10) AND day[:4] > '0000' THEN try_strptime(
            translate(day, '-_', '')
                || if(regexp_full_match(clock, '([01][0-9]|2[0-3])([0-5][0-9]){{2}}'), clock, '000000'),
            '%Y%m%d%H%M%S') END AS snapshot_at
        FROM parts
    )
    SELECT area, prefix, count(*) OVER (PARTITION BY area, prefix) AS n_files, object_key, snapshot_at
    FROM stamped
    QUALIFY row_number() OVER (
        PARTITION BY area, prefix
        ORDER BY snapshot_at IS NULL, coalesce(snapshot_at, modified_at) DESC, object_key) = 1"""

PICK_LATEST_DATED = """
    SELECT split_part(object_key, '/', 1) AS area, file_name, count(*) AS n_files,
        max(store_listing.object_key) AS object_key, arg_max(size_bytes, store_listing.object_key) AS size_bytes
    FROM store_listing
    JOIN (VALUES ('features.parquet'), ('sampled_data.parquet'), ('metrics.json')) outputs (file_name)
        ON ends_with(object_key, file_name)
    WHERE starts_with(object_key, split_part(object_key, '/', 1) || '/runs/')
    GROUP BY area, file_name"""
