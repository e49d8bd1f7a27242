"""DuckDB SQL equivalent of the positional split, the only split with a unique expected result."""

SPLIT_POSITIONAL = """
    SELECT txn_id, row_number() OVER (ORDER BY hora_inicio NULLS LAST, txn_id) AS row_position,
        if(row_position <= 7 * count(*) OVER () // 10, 'baseline', 'current') AS slice
    FROM visit_history"""
