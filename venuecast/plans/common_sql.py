"""Shared helpers and SQL fragments for the DuckDB queries."""

from collections.abc import Iterable

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def finite_or_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def strip_whitespace(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def expand_template(
    template: str, items: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each item for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", str(item)) for item in items)


def unpivot(
    table: str, columns: Iterable[str], value_type: str, id_columns_sql: str = ""
) -> str:
    """Return a subquery that unpivots the given columns into (`column_name`, `value`) rows."""
    select_template = f"SELECT {id_columns_sql} '@' AS column_name, @::{value_type} AS value FROM {table}"
    return f"({expand_template(select_template, columns, ' UNION ALL ')})"


VISITS_WITH_FINITE_VALUES = f"""(
    SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", ["monto", "neteo_mensual", "neteo_diario", "edad"])})
    FROM visit_history
)"""

VISITS_WITH_FEATURES = f"""(
    SELECT *, hour(hora_inicio)::INT AS hora, (isodow(hora_inicio) - 1)::INT AS dia_semana,
        month(hora_inicio)::INT AS mes, CASE WHEN monto > -1 THEN ln(1 + monto) END AS log_monto
    FROM {VISITS_WITH_FINITE_VALUES}
)"""

IS_BEFORE_CUTOFF = "coalesce(hora_inicio < TIMESTAMP '2024-10-01', false)"
