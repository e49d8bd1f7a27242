"""Schemas of the library's input and output tables.

Columns keep their Spanish names from the source card system; see the README for a glossary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TENURE_COLUMN = "antiguedad_socio_unico"

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TIME, _DATE = TimestampNTZType(), DateType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TRANSACTIONS = _schema(
    txn_id=_LONG,
    diaid=_TEXT,
    id_persona=_TEXT,
    id_establecimiento=_TEXT,
    especialidad=_TEXT,
    hora_inicio=_TEXT,
    hora_fin=_TEXT,
    localizacion_externa=_TEXT,
    monto=_TEXT,
    neteo_mensual=_DOUBLE,
    neteo_diario=_DOUBLE,
)
LOADED_TRANSACTIONS = StructType([*RAW_TRANSACTIONS, StructField("load_date", _DATE)])
RAW_MEMBERS = _schema(
    id_persona=_TEXT,
    estado_civil=_TEXT,
    edad=_DOUBLE,
    genero=_TEXT,
    rol=_TEXT,
    antiguedad_socio_unico=_DOUBLE,
    segmento_comercial=_TEXT,
    ciudad=_TEXT,
    zona=_TEXT,
    region=_TEXT,
)
RAW_ESTABLISHMENTS = _schema(
    id_establecimiento=_TEXT, cadena=_TEXT, establecimiento=_TEXT
)
ALIAS_LINES = _schema(line_no=_LONG, line=_TEXT)
VISITS = _schema(
    txn_id=_LONG,
    diaid=_TIME,
    id_persona=_LONG,
    id_establecimiento=_LONG,
    especialidad=_TEXT,
    hora_inicio=_TIME,
    hora_fin=_TIME,
    localizacion_externa=_TEXT,
    monto=_DOUBLE,
    neteo_mensual=_DOUBLE,
    neteo_diario=_DOUBLE,
    estado_civil=_TEXT,
    edad=_DOUBLE,
    genero=_TEXT,
    rol=_TEXT,
    antiguedad_socio_unico=_LONG,
    segmento_comercial=_TEXT,
    ciudad=_TEXT,
    zona=_TEXT,
    region=_TEXT,
    cadena=_TEXT,
    establecimiento=_TEXT,
)
OPENING_HOURS = _schema(establecimiento=_TEXT, open_hour=_INT, close_hour=_INT)
MODEL_WEIGHTS = _schema(layer=_INT, from_unit=_TEXT, to_unit=_TEXT, weight=_DOUBLE)
REQUESTS = _schema(
    request_id=_LONG,
    received_at=_TIME,
    id_persona=_LONG,
    ciudad=_TEXT,
    hora=_INT,
    k=_INT,
)
REQUEST_BODIES = _schema(body_id=_LONG, received_at=_TIME, body=_TEXT)
STORE_LISTING = _schema(object_key=_TEXT, modified_at=_TIME, size_bytes=_LONG)


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. `DiaID`, `dia_id` and `Dia ID` all resolve to `diaid`."""
    column_lookup = {_normalize_column_name(name): name for name in df.columns} | {
        name.lower(): name for name in df.columns
    }
    source_columns = {
        name: column_lookup.get(
            name.lower(), column_lookup.get(_normalize_column_name(name))
        )
        for name in schema.names
    }
    missing = [name for name, source in source_columns.items() if source is None]
    if missing:
        raise MissingColumnError(f"Missing required columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST(`{source_columns[field.name]}` AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def _normalize_column_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))
