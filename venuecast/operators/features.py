"""Feature sets that are fitted once on visits, stored as tables, and applied to later batches.

All statistics are fixed at fit time, so a row's features do not depend on the other rows in its batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, hour, lit
from pyspark.sql.types import StructType

from venuecast.core.lookup import Lookup, join_lookups
from venuecast.core.staging import Sized, add_optimizer_barrier, stage
from venuecast.functions import features as per_visit
from venuecast.operators import habits, vocabulary
from venuecast.operators.frequencies import null_non_finite
from venuecast.schemas import TENURE_COLUMN
from venuecast.session import run_concurrently
from venuecast.sources import files

# Frequency features and their source columns. Each counts visits with the row's value, per member or overall.
MEMBER_FREQUENCIES = {
    "user_establishment_freq": "establecimiento",
    "user_specialty_freq": "especialidad",
    "user_city_freq": "ciudad",
}
POPULARITIES = {
    "establishment_popularity": "establecimiento",
    "specialty_popularity": "especialidad",
    "city_popularity": "ciudad",
}
_MEMBER_CATEGORIES = (
    "estado_civil",
    "genero",
    "rol",
    "segmento_comercial",
    "ciudad",
    "zona",
    "region",
)
_BINNED_COLUMNS = ("franja_horaria", "edad_grupo", "grupo_edad")
# Using any of these as a model input causes target leakage.
_TARGET_COLUMNS = frozenset(
    {"establecimiento", "establecimiento_encoded", "id_establecimiento", "label"}
)


def _table_columns() -> dict[str, Column]:
    age_group = per_visit.bucketize(
        col("edad"), per_visit.AGE_EDGES, per_visit.AGE_GROUP_LABELS
    )
    return {
        **per_visit.temporal_features(),
        **per_visit.amount_features(),
        "edad_grupo": age_group,
    }


def _model_columns() -> dict[str, Column]:
    return {
        **per_visit.model_time_features(),
        **per_visit.amount_features(),
        "franja_horaria": per_visit.time_slot(hour("hora_inicio")),
        "grupo_edad": per_visit.bucketize(
            col("edad"), per_visit.AGE_EDGES, per_visit.AGE_RANGES
        ),
    }


_PER_VISIT_BUILDERS: Mapping[str, Callable[[], dict[str, Column]]] = {
    "table": _table_columns,
    "model": _model_columns,
}


@dataclass(frozen=True)
class FeatureSet:
    """An ordered list of features. Fitting computes only the statistics they require.

    `style` is 'table' or 'model'; the two use different time-of-day buckets and age group labels.
    """

    style: str
    columns: tuple[str, ...]

    def only(self, *columns: str) -> "FeatureSet":
        """Return a feature set with the same style and the given columns."""
        return replace(self, columns=columns)

    @property
    def categories(self) -> dict[str, str]:
        """The categorical columns that need a vocabulary, mapped to their null placeholders."""
        names = [
            name.removesuffix("_encoded")
            for name in self.columns
            if name.endswith("_encoded")
        ]
        names += self.chosen(
            POPULARITIES | {"hora_ciudad_interaction": "ciudad"}
        ).values()
        return {name: "nan" if name in _BINNED_COLUMNS else "None" for name in names}

    def chosen(self, feature_sources: Mapping[str, str]) -> dict[str, str]:
        """Filter a mapping of feature names to source columns, keeping the features in this set."""
        return {
            name: source
            for name, source in feature_sources.items()
            if name in self.columns
        }

    def derive(self, visits: DataFrame) -> DataFrame:
        """Add the stateless features, which need no fitting."""
        return null_non_finite(visits).withColumns(_PER_VISIT_BUILDERS[self.style]())

    def fit(self, visits: DataFrame, **extra_tables: DataFrame) -> "FittedFeatures":
        """Fit member statistics and vocabularies in one scan each, and stage `extra_tables` alongside them."""
        frequency_columns = self.chosen(MEMBER_FREQUENCIES)
        with_spending = bool({*self.columns} & {*habits.SPENDING_FEATURES})

        def fit_member_stats() -> tuple[dict[str, Sized], float | None]:
            if frequency_columns or with_spending:
                return habits.member_statistics(
                    visits, frequency_columns, with_spending
                )
            return {}, (
                visits.agg(F.max(TENURE_COLUMN)).first()[0]
                if "antiguedad_normalizada" in self.columns
                else None
            )

        tasks = {name: partial(stage, table) for name, table in extra_tables.items()}
        if self.categories:
            tasks["vocabularies"] = lambda: stage(
                vocabulary.fit_vocabularies(self.derive(visits), self.categories)
            )
        (member_tables, max_tenure), *tables = run_concurrently(
            visits.sparkSession, fit_member_stats, *tasks.values()
        )
        return FittedFeatures(
            self, member_tables | dict(zip(tasks, tables, strict=True)), max_tenure
        )


@dataclass(frozen=True)
class FittedFeatures:
    """A feature set and its fitted statistics. The tables grow with members and names, so they stay distributed."""

    features: FeatureSet
    tables: Mapping[str, Sized]
    max_tenure: float | None

    def transform(self, visits: DataFrame, row_id: str = "txn_id") -> DataFrame:
        """Add the feature columns to `visits`. Counts, statistics and codes default to 0 for unseen keys."""
        # The joins may shuffle, so run them before derived columns widen the rows.
        lookups, member_features = self._member_lookups
        joined = (
            self.encoder.join(visits, row_id, lookups)
            if self.encoder
            else join_lookups(visits, lookups, row_id)
        )
        df = (
            add_optimizer_barrier(joined.withColumns(member_features))
            if self.tables
            else visits
        )
        df = self.features.derive(df).withColumns(self._shared_features())
        return df.select(*dict.fromkeys([*visits.columns, *self.features.columns]))

    @cached_property
    def encoder(self) -> vocabulary.VocabularyEncoder | None:
        """The encoder for the fitted vocabularies, or None if there are no categorical columns."""
        categories = self.features.categories
        return (
            vocabulary.VocabularyEncoder(self.tables["vocabularies"], categories)
            if categories
            else None
        )

    @cached_property
    def _member_lookups(self) -> tuple[list[Lookup], dict[str, Column]]:
        count_tables = [
            self.tables[name] for name in self.features.chosen(MEMBER_FREQUENCIES)
        ]
        return habits.member_lookups(count_tables, self.tables.get("member_spending"))

    def _shared_features(self) -> dict[str, Column]:
        """Build the fitted features that use global rather than per-member statistics."""
        feature_set, encoder = self.features, self.encoder
        exprs = {
            f"{name}_encoded": greatest(encoder.code(name), lit(0))
            for name in feature_set.categories
        }
        exprs |= {
            name: encoder.n_rows(source)
            for name, source in feature_set.chosen(POPULARITIES).items()
        }
        if "hora_ciudad_interaction" in feature_set.columns:
            exprs["hora_ciudad_interaction"] = col("hora") * exprs["ciudad_encoded"]
        return exprs | {
            "antiguedad_normalizada": per_visit.scaled_tenure(self.max_tenure)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet table per statistic, then `features.json` with the ordered feature list."""

        def write_table(name: str) -> dict:
            table = self.tables[name]
            files.write_table_if_absent(table.rows, f"{path}/{name}")
            return {
                "n_rows": table.n_rows,
                "column_bytes": table.column_bytes,
                "schema": table.rows.schema.jsonValue(),
            }

        table_metadata = run_concurrently(
            spark, *(partial(write_table, name) for name in self.tables)
        )
        tables = dict(zip(self.tables, table_metadata, strict=True))
        metadata = {
            "style": self.features.style,
            "columns": self.features.columns,
            "max_tenure": self.max_tenure,
        }
        files.write_json(spark, f"{path}/features.json", {**metadata, "tables": tables})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        """Load fitted features written by `save`, raising an error if any artifact is missing."""
        metadata = files.read_json(spark, f"{path}/features.json")
        tables = {}
        for name, table_metadata in metadata["tables"].items():
            reader = spark.read.schema(StructType.fromJson(table_metadata["schema"]))
            df = reader.parquet(
                files.literal(files.require_path(spark, f"{path}/{name}"))
            )
            tables[name] = Sized(
                df, table_metadata["n_rows"], table_metadata["column_bytes"]
            )
        return cls(
            FeatureSet(metadata["style"], tuple(metadata["columns"])),
            tables,
            metadata["max_tenure"],
        )


TEMPORAL_COLUMNS = (
    *("hora", "dia_semana", "mes", "franja_horaria"),
    *("hora_sin", "hora_cos", "dia_sin", "dia_cos", "mes_sin", "mes_cos"),
)
USER_COLUMNS = ("log_monto", "monto_squared", "edad_grupo", "antiguedad_normalizada")
INTERACTION_COLUMNS = (*MEMBER_FREQUENCIES, *POPULARITIES, "hora_ciudad_interaction")
CODE_COLUMNS = tuple(
    vocabulary.code_columns(
        [
            "especialidad",
            *_MEMBER_CATEGORIES,
            "cadena",
            "franja_horaria",
            "edad_grupo",
            "establecimiento",
        ]
    )
)

# The 33 columns that the feature table adds to a visit.
FEATURE_TABLE = FeatureSet(
    "table", (*TEMPORAL_COLUMNS, *USER_COLUMNS, *INTERACTION_COLUMNS, *CODE_COLUMNS)
)

# The model's 36 inputs. Establishment-level statistics are excluded, but chain and specialty are included.
MODEL_INPUTS = FeatureSet(
    "model",
    (
        *("hora", "dia_semana", "mes", "dia_mes", "es_fin_semana"),
        *(
            "hora_sin",
            "hora_cos",
            "dia_semana_sin",
            "dia_semana_cos",
            "mes_sin",
            "mes_cos",
        ),
        *(
            "log_monto",
            "monto_squared",
            "edad",
            TENURE_COLUMN,
            "antiguedad_normalizada",
        ),
        *(
            "user_specialty_freq",
            "user_city_freq",
            *habits.SPENDING_FEATURES,
            "hora_ciudad_interaction",
        ),
        *vocabulary.code_columns(
            [
                "franja_horaria",
                *_MEMBER_CATEGORIES,
                "cadena",
                "especialidad",
                "grupo_edad",
            ]
        ),
    ),
)


def check_model_inputs(columns: tuple[str, ...]) -> None:
    """Raise ValueError if the model inputs include the label or the establishment id."""
    leaking_columns = sorted(_TARGET_COLUMNS & {name.lower() for name in columns})
    if leaking_columns:
        raise ValueError(
            f"These columns give away the label and cannot be model inputs: {', '.join(leaking_columns)}"
        )


def feature_vector(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """Assemble `columns` into an array of 32-bit floats, using 0 for nulls and missing columns."""
    check_model_inputs(columns)
    available = {name.lower() for name in df.columns}
    exprs = [
        f"float(coalesce(`{name}`, 0))" if name.lower() in available else "float(0)"
        for name in columns
    ]
    return array(*map(expr, exprs))
