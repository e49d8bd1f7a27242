"""Build the extended table from the three raw extracts: casting, imputation, the star join and rejected records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from venuecast import schemas
from venuecast.core.lookup import Lookup, Salts, join_lookups
from venuecast.core.staging import Sized, add_optimizer_barrier, stage
from venuecast.functions.numbers import finite, parse_number, parse_whole
from venuecast.functions.times import combine_date_and_time, parse_day
from venuecast.operators.frequencies import compute_modes, null_non_finite
from venuecast.schemas import TENURE_COLUMN
from venuecast.session import run_concurrently

HOME_COLUMNS = ("ciudad", "zona", "region")


def cast_transactions(raw_df: DataFrame, with_load_date: bool = False) -> DataFrame:
    """Cast raw transaction columns. Invalid ids, amounts, dates and times become null; no rows are dropped."""
    schema = schemas.LOADED_TRANSACTIONS if with_load_date else schemas.RAW_TRANSACTIONS
    day = col("diaid")
    return (
        schemas.conform_to_schema(raw_df, schema)
        .withColumn("diaid", parse_day(day))
        .withColumns(
            {
                "diaid": day.cast("timestamp_ntz"),
                "id_persona": parse_whole(col("id_persona")),
                "id_establecimiento": parse_whole(col("id_establecimiento")),
                "hora_inicio": combine_date_and_time(day, col("hora_inicio")),
                "hora_fin": combine_date_and_time(day, col("hora_fin")),
                "monto": parse_number(col("monto")),
                "neteo_mensual": finite(col("neteo_mensual")),
                "neteo_diario": finite(col("neteo_diario")),
            }
        )
    )


def prepare_members(raw_df: DataFrame) -> DataFrame:
    """Parse member ids; impute missing tenure with the mean, and city, zone and region with the mode.

    Fill values are computed on the member rows, before any join, to avoid bias toward frequent customers.
    """
    members = null_non_finite(schemas.conform_to_schema(raw_df, schemas.RAW_MEMBERS))
    modes, mean_tenure = run_concurrently(
        raw_df.sparkSession,
        lambda: compute_modes(members, HOME_COLUMNS),
        lambda: members.agg(avg(TENURE_COLUMN)).first()[0],
    )
    imputed = {
        name: coalesce(name, lit(value))
        for name, value in {**modes, TENURE_COLUMN: mean_tenure}.items()
    }
    return members.withColumns(
        {"id_persona": parse_whole(col("id_persona")), **imputed}
    )


def prepare_establishments(raw_df: DataFrame) -> DataFrame:
    """Conform raw establishments to their schema and parse their ids as integers."""
    establishments = schemas.conform_to_schema(raw_df, schemas.RAW_ESTABLISHMENTS)
    return establishments.withColumn(
        "id_establecimiento", parse_whole(col("id_establecimiento"))
    )


def has_name_and_chain() -> Column:
    """Check that an establishment's name and chain are non-null, as the extended table requires."""
    return isnotnull("cadena") & isnotnull("establecimiento")


def has_specialty_and_location() -> Column:
    """Check that a transaction's specialty and location are non-null, as the extended table requires."""
    return isnotnull("especialidad") & isnotnull("localizacion_externa")


@dataclass(frozen=True)
class Dimensions:
    """Member and establishment dimension tables, with sizes measured once for reuse across joins."""

    members: Sized
    establishments: Sized

    @classmethod
    def of(cls, members: DataFrame, establishments: DataFrame) -> "Dimensions":
        """Stage dimension tables that have already been prepared."""
        return cls(
            *run_concurrently(
                members.sparkSession,
                lambda: stage(members),
                lambda: stage(establishments),
            )
        )

    @classmethod
    def from_raw(
        cls, raw_members: DataFrame, raw_establishments: DataFrame
    ) -> "Dimensions":
        """Prepare and stage the two raw extracts."""
        return cls.of(
            prepare_members(raw_members), prepare_establishments(raw_establishments)
        )

    def join(
        self, transactions: DataFrame, how: str = "inner", salts: Salts | None = None
    ) -> DataFrame:
        """Join typed transactions to both dimensions by id, returning one row per combination of matches."""
        lookups = [
            Lookup(self.members, ["id_persona"], how),
            Lookup(self.establishments, ["id_establecimiento"], how),
        ]
        return join_lookups(
            add_optimizer_barrier(transactions), lookups, "txn_id", salts
        )

    def extend(self, transactions: DataFrame, salts: Salts | None = None) -> DataFrame:
        """Build the extended table from joined rows with a non-null chain, name, specialty and location."""
        joined = self.join(
            transactions.where(has_specialty_and_location()), salts=salts
        )
        return joined.where(has_name_and_chain()).select(*schemas.VISITS.names)


def rejected_transactions(
    raw_df: DataFrame, raw_members: DataFrame, raw_establishments: DataFrame
) -> DataFrame:
    """Return the raw transactions excluded from the extended table, with the first failed check as `reason`."""
    member_ids = schemas.conform_to_schema(raw_members, schemas.RAW_MEMBERS).select(
        parse_whole(col("id_persona")).alias("_member"), lit(True).alias("_is_member")
    )
    by_establishment = prepare_establishments(raw_establishments).groupBy(
        col("id_establecimiento").alias("_branch")
    )
    dimensions = Dimensions.of(
        member_ids.distinct(),
        by_establishment.agg(bool_or(has_name_and_chain()).alias("_is_named")),
    )
    with_join_keys = raw_df.withColumns(
        {
            "_member": parse_whole(col("id_persona")),
            "_branch": parse_whole(col("id_establecimiento")),
        }
    )
    joined = join_lookups(
        with_join_keys,
        [
            Lookup(dimensions.members, ["_member"]),
            Lookup(dimensions.establishments, ["_branch"]),
        ],
        row_id="txn_id",
    )
    reason = (
        when(isnull("_member"), "bad_member_id")
        .when(isnull("_is_member"), "unknown_member")
        .when(isnull("_branch"), "bad_establishment_id")
        .when(isnull("_is_named"), "unknown_establishment")
        .when(~col("_is_named"), "incomplete_establishment")
        .when(isnull("especialidad"), "no_specialty")
        .when(isnull("localizacion_externa"), "no_location")
    )
    return joined.select(*raw_df.columns, reason.alias("reason")).where(
        isnotnull("reason")
    )
