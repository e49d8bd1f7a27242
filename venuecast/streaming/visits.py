"""Streaming jobs for visits. Running aggregates stay in Spark's state store, so late visits are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from venuecast import schemas
from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import materialize, alias_columns, stage
from venuecast.functions.times import timestamp_ntz_literal, week_start
from venuecast.operators.drift import (
    CATEGORICAL_FEATURES,
    DRIFT_THRESHOLD,
    jensen_shannon,
)
from venuecast.operators.frequencies import value_counts
from venuecast.operators.habits import spending_aggregates
from venuecast.sources.keyed import KeyedTable
from venuecast.streaming.arrivals import FileStreamConfig

_DRIFT_KEY_COLUMNS = ["week_start", "column_name"]


def get_member_table(spark: SparkSession, config: FileStreamConfig) -> KeyedTable:
    """Return the table of per-member statistics maintained by `start_member_stats_stream`."""
    return KeyedTable(spark, config.table("members"), ["id_persona"])


def start_member_stats_stream(
    spark: SparkSession, config: FileStreamConfig
) -> StreamingQuery:
    """Upsert each member's spending statistics and latest visit. A late-arriving visit never replaces a newer one."""
    visits_df = config.read(spark, schemas.VISITS).where(isnotnull("id_persona"))
    latest_visit = F.max(struct("hora_inicio", "txn_id", "ciudad")).alias("latest")
    stats_df = visits_df.groupBy("id_persona").agg(
        *alias_columns(spending_aggregates()), latest_visit
    )
    latest_fields = {
        "last_txn_id": "txn_id",
        "last_visit": "hora_inicio",
        "last_ciudad": "ciudad",
    }
    stats_df = stats_df.withColumns(
        {name: col("latest")[field] for name, field in latest_fields.items()}
    ).drop("latest")
    member_table = get_member_table(spark, config)
    return config.start(
        stats_df,
        lambda df, batch_id: member_table.upsert(materialize(df), batch_id),
        "update",
    )


def get_weekly_drift_table(spark: SparkSession, config: FileStreamConfig) -> KeyedTable:
    """Return the drift report by week and feature maintained by `start_drift_monitoring_stream`."""
    return KeyedTable(spark, config.table("drift"), ["week_start", "feature"])


def start_drift_monitoring_stream(
    config: FileStreamConfig,
    baseline_df: DataFrame,
    start_date: str,
    threshold: float = DRIFT_THRESHOLD,
) -> StreamingQuery:
    """Compare weekly categorical feature distributions against a fixed baseline, from `start_date` onward.

    Drift is recomputed only for the weeks updated by each micro-batch.
    """
    spark = baseline_df.sparkSession
    baseline_counts = stage(
        _count_categories(baseline_df).withColumnRenamed("n_rows", "n_baseline")
    )
    baseline_totals = stage(
        baseline_counts.rows.groupBy("column_name").agg(
            F.sum("n_baseline").alias("baseline_total")
        )
    )
    counts_table = KeyedTable(
        spark, config.table("counts"), [*_DRIFT_KEY_COLUMNS, "value"], by_day=True
    )
    drift_table = get_weekly_drift_table(spark, config)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = stage(batch_df.withColumnRenamed("n_rows", "n_current"))
        counts_table.upsert(updates.rows, batch_id)
        counts_df = materialize(
            lookup(
                counts_table.read(near=updates.rows),
                updates,
                _DRIFT_KEY_COLUMNS,
                "left_semi",
            )
        )
        current_totals = stage(
            counts_df.groupBy(_DRIFT_KEY_COLUMNS).agg(
                F.sum("n_current").alias("current_total")
            )
        )
        lookups = [
            Lookup(baseline_counts, ["column_name", "value"]),
            Lookup(baseline_totals, ["column_name"]),
            Lookup(current_totals, _DRIFT_KEY_COLUMNS),
        ]
        drift_df = jensen_shannon(
            join_lookups(counts_df, lookups).fillna(0, ["n_baseline"]),
            _DRIFT_KEY_COLUMNS,
        )
        drift_df = drift_df.withColumnsRenamed(
            {"column_name": "feature", "n_current": "n_values"}
        )
        drift_table.upsert(
            drift_df.drop("n_baseline").withColumn(
                "drifted", col("distance") > threshold
            ),
            batch_id,
        )

    visits_df = config.read(spark, schemas.VISITS).where(
        col("hora_inicio") >= timestamp_ntz_literal(start_date)
    )
    weekly_df = _count_categories(
        visits_df.withColumn("week_start", week_start(col("hora_inicio"))), "week_start"
    )
    return config.start(weekly_df, process_batch, "update")


def _count_categories(visits_df: DataFrame, *group_columns: str) -> DataFrame:
    return value_counts(visits_df, CATEGORICAL_FEATURES, group_columns).where(
        isnotnull("value")
    )
