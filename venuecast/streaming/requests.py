"""Streaming jobs for recommendation requests.

Requests are deduplicated however late they are redelivered, so their IDs stay in Spark's state store, which
`build_session` configures to use RocksDB. If duplicates are known to arrive within some interval, such as '7 days',
set `dedup_window` to bound that state. The window starts at a request's first delivery, not at its `received_at`,
so late-arriving requests are never dropped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from venuecast import schemas
from venuecast.core.lookup import lookup
from venuecast.core.staging import materialize, stage
from venuecast.functions.times import minute_start
from venuecast.model.recommender import Recommender
from venuecast.operators.requests import accepted, check_requests, rejected
from venuecast.session import run_concurrently
from venuecast.sources.keyed import KeyedTable
from venuecast.streaming.arrivals import FileStreamConfig

ANSWERS, REJECTED = "answers", "rejected"


def start_recommendation_stream(
    spark: SparkSession,
    config: FileStreamConfig,
    recommender: Recommender,
    dedup_window: str | None = None,
) -> StreamingQuery:
    """Append recommendations for new valid requests to the `answers` table, and invalid requests to `rejected`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df)
        run_concurrently(
            spark,
            lambda: config.append(REJECTED, rejected(requests_df), batch_id),
            lambda: config.append(
                ANSWERS, recommender.answers(accepted(requests_df)), batch_id
            ),
        )

    return config.start(
        _read_deduplicated_requests(spark, config, dedup_window), process_batch
    )


def get_traffic_table(spark: SparkSession, config: FileStreamConfig) -> KeyedTable:
    """Return the table of per-minute counts maintained by `start_traffic_count_stream`."""
    return KeyedTable(spark, config.table("traffic"), ["minute_start"], by_day=True)


def start_traffic_count_stream(
    config: FileStreamConfig, visits_df: DataFrame, dedup_window: str | None = None
) -> StreamingQuery:
    """Count total, invalid and cold-start requests by the minute in which each was first received."""
    spark = visits_df.sparkSession
    known_members = stage(
        visits_df.select("id_persona", lit(True).alias("has_history")).distinct()
    )
    traffic_table = get_traffic_table(spark, config)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = lookup(
            materialize(batch_df), known_members, ["id_persona"], row_id="request_id"
        )
        minute_counts_df = requests_df.groupBy(
            minute_start(col("received_at")).alias("minute_start")
        ).agg(
            count("*").alias("n_requests"),
            count("reject_reason").alias("n_invalid"),
            count_if(isnull("reject_reason") & isnull("has_history")).alias(
                "n_cold_start"
            ),
        )
        traffic_table.add(materialize(minute_counts_df), batch_id)

    return config.start(
        _read_deduplicated_requests(spark, config, dedup_window), process_batch
    )


def _read_deduplicated_requests(
    spark: SparkSession, config: FileStreamConfig, dedup_window: str | None
) -> DataFrame:
    requests_df = config.read(spark, schemas.REQUESTS).mapInArrow(
        _deduplicate_within_partition, schemas.REQUESTS
    )
    if dedup_window is None:
        return check_requests(requests_df.dropDuplicates(["request_id"]))
    watermarked_df = requests_df.withColumn(
        "delivered_at", current_timestamp()
    ).withWatermark("delivered_at", dedup_window)
    return check_requests(
        watermarked_df.dropDuplicatesWithinWatermark(["request_id"]).drop(
            "delivered_at"
        )
    )


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `request_id` before the shuffle.

    Streaming `dropDuplicates` has no map-side combine, so a retry storm would otherwise be shuffled to a single task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])
