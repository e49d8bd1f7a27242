"""Cast and enrich raw transactions as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from venuecast import schemas
from venuecast.core.staging import ensure_parallelism
from venuecast.operators.extracts import Dimensions, cast_transactions
from venuecast.streaming.arrivals import FileStreamConfig

EXTENDED_TABLE = "extended"


def start_enrichment_stream(
    config: FileStreamConfig,
    raw_members_df: DataFrame,
    raw_establishments_df: DataFrame,
) -> StreamingQuery:
    """Enrich incoming transactions and append them to the `extended` table. Missing member values are imputed once."""
    dimensions = Dimensions.from_raw(raw_members_df, raw_establishments_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        config.append(
            EXTENDED_TABLE,
            dimensions.extend(cast_transactions(ensure_parallelism(batch_df))),
            batch_id,
        )

    return config.start(
        config.read(raw_members_df.sparkSession, schemas.RAW_TRANSACTIONS),
        process_batch,
    )
