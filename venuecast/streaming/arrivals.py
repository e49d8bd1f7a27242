"""Shared source, sink and checkpoint configuration for file streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from venuecast.sources import files


@dataclass(frozen=True)
class FileStreamConfig:
    """A stream's Parquet source directory and the output directory for its tables and checkpoint.

    Without a trigger `interval`, such as '1 minute', the stream processes all available files and stops.
    Restarting it with the same `output` resumes from the checkpoint.
    """

    source: str
    output: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source directory as a streaming DataFrame with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source)
        )

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. `process_batch` must be idempotent, as micro-batches can be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.table("_progress")
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def table(self, table_name: str) -> str:
        """Return the path of one of the stream's output tables."""
        return f"{self.output.rstrip('/')}/{table_name}"

    def append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once to a table partitioned by batch ID."""
        files.write_table_if_absent(df, f"{self.table(table_name)}/batch={batch_id}")

    def appended(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read all rows written to a table by `append`."""
        return spark.read.parquet(files.literal(self.table(table_name))).drop("batch")
