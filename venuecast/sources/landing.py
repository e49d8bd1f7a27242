"""Landing zone for raw extracts, partitioned as `type=ENTITY/year=Y/month=M/day=D` without zero padding."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, year
from pyspark.sql.types import StructType

from venuecast.schemas import conform_to_schema
from venuecast.sources import files
from venuecast.sources.partitioned import cluster_by_day


def write_landing(
    df: DataFrame, root: str, entity: str, partition_date: Column | date
) -> None:
    """Append rows unchanged to the landing zone, partitioned by a fixed date or a date column."""
    partition_date = lit(partition_date)
    partition_columns = {
        "year": year(partition_date),
        "month": month(partition_date),
        "day": F.day(partition_date),
    }
    clustered = cluster_by_day(df.withColumns(partition_columns), *partition_columns)
    clustered.write.partitionBy(*partition_columns).parquet(
        f"{root}/type={entity}", mode="append"
    )


def read_landing(
    spark: SparkSession,
    root: str,
    entity: str,
    schema: StructType,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read an entity's partitions for the given days (all by default), without listing other partitions.

    Raises an error if a directory or required column is missing. Empty directories contribute no rows.
    """
    entity_path = f"{root}/type={entity}"
    partition_paths = [
        f"{entity_path}/year={day.year}/month={day.month}/day={day.day}"
        for day in sorted(set(days or ()))
    ]
    input_paths = [
        files.literal(files.require_path(spark, path))
        for path in partition_paths or [entity_path]
    ]
    try:
        return conform_to_schema(
            spark.read.parquet(
                *input_paths, mergeSchema=True, pathGlobFilter="*.parquet"
            ),
            schema,
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
