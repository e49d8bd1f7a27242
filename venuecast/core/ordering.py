"""Row numbers, running totals and order statistics for tables or groups too large for a single task."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from venuecast.core.staging import materialize, materialize_with_metrics
from venuecast.functions.constants import long_array
from venuecast.session import SINGLE_TASK_ROWS, get_size_limit

_HISTOGRAM_BITS = 12


def add_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    n_materialized_rows: int | None = None,
    **measures: Column,
) -> DataFrame:
    """For each measure, add its inclusive running total as NAME and its group total as NAME_total.

    A table too large for a single task is range-partitioned evenly, regardless of group size. Each partition is
    summed independently, then offset by the totals of the preceding partitions. Spark samples the range bounds,
    so the partitions are materialized before reuse. If `rows` is already materialized, pass its row count or an
    upper bound as `n_materialized_rows` to avoid an extra checkpoint.
    """
    input_df = rows.withColumn("_group", struct(*group) if group else lit(0))
    if n_materialized_rows is None:
        input_df, metrics = materialize_with_metrics(input_df, n_rows=count("*"))
        n_materialized_rows = metrics["n_rows"]
    if n_materialized_rows <= get_size_limit(rows.sparkSession, SINGLE_TASK_ROWS):
        totals_df = input_df.coalesce(1).withColumns(
            {
                name: F.sum(expr).over(_cumulative_window(order, "_group"))
                for name, expr in measures.items()
            }
            | {
                f"{name}_total": F.sum(expr).over(Window.partitionBy("_group"))
                for name, expr in measures.items()
            }
        )
    else:
        partitioned_df = materialize(
            input_df.repartitionByRange(*group, *order).withColumn(
                "_range", spark_partition_id()
            )
        )
        partition_window = _cumulative_window(order, "_group", "_range")
        totals_df = partitioned_df.join(
            _compute_range_offsets(partitioned_df, measures), ["_group", "_range"]
        ).withColumns(
            {
                name: col(f"_before_{name}") + F.sum(expr).over(partition_window)
                for name, expr in measures.items()
            }
        )
    return totals_df.select(
        *rows.columns, *measures, *(f"{name}_total" for name in measures)
    )


def _cumulative_window(
    order: Sequence[Column | str], *partition_cols: str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """For each group and range partition, compute the sums over preceding partitions and the group totals."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    return subtotals_df.select(
        "_group",
        "_range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )


def add_row_numbers(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order."""
    if not group:
        return _add_global_row_numbers(rows, output_col, order, start)
    numbered_df = add_running_totals(rows, order, group, _position=lit(1))
    return numbered_df.select(
        *rows.columns, (col("_position") + (start - 1)).alias(output_col)
    )


def _add_global_row_numbers(
    rows: DataFrame, output_col: str, order: Sequence[Column | str], start: int
) -> DataFrame:
    """Add global row numbers using a single shuffle of the rows and an array of per-partition offsets."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id() % (1 << 33),
    }
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return partitioned_df.select(
        *rows.columns,
        (get(long_array(offsets), "_range") + col("_place")).alias(output_col),
    )


def top_k_per_group(
    rows: DataFrame, k: int, order: Sequence[Column | str], group: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


class RankCutoff(NamedTuple):
    """The value at a given rank, and the number of rows with that value up to and including the rank.

    `n_ties_taken` is None if the cutoff includes all rows with that value.
    """

    value: int
    n_ties_taken: int | None


class _Bucket(NamedTuple):
    low: int
    high: int
    n: int


class OrderStatistics:
    """Exact k-th smallest values of a 64-bit integer column, found without sorting or shuffling the rows.

    Each pass builds a histogram of about 4,096 buckets over the remaining range and narrows to the bucket
    containing the target rank, so a trillion hashed rows take four passes over that one column.
    """

    def __init__(
        self, rows: DataFrame, value: Column, shift: int = 64 - _HISTOGRAM_BITS
    ):
        """Build the initial histogram with bucket width 2^`shift`. Lower `shift` for a known narrow value range."""
        self._values = rows.select(value.alias("value"))
        self._buckets = self._histogram(self._values, shiftright("value", shift))
        self.n_rows = sum(bucket.n for bucket in self._buckets)

    def at(self, rank: int) -> RankCutoff:
        """Return the cutoff at the 1-based `rank`."""
        return self.cuts([rank])[0]

    def cuts(self, ranks: Sequence[int]) -> list[RankCutoff]:
        """Return the cutoffs at multiple ranks, sharing scans between them."""
        if not all(1 <= rank <= self.n_rows for rank in ranks):
            raise IndexError(
                f"Not all of the positions {list(ranks)} lie among {self.n_rows} rows"
            )
        while True:
            locations = [self._locate(rank) for rank in ranks]
            unresolved = {
                bucket
                for bucket, local_rank in locations
                if local_rank < bucket.n and bucket.low < bucket.high
            }
            if not unresolved:
                return [
                    RankCutoff(
                        bucket.high, local_rank if local_rank < bucket.n else None
                    )
                    for bucket, local_rank in locations
                ]
            self._refine(sorted(unresolved))

    def _locate(self, rank: int) -> tuple[_Bucket, int]:
        """Return the bucket containing `rank` and the rank within that bucket."""
        cumulative_counts = list(accumulate(bucket.n for bucket in self._buckets))
        index = bisect_left(cumulative_counts, rank)
        return self._buckets[index], rank - (
            cumulative_counts[index] - self._buckets[index].n
        )

    def _refine(self, buckets: Sequence[_Bucket]) -> None:
        def get_sub_bucket_start(bucket: _Bucket) -> Column:
            shift = max((bucket.high - bucket.low).bit_length() - _HISTOGRAM_BITS, 0)
            start = greatest(
                shiftleft(shiftright("value", shift), shift), lit(bucket.low)
            )
            return when(col("value").between(bucket.low, bucket.high), start)

        candidates_df = self._values.withColumn(
            "start", coalesce(*map(get_sub_bucket_start, buckets))
        ).where(isnotnull("start"))
        self._buckets = sorted(
            {*self._buckets} - {*buckets}
            | {*self._histogram(candidates_df, col("start"))}
        )

    @staticmethod
    def _histogram(values_df: DataFrame, bucket: Column) -> list[_Bucket]:
        histogram_df = values_df.groupBy(bucket).agg(
            array(F.min("value"), F.max("value"), count("*")).alias("bucket")
        )
        return sorted(_Bucket(*row.bucket) for row in histogram_df.collect())
