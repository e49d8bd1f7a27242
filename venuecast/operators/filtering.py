"""Filter out tenure outliers and low-frequency cities, chains and establishment names.

Each filter counts only the rows that passed the previous one. Running directly on visits would take two scans
per filter. Instead, the filters run on pre-aggregated row counts for each combination of the filtered columns.
The resulting allowed values are then applied to the visits in a single pass.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import Sized, materialize, stage
from venuecast.operators.frequencies import (
    count_combinations,
    with_cumulative_counts,
    null_non_finite,
    quantile,
)
from venuecast.operators.names import tidy_text
from venuecast.schemas import TENURE_COLUMN

TENURE_PERCENTILE = 99
# Minimum row counts per city, chain and establishment name, in the order the filters are applied.
MIN_GROUP_ROWS: Mapping[str, int] = {"ciudad": 26, "cadena": 7, "establecimiento": 7}


def keep_frequent(
    df: DataFrame, column: str, min_rows: int, row_id: str = "txn_id"
) -> DataFrame:
    """Keep rows whose value in `column` occurs at least `min_rows` times."""
    frequent_values = stage(
        count_combinations(df, [column]).where(col("n_rows") >= min_rows)
    )
    return join_lookups(
        df, [Lookup(frequent_values, [column], "left_semi", "n_rows")], row_id
    ).select(*df.columns)


@dataclass(frozen=True)
class OutlierFilter:
    """A fitted filter holding an exclusive upper bound on tenure and the retained groups with their row counts."""

    tenure_cut: float | None
    kept: Mapping[str, Sized]

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        percentile: float = TENURE_PERCENTILE,
        min_rows: Mapping[str, int] = MIN_GROUP_ROWS,
    ) -> "OutlierFilter":
        """Fit each filter once, in order, on materialized row counts by tenure and the `min_rows` columns."""
        tenure_counts = counts.groupBy(col(TENURE_COLUMN).alias("value")).agg(
            F.sum("n_rows").alias("n_rows")
        )
        tenure_cutoff = (
            with_cumulative_counts(tenure_counts, group=())
            .agg(quantile(percentile))
            .first()[0]
        )
        inliers = counts.where(col(TENURE_COLUMN) < lit(tenure_cutoff))
        remaining = materialize(
            inliers.groupBy(*min_rows).agg(F.sum("n_rows").alias("n_rows"))
        )
        retained_groups = {}
        for column, min_count in min_rows.items():
            group_sizes = remaining.groupBy(column).agg(F.sum("n_rows").alias("n_rows"))
            retained_groups[column] = stage(
                group_sizes.where(col("n_rows") >= min_count)
            )
            remaining = lookup(
                remaining, retained_groups[column].select(column), [column], "left_semi"
            )
        return cls(tenure_cutoff, retained_groups)

    def has_usual_tenure(self) -> Column:
        """Check that a row's tenure is below the cutoff."""
        return col(TENURE_COLUMN) < lit(self.tenure_cut)

    def apply(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Apply only the filters whose columns are in `df`, so dimensions can be filtered before a join."""
        if TENURE_COLUMN in df.columns:
            df = df.where(self.has_usual_tenure())
        filters = [
            Lookup(groups, [column], "left_semi", "n_rows")
            for column, groups in self.kept.items()
            if column in df.columns
        ]
        return join_lookups(df, filters, row_id).select(*df.columns)


def filter_history(
    visits: DataFrame,
    percentile: float = TENURE_PERCENTILE,
    min_rows: Mapping[str, int] = MIN_GROUP_ROWS,
) -> DataFrame:
    """Clean visits for analysis: trim and title-case text, preserving accents, then apply each filter once."""
    counts = materialize(
        tidy_text(count_combinations(visits, [TENURE_COLUMN, *min_rows]))
    )
    return OutlierFilter.fit(counts, percentile, min_rows).apply(
        tidy_text(null_non_finite(visits)), "txn_id"
    )
