"""Iteratively remove undersized groups until every remaining group meets its minimum row count.

Removing one group can push another below its minimum. The algorithm works on *cells*, the row counts for each
combination of the filtered columns, and each iteration reduces them in two ways. First, cells in undersized
groups are dropped. Second, a cell that meets all its groups' minimums on its own can never be dropped, so those
groups are safe: their values are set to null and cells with identical keys are merged. Only cells that cascading
removals could still affect remain distinct. Once they fit in a single task, that task runs the cascade to
convergence, which avoids launching a Spark job for each step of a long cascade.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, isnull, lit, when

from venuecast.core.lookup import Lookup, join_lookups
from venuecast.core.staging import Sized, stage
from venuecast.operators.frequencies import (
    count_combinations,
    melt,
    lookup_by_column_name,
)
from venuecast.session import SINGLE_TASK_ROWS, get_size_limit

_GROUP_KEYS = ["column_name", "value"]


def filter_until_stable(
    rows: DataFrame, min_rows: Mapping[str, int], row_id: str = "txn_id"
) -> DataFrame:
    """Return the largest subset of rows in which every value of the given string columns meets its `min_rows`."""
    stable_groups = _find_stable_groups(
        stage(count_combinations(rows, list(min_rows)).dropna()), min_rows
    )
    filters = [
        Lookup(
            _filter_groups_by_column(stable_groups, name, n_rows="n_rows"),
            [name],
            "left_semi",
            "n_rows",
        )
        for name in min_rows
    ]
    return join_lookups(rows, filters, row_id).select(*rows.columns)


def _find_stable_groups(cells: Sized, min_rows: Mapping[str, int]) -> Sized:
    """Return the groups that never fall below their minimum size, with their initial `n_rows`."""
    all_groups = groups = _judge_groups(cells, min_rows)
    removed_dfs = []
    while not groups.rows.where("is_thin").isEmpty():
        removed_dfs.append(groups.rows.where("is_thin").select(_GROUP_KEYS))
        cells = _find_unresolved_combinations(cells, groups, list(min_rows))
        if cells.n_rows <= get_size_limit(cells.rows.sparkSession, SINGLE_TASK_ROWS):
            remaining_df = cells.rows.coalesce(1)
            removed_dfs.append(
                remaining_df.mapInArrow(
                    lambda batches: _propagate_removals(batches, min_rows),
                    removed_dfs[0].schema,
                )
            )
            break
        groups = _judge_groups(cells, min_rows)
    return (
        stage(
            all_groups.rows.join(
                reduce(DataFrame.union, removed_dfs), _GROUP_KEYS, "left_anti"
            )
        )
        if removed_dfs
        else all_groups
    )


def _judge_groups(cells: Sized, min_rows: Mapping[str, int]) -> Sized:
    """Compute each group's `n_rows` and flag it as undersized (`is_thin`) or never removable (`is_safe`)."""
    required_rows = greatest(
        lit(0), *(when(isnotnull(name), minimum) for name, minimum in min_rows.items())
    )
    flagged_df = cells.rows.withColumn("stands_alone", col("n_rows") >= required_rows)
    melted_df = melt(flagged_df, list(min_rows), ["n_rows", "stands_alone"]).where(
        isnotnull("value")
    )
    groups = melted_df.groupBy(_GROUP_KEYS).agg(
        F.sum("n_rows").alias("n_rows"), bool_or("stands_alone").alias("is_safe")
    )
    return stage(
        groups.withColumn("is_thin", col("n_rows") < lookup_by_column_name(min_rows))
    )


def _find_unresolved_combinations(
    cells: Sized, groups: Sized, columns: list[str]
) -> Sized:
    """Drop cells in undersized groups, set the values of safe groups to null, and re-aggregate."""
    resolved_groups = groups.where(col("is_thin") | col("is_safe"))
    flag_cols = {name: f"{name}_is_safe" for name in columns}
    lookups = [
        Lookup(
            _filter_groups_by_column(resolved_groups, name, is_safe=flag_cols[name]),
            [name],
        )
        for name in columns
    ]
    flagged_df = join_lookups(cells.rows, lookups)
    for flag_col in flag_cols.values():
        flagged_df = flagged_df.where(isnull(flag_col) | col(flag_col))
    masked_df = flagged_df.withColumns(
        {name: when(isnull(flag_cols[name]), col(name)) for name in columns}
    )
    return stage(masked_df.groupBy(columns).agg(F.sum("n_rows").alias("n_rows")))


def _filter_groups_by_column(groups: Sized, column: str, **renames: str) -> Sized:
    return groups.where(col("column_name") == column).renamed(value=column, **renames)


def _propagate_removals(
    batches: Iterable[pa.RecordBatch], min_rows: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the groups in the given cells that are undersized or become so through cascading removals."""

    def get_groups(cell: dict) -> list[tuple[str, str]]:
        return [(name, cell[name]) for name in min_rows if cell[name] is not None]

    group_sizes = Counter()
    cells_by_group = defaultdict(list)
    for cell in (cell for batch in batches for cell in batch.to_pylist()):
        for group in get_groups(cell):
            group_sizes[group] += cell["n_rows"]
            cells_by_group[group].append(cell)

    removed_groups, worklist = [], list(group_sizes)
    while worklist:
        name, value = group = worklist.pop()
        if group in cells_by_group and group_sizes[group] < min_rows[name]:
            removed_groups.append({"column_name": name, "value": value})
            for cell in cells_by_group.pop(group):
                group_sizes.subtract(
                    dict.fromkeys(get_groups(cell), cell.pop("n_rows", 0))
                )
                worklist += get_groups(cell)
    if removed_groups:
        yield pa.RecordBatch.from_pylist(removed_groups)
