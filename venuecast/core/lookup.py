"""Join a large, skewed table to lookup tables of known size.

Lookup tables within the broadcast threshold are broadcast. Larger ones use these strategies to minimize shuffle cost:

- Partial broadcast: if the lookup has key frequencies, rows with frequent keys use a broadcast join. Only the
  long tail is shuffled.
- Semi-join pruning: a small input, such as a micro-batch, first filters the lookup, so it is scanned but not shuffled.
- Salting: in a shuffle join, each hot key's rows are distributed over several salts, and only the lookup rows
  for that key are replicated to each salt.

All strategies return the same rows as a regular join.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from venuecast.core.staging import Sized, materialize_with_metrics, stage
from venuecast.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
    get_size_limit,
)

# Caps the broadcast list of hot keys. Any excluded key accounts for at most 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLE_ROWS_PER_SALT = 200
# Try pruning a lookup table if it has at least this many times as many rows as the input.
_FEW_ROWS_RATIO = 4


class Lookup(NamedTuple):
    """A join specification. `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Null keys never match.

    For a table with one row per key, `frequency` may name a column holding each key's occurrence count.
    """

    table: Sized
    keys: Sequence[str]
    how: str = "left"
    frequency: str | None = None


def lookup(
    rows: DataFrame,
    table: Sized,
    keys: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join `rows` to `table` on join keys with the same names on both sides; see `join_lookups`."""
    return join_lookups(rows, [Lookup(table, keys, how)], row_id)


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    row_id: str | None = None,
    salts: "Salts | None" = None,
) -> DataFrame:
    """Join `rows` to several lookup tables. All join keys must be columns of `rows`.

    Salts are hashed from `row_id`, or from the whole row if it is omitted, so partitioning is deterministic across
    task retries. `salts` can be reused for multiple passes over the same rows.
    """
    hot_lookups = [_get_hot_key_lookup(spec) for spec in lookups]
    if not any(hot_lookups):
        return _apply_joins(rows, lookups, row_id, salts)
    hot_df, tail_df = _split_by_keys(
        rows, [hot_spec for hot_spec in hot_lookups if hot_spec]
    )
    reduced_lookups = [
        hot_spec or spec for hot_spec, spec in zip(hot_lookups, lookups, strict=True)
    ]
    return _apply_joins(hot_df, reduced_lookups, row_id).unionByName(
        _apply_joins(tail_df, lookups, row_id)
    )


def _get_hot_key_lookup(spec: Lookup) -> Lookup | None:
    """Restrict a large lookup to its most frequent keys, if that subset can be broadcast and covers most rows."""
    table = spec.table
    if not spec.frequency or table.is_small:
        return None
    row_budget = (
        table.n_rows
        * get_size_limit(table.rows.sparkSession, BROADCAST_BYTES)
        // (2 * table.n_bytes)
    )
    frequency_bucket = floor(log2(col(spec.frequency) + 1))
    histogram = (
        table.rows.groupBy(frequency_bucket)
        .agg(count("*"), F.sum(spec.frequency))
        .collect()
    )

    min_bucket, n_covered = None, 0
    for bucket, n_keys, n_occurrences in sorted(histogram, reverse=True):
        row_budget -= n_keys
        if row_budget >= 0:
            min_bucket = bucket
            n_covered = n_covered + n_occurrences
    if 2 * n_covered <= sum(n_occurrences for _, _, n_occurrences in histogram):
        return None
    hot_table = stage(table.rows.where(frequency_bucket >= min_bucket))
    return spec._replace(table=hot_table) if hot_table.is_small else None


def _split_by_keys(
    rows: DataFrame, hot_lookups: Sequence[Lookup]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that match every hot-key lookup and the remainder."""
    flagged_df = rows.withColumn("_is_common", lit(True))
    for spec in hot_lookups:
        keys_df = spec.table.rows.select(*spec.keys, lit(True).alias("_is_listed"))
        flagged_df = flagged_df.join(broadcast(keys_df), list(spec.keys), "left")
        flagged_df = flagged_df.select(
            *rows.columns,
            (col("_is_common") & isnotnull("_is_listed")).alias("_is_common"),
        )
    return flagged_df.where("_is_common").drop("_is_common"), flagged_df.where(
        "NOT _is_common"
    ).drop("_is_common")


def _apply_joins(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    row_id: str | None,
    salts: "Salts | None" = None,
) -> DataFrame:
    """Apply shuffle joins first, while the rows are narrowest, then broadcast joins."""
    broadcast_lookups = [spec for spec in lookups if spec.table.is_small]
    large_lookups = [spec for spec in lookups if not spec.table.is_small]
    joined_df = rows
    if large_lookups:
        salts = salts or Salts(rows, [spec.keys for spec in large_lookups], row_id)
        for spec in large_lookups:
            if _FEW_ROWS_RATIO * salts.estimated_rows <= spec.table.n_rows:
                spec = _prune_lookup(rows, spec)
            if spec.table.is_small:
                broadcast_lookups.append(spec)
            else:
                joined_df = salts.join(joined_df, spec)
    for spec in broadcast_lookups:
        joined_df = joined_df.join(
            broadcast(spec.table.rows), list(spec.keys), spec.how
        )
    return joined_df


def _prune_lookup(rows: DataFrame, spec: Lookup) -> Lookup:
    """Filter the lookup to the join keys present in `rows`, if those keys can be broadcast."""
    distinct_keys = stage(rows.select(*spec.keys).distinct())
    if not distinct_keys.is_small:
        return spec
    return spec._replace(
        table=stage(lookup(spec.table.rows, distinct_keys, spec.keys, "left_semi"))
    )


class Salts:
    """Salt counts for hot keys, including null keys, computed lazily in one scan for multiple joins.

    Key counts are estimated from a sample. They affect only partitioning, never the join result.
    """

    def __init__(
        self, rows: DataFrame, key_sets: Sequence[Sequence[str]], row_id: str | None
    ):
        self._rows, self._schema = rows, rows.schema
        self._spread_by = [row_id] if row_id else rows.columns
        # The empty key set groups all rows together, so its count is the maximum and estimates the total row count.
        self._key_sets = list(dict.fromkeys(map(tuple, [(), *key_sets])))

    @property
    def estimated_rows(self) -> float:
        """The estimated input row count."""
        return self._estimate[1]

    @cached_property
    def _estimate(self) -> tuple[DataFrame, float]:
        spark = self._rows.sparkSession
        rows_per_salt = get_size_limit(spark, HOT_KEY_ROWS)
        samples_per_salt = min(rows_per_salt, _SAMPLE_ROWS_PER_SALT)
        sample_fraction = samples_per_salt / rows_per_salt
        hot_keys_df, metrics = materialize_with_metrics(
            self._rows.sample(sample_fraction, seed=0)
            .select(explode(array(*map(self._hash, self._key_sets))).alias("_key"))
            .groupBy("_key")
            .count()
            .where(col("count") > samples_per_salt)
            .orderBy(desc("count"), "_key")
            .limit(_MAX_HOT_KEYS * len(self._key_sets)),
            n_counted=F.max("count"),
        )
        n_salts = least(
            ceil(col("count") / samples_per_salt),
            lit(4 * get_shuffle_partitions(spark)),
        )
        return (
            hot_keys_df.select("_key", n_salts.alias("_n_salts")),
            (metrics["n_counted"] or samples_per_salt) / sample_fraction,
        )

    def join(self, rows: DataFrame, spec: Lookup) -> DataFrame:
        """Join `rows` to the lookup using a salted sort-merge join."""

        def with_salt_count(df: DataFrame) -> DataFrame:
            return df.withColumn("_key", self._hash(spec.keys)).join(
                broadcast(self._estimate[0]), "_key", "left"
            )

        lookup_df = spec.table.rows
        n_salts = coalesce("_n_salts", lit(1))
        row_salt = pmod(xxhash64(*self._spread_by), n_salts)
        exploded_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
        salted_df = with_salt_count(rows).select(*rows.columns, row_salt.alias("_salt"))
        replicated_df = with_salt_count(lookup_df).select(
            *lookup_df.columns, exploded_salts.alias("_salt")
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*spec.keys, "_salt"], spec.how
        ).drop("_salt")

    def _hash(self, keys: Sequence[str]) -> Column:
        return xxhash64(
            lit(",".join(keys)),
            *(col(name).cast(self._schema[name].dataType) for name in keys),
        )
