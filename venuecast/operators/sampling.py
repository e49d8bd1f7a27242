"""Deterministic, exact-size samples and splits that do not depend on row order or file layout.

Rows are ranked by a seeded hash of their key. Once the hash at the target rank is known, the sample or split
is a simple filter, so the rows themselves are never shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from venuecast.core.lookup import lookup
from venuecast.core.ordering import OrderStatistics, add_row_numbers, add_running_totals
from venuecast.core.staging import materialize, stage
from venuecast.functions.times import timestamp_ntz_literal, wall_micros

DEFAULT_SEED = 42
BASELINE_SHARE = 0.7

_NULL_TIME_SENTINEL = 2**63 - 1
# Each bucket spans 2^45 microseconds (just over a year), so 10,000 buckets cover the full timestamp range.
_YEAR_SHIFT = 45


def _to_fraction(value: float) -> Fraction:
    """Convert a float's decimal representation to an exact fraction. In floating point, 0.7 * 90 is less than 63."""
    return Fraction(str(value))


@dataclass(frozen=True)
class SplitFractions:
    """Training and validation fractions. The remaining rows form the test set."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if (
            min(self.train, self.val) <= 0
            or _to_fraction(self.train) + _to_fraction(self.val) > 1
        ):
            raise ValueError("Split shares must be positive and sum to at most 1")

    def sizes(self, n_rows: int) -> tuple[int, int]:
        """Return the training and validation row counts, e.g. 1,400 and 300 for 2,000 rows by default."""
        n_train = int(n_rows * _to_fraction(self.train))
        return n_train, int(
            (n_rows - n_train) * _to_fraction(self.val) / (1 - _to_fraction(self.train))
        )


def sampling_hash(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), key_col)


def sample_by_size(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, key_col: str = "txn_id"
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are at most `size`."""
    if size < 0:
        raise ValueError("The sample size cannot be negative")
    key_hash = sampling_hash(key_col, seed, "sample")
    return _take_bottom_k(df, key_hash, OrderStatistics(df, key_hash), size)


def sample_by_fraction(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key_col: str = "txn_id"
) -> DataFrame:
    """Sample an exact `fraction` of the rows, rounding the sample size half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError("The sample share must lie between 0 and 1")
    key_hash = sampling_hash(key_col, seed, "share")
    hash_stats = OrderStatistics(df, key_hash)
    return _take_bottom_k(
        df, key_hash, hash_stats, round(hash_stats.n_rows * _to_fraction(fraction))
    )


def split_random(
    df: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
    key_col: str = "txn_id",
) -> DataFrame:
    """Add a `split` column ('train', 'val' or 'test'). Rows with the same key share a split to prevent leakage."""
    key_hash = sampling_hash(key_col, seed, "split")
    hash_stats = OrderStatistics(df, key_hash)
    n_train, n_val = fractions.sizes(hash_stats.n_rows)
    return _with_split(
        df, *_is_in_bottom_k(key_hash, hash_stats, n_train, n_train + n_val)
    )


def split_stratified(
    df: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    seed: int = DEFAULT_SEED,
    key_col: str = "txn_id",
    label_col: str = "establecimiento",
) -> DataFrame:
    """Add a `split` column with the training set stratified by label. Holdout rows are split at random."""
    key_hash = sampling_hash(key_col, seed, "stratum")
    cutoffs_df = _compute_training_cutoffs(
        df.select(label_col, key_hash.alias("_last_lot")),
        label_col,
        _to_fraction(fractions.train),
    )
    joined_df = lookup(df, stage(cutoffs_df), [label_col], row_id=key_col)
    is_train = coalesce(key_hash <= col("_last_lot"), lit(False))

    holdout_hash = sampling_hash(key_col, seed, "holdout")
    holdout_stats = OrderStatistics(joined_df.where(~is_train), holdout_hash)
    n_val = int(
        holdout_stats.n_rows
        * _to_fraction(fractions.val)
        / (1 - _to_fraction(fractions.train))
    )
    [is_val] = _is_in_bottom_k(holdout_hash, holdout_stats, n_val)
    return _with_split(joined_df, is_train, is_val).select(*df.columns, "split")


def with_time_slice(
    df: DataFrame,
    fraction: float = BASELINE_SHARE,
    time_col: str = "hora_inicio",
    key_col: str = "txn_id",
) -> DataFrame:
    """Add `slice`: 'baseline' for the earliest `fraction` of rows, else 'current'. Nulls sort last; keys break ties."""
    time_micros = coalesce(wall_micros(col(time_col)), lit(_NULL_TIME_SENTINEL))
    time_stats = OrderStatistics(df, time_micros, _YEAR_SHIFT)
    n_baseline = int(time_stats.n_rows * _to_fraction(fraction))
    is_baseline = lit(False)
    if n_baseline:
        cutoff = time_stats.at(n_baseline)
        is_baseline = time_micros <= cutoff.value
        if cutoff.n_ties_taken:
            cutoff_key = (
                OrderStatistics(df.where(time_micros == cutoff.value), col(key_col))
                .at(cutoff.n_ties_taken)
                .value
            )
            is_baseline = (time_micros < cutoff.value) | (
                is_baseline & (col(key_col) <= cutoff_key)
            )
    return df.withColumn("slice", _slice_name(is_baseline))


def split_positional(
    df: DataFrame,
    fraction: float = BASELINE_SHARE,
    time_col: str = "hora_inicio",
    key_col: str = "txn_id",
) -> DataFrame:
    """Add the same `slice` column as `with_time_slice`, plus each row's `row_position` in time order."""
    numbered_df = add_row_numbers(
        df, "row_position", [asc_nulls_last(time_col), key_col]
    )
    return numbered_df.withColumn(
        "slice",
        _slice_name(col("row_position") <= int(df.count() * _to_fraction(fraction))),
    )


def split_at(
    df: DataFrame, cutoff_time: str, time_col: str = "hora_inicio"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before a wall-clock cutoff and all remaining rows, including those with a null timestamp."""
    is_before_cutoff = col(time_col) < timestamp_ntz_literal(cutoff_time)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff | isnull(time_col))


def _slice_name(is_baseline: Column) -> Column:
    return when(is_baseline, "baseline").otherwise("current")


def _with_split(df: DataFrame, is_train: Column, is_val: Column) -> DataFrame:
    return df.withColumn(
        "split", when(is_train, "train").when(is_val, "val").otherwise("test")
    )


def _is_in_bottom_k(
    key_hash: Column, hash_stats: OrderStatistics, *k_values: int
) -> list[Column]:
    """Return one predicate per k that checks whether a row's hash is among the k smallest."""
    ranks = [k for k in k_values if k]
    cutoffs = dict(zip(ranks, hash_stats.cuts(ranks), strict=True))
    return [key_hash <= cutoffs[k].value if k else lit(False) for k in k_values]


def _take_bottom_k(
    df: DataFrame, key_hash: Column, hash_stats: OrderStatistics, k: int
) -> DataFrame:
    if k >= hash_stats.n_rows:
        return df
    if k == 0:
        return df.limit(0)
    cutoff = hash_stats.at(k)
    if cutoff.n_ties_taken is None:
        return df.where(key_hash <= cutoff.value)
    # The cutoff falls among rows with a duplicate key, such as rows that fanned out in the clean table.
    ties_df = add_row_numbers(
        df.where(key_hash == cutoff.value), "_place", [xxhash64(*df.columns)]
    )
    return df.where(key_hash < cutoff.value).union(
        ties_df.where(col("_place") <= cutoff.n_ties_taken).drop("_place")
    )


def _compute_training_cutoffs(
    hashes_df: DataFrame, label_col: str, fraction: Fraction
) -> DataFrame:
    """Return the largest hash within each label's training quota. Only one of 256 buckets per label is sorted."""
    bucketed_df = hashes_df.withColumn("bucket", shiftright("_last_lot", 56))
    bucket_counts = materialize(bucketed_df.groupBy(label_col, "bucket").count())
    n_preceding = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("bucket")
    ) - col("count")
    ranks_df = bucket_counts.join(
        _allocate_training_quotas(bucket_counts, label_col, fraction), label_col
    ).withColumn("place", col("quota") - n_preceding)
    cutoff_buckets = stage(
        ranks_df.where(col("place").between(1, col("count"))).select(
            label_col, "bucket", "place"
        )
    )
    numbered_df = add_row_numbers(
        lookup(bucketed_df, cutoff_buckets, [label_col, "bucket"], "inner"),
        "number",
        ["_last_lot"],
        [label_col],
    )
    return numbered_df.where(col("number") == col("place")).select(
        label_col, "_last_lot"
    )


def _allocate_training_quotas(
    bucket_counts: DataFrame, label_col: str, fraction: Fraction
) -> DataFrame:
    """Allocate each label's `quota` of training rows by the largest remainder method, breaking ties by label."""
    label_counts = bucket_counts.groupBy(label_col).agg(
        (F.sum("count") * fraction.numerator).alias("scaled")
    )
    remainder = col("scaled") % fraction.denominator
    totals_df = add_running_totals(
        label_counts,
        [remainder.desc(), label_col],
        claim=lit(fraction.denominator),
        remainder=remainder,
    )
    gets_extra_row = (col("claim") <= col("remainder_total")).cast("long")
    return totals_df.select(
        label_col,
        (expr(f"scaled DIV {fraction.denominator}") + gets_extra_row).alias("quota"),
    )
