"""Tests for sampling and splitting: exact sizes, reproducibility and uniformity."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import avg, col, count, lit, median

from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    collect_sorted_tuples,
    make_visits_df,
)
from venuecast.core.staging import create_local_df
from venuecast.operators import sampling
from venuecast.plans import sampling as plans
from venuecast.sources.tables import load


def ids(spark, n_rows):
    return spark.range(n_rows).toDF("txn_id")


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sampled_rows = collect_sorted_tuples(
        sampling.sample_by_size(ids(spark, 1_000), 100)
    )
    assert len(set(sampled_rows)) == len(sampled_rows) == 100
    assert (
        collect_sorted_tuples(
            sampling.sample_by_size(ids(spark, 1_000).repartition(3), 100)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(sampling.sample_by_size(ids(spark, 1_000), 100, seed=123))
        != sampled_rows
    )


@pytest.mark.parametrize(
    ("n_rows", "size", "expected"),
    [(50, 100, 50), (100, 100, 100), (0, 5, 0), (9, 0, 0)],
)
def test_sample_size_is_capped_at_row_count(spark, n_rows, size, expected):
    assert sampling.sample_by_size(ids(spark, n_rows), size).count() == expected


def test_sample_size_is_exact_with_duplicate_keys(spark):
    df = spark.range(100).select((col("id") % 10).alias("txn_id"))
    assert sampling.sample_by_size(df, 25).count() == 25


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(4, 0), (5, 0), (15, 2), (25, 2), (26, 3)]
)
def test_sample_by_fraction_rounds_half_to_even(spark, n_rows, expected):
    assert sampling.sample_by_fraction(ids(spark, n_rows), 0.1).count() == expected


def test_rejects_invalid_sizes_and_fractions(spark):
    for invalid_call in (
        lambda: sampling.sample_by_size(ids(spark, 1), -1),
        lambda: sampling.sample_by_fraction(ids(spark, 1), 1.5),
        lambda: sampling.SplitFractions(0.9, 0.2),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(2_000, (1_400, 300, 300)), (90, (63, 13, 14)), (1, (0, 0, 1))],
)
def test_split_sizes_are_exact(spark, n_rows, sizes):
    split_df = sampling.split_random(ids(spark, n_rows))
    counts = Counter(column(split_df.select("split")))
    assert (counts["train"], counts["val"], counts["test"]) == sizes
    assert "Exchange" not in get_physical_plan(split_df)


def test_splits_are_uniform_and_independent_of_sample(spark, small):
    sampled_df = plans.sample_fraction(spark, small).select(
        "txn_id", lit(1).alias("is_sampled")
    )
    df = plans.split_random(spark, small).join(sampled_df, "txn_id", "left").fillna(0)
    median_id = df.agg(median("txn_id")).first()[0]
    stats_df = df.groupBy("split").agg(
        count("*"), avg("is_sampled"), avg((col("txn_id") < median_id).cast("int"))
    )
    for _, size, sampled_fraction, below_median_fraction in stats_df.collect():
        assert (sampled_fraction, below_median_fraction) == pytest.approx(
            (0.1, 0.5), abs=2.5 / size**0.5
        )


def test_sample_snapshot_leaves_rows_unchanged(spark, small):
    sampled_df = plans.sample_snapshot(spark, small)
    assert sampled_df.count() == 2_000
    assert_same_rows(
        sampled_df,
        load(spark, small, "visit_history").join(sampled_df, "txn_id", "left_semi"),
    )


def test_stratified_split_allocates_extra_training_rows_by_largest_remainder(
    spark, either_path
):
    class_sizes = {"a": 15, "B": 15, "c": 11, "d": 13, "hot": 3_000, "lone": 1}
    labels = [name for name, size in class_sizes.items() for _ in range(size)]
    df = create_local_df(
        spark, enumerate(labels), "txn_id long, establecimiento string"
    )
    split_rows = collect_sorted_tuples(sampling.split_stratified(df))
    train_counts = Counter(name for _, name, split in split_rows if split == "train")
    assert train_counts == {"a": 10, "B": 10, "c": 8, "d": 9, "hot": 2_100, "lone": 1}
    assert Counter(split for *_, split in split_rows) == {
        "train": 2_138,
        "val": 458,
        "test": 459,
    }
    assert (
        collect_sorted_tuples(sampling.split_stratified(df.repartition(5)))
        == split_rows
    )


def test_stratified_split_breaks_remainder_ties_by_smallest_name(spark):
    df = create_local_df(
        spark, enumerate(["a"] * 15 + ["B"] * 15), "txn_id long, establecimiento string"
    )
    train_df = sampling.split_stratified(df).where("split = 'train'")
    assert Counter(column(train_df.select("establecimiento"))) == {"B": 11, "a": 10}


@pytest.mark.parametrize(
    "hours", [[5, 1, 2, 2, 2, 2, 2, 2, None, 0], [None] * 8 + [3, 1], [1]]
)
def test_time_slice_and_positional_split_agree_on_ties_at_cutoff(spark, hours):
    df = make_visits_df(
        spark,
        [
            {"hora_inicio": None if hour is None else datetime(2024, 3, 10, hour)}
            for hour in hours
        ],
    )
    sorted_indices = sorted(
        range(len(hours)), key=lambda i: (hours[i] is None, hours[i] or 0, i)
    )
    expected = sorted(i + 1 for i in sorted_indices[: 7 * len(hours) // 10])
    for sliced_df in (sampling.with_time_slice(df), sampling.split_positional(df)):
        assert (
            sorted(column(sliced_df.where("slice = 'baseline'").select("txn_id")))
            == expected
        )
