"""Tests for row numbers, running totals, order statistics and quantiles against Python references."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import collect_sorted_tuples
from venuecast.core.ordering import (
    OrderStatistics,
    add_row_numbers,
    add_running_totals,
    top_k_per_group,
)
from venuecast.core.staging import create_local_df
from venuecast.operators.frequencies import (
    with_cumulative_counts,
    compute_modes,
    quantile,
    value_counts,
)

GROUPS = {"large": range(300), "single": [7], None: range(40)}


@pytest.fixture(scope="module")
def grouped(spark):
    records = [(name, value) for name, values in GROUPS.items() for value in values]
    random.Random(1).shuffle(records)
    return create_local_df(spark, records, "name string, value long")


def test_running_totals_span_range_partitions_and_reset_per_group(grouped, either_path):
    expected = {
        (name, value, total, sum(values))
        for name, values in GROUPS.items()
        for value, total in zip(values, accumulate(values), strict=True)
    }
    assert (
        set(
            collect_sorted_tuples(
                add_running_totals(grouped, ["value"], ["name"], total=col("value"))
            )
        )
        == expected
    )


def test_row_numbers_are_consecutive(grouped, either_path):
    globally_numbered = collect_sorted_tuples(
        add_row_numbers(grouped, "place", [desc("value"), "name"], start=0),
        "place",
        "value",
    )
    assert globally_numbered == list(
        enumerate(
            sorted(
                (value for values in GROUPS.values() for value in values), reverse=True
            )
        )
    )
    per_group_df = add_row_numbers(grouped, "place", ["value"], ["name"]).where(
        "name = 'large'"
    )
    assert collect_sorted_tuples(per_group_df, "value", "place") == [
        (value, value + 1) for value in range(300)
    ]
    assert add_row_numbers(grouped.limit(0), "place", ["value"]).count() == 0


def test_top_k_per_group(grouped):
    top_k_df = top_k_per_group(grouped, 2, [desc("value")], ["name"])
    assert collect_sorted_tuples(top_k_df) == [
        (None, 38, 2),
        (None, 39, 1),
        ("large", 298, 2),
        ("large", 299, 1),
        ("single", 7, 1),
    ]


def test_order_statistics_handle_extremes_and_ties(spark):
    values = [-(2**63), -5, 3, 3, 3, 4, 2**40, 2**40 + 1, 2**63 - 1]
    statistics = OrderStatistics(
        create_local_df(spark, [(value,) for value in values], "x long"), col("x")
    )
    cutoffs = [statistics.at(position) for position in range(1, 10)]
    assert [cutoff.value for cutoff in cutoffs] == values
    assert [cutoff.n_ties_taken for cutoff in cutoffs[1:6]] == [None, 1, 2, None, None]
    with pytest.raises(IndexError):
        statistics.at(10)


def test_computes_multiple_order_statistics_in_one_call(spark):
    rng = random.Random(6)
    values = sorted(
        rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(500)
    )
    statistics = OrderStatistics(
        create_local_df(spark, [(value,) for value in values], "x long"), col("x")
    )
    assert [cutoff.value for cutoff in statistics.cuts(range(1, 501, 25))] == values[
        ::25
    ]


def test_quantiles_match_numpy(spark, either_path):
    rng = random.Random(2)
    values = [0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(401)]
    df = create_local_df(
        spark,
        [(value,) for value in [*values, None, float("nan"), float("inf")]],
        "x double",
    )
    percentiles = [0, 10, 33, 50, 99, 99.5, 100]
    actual = (
        with_cumulative_counts(value_counts(df, ["x"]))
        .agg(*map(quantile, percentiles))
        .first()
    )
    assert list(actual) == pytest.approx(np.percentile(values, percentiles))


def test_modes_break_ties_by_smallest_value_and_ignore_nulls(spark):
    records = [(value, None) for value in ["b", "a", "b", "a", None, None, None]]
    assert compute_modes(
        create_local_df(spark, records, "x string, empty string"), ["x", "empty"]
    ) == {"x": "a"}
