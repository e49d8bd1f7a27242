"""Tests for iterative filtering by minimum group size against a pure-Python reference."""

import random
from collections import Counter

import pytest

from tests.support import (
    configured,
    collect_sorted_tuples,
    make_visit_records,
    make_visits_df,
)
from venuecast.operators import peeling
from venuecast.session import SINGLE_TASK_ROWS

PAIRS = {"ciudad": 2, "establecimiento": 2}


def make_visit_chain(n_visits):
    """Build a chain of visits where each keeps the next visit's city or venue at the minimum group size."""
    return [
        {"ciudad": f"c{(i + 1) // 2}", "establecimiento": f"n{i // 2}"}
        for i in range(n_visits)
    ]


def drop_small_groups(records, min_rows):
    group_sizes = {
        col: Counter(record[col] for record in records if record[col] is not None)
        for col in min_rows
    }
    return [
        record
        for record in records
        if all(group_sizes[col][record[col]] >= min_rows[col] for col in min_rows)
    ]


def test_filter_until_stable_cascades_removals(spark, either_path):
    filtered_df = peeling.filter_until_stable(
        make_visits_df(spark, [*make_visit_chain(7), {}, {}]), PAIRS
    )
    assert collect_sorted_tuples(filtered_df, "txn_id") == [(8,), (9,)]


def test_long_chain_with_many_stable_groups_converges_in_one_pass(spark, monkeypatch):
    stable_visits = [{"establecimiento": f"safe {i}"} for i in range(2_000)] * 2
    cycle_visits = [
        {"ciudad": f"r{(i + 1) // 2 % 5}", "establecimiento": f"r{i // 2}"}
        for i in range(10)
    ]
    original_fn, calls = peeling._judge_groups, []
    monkeypatch.setattr(
        peeling, "_judge_groups", lambda *args: calls.append(1) or original_fn(*args)
    )
    with configured(spark, {SINGLE_TASK_ROWS: "1100"}):
        filtered_df = peeling.filter_until_stable(
            make_visits_df(
                spark, [*stable_visits, *cycle_visits, *make_visit_chain(1_000)]
            ),
            PAIRS,
        )
    assert collect_sorted_tuples(filtered_df, "txn_id") == [
        (txn_id,) for txn_id in range(1, 4_011)
    ]
    assert len(calls) == 1


@pytest.mark.parametrize("single_task_rows", ["0", "1000"])
def test_filter_until_stable_matches_brute_force(spark, single_task_rows):
    rng = random.Random(8)
    min_rows = {"ciudad": 9, "cadena": 4, "establecimiento": 3}

    def sample_skewed_key(n_values):
        return rng.choice([None, "", *[str(int(n_values * rng.random() ** 3))] * 30])

    overrides = [
        {
            "ciudad": sample_skewed_key(40),
            "cadena": sample_skewed_key(80),
            "establecimiento": sample_skewed_key(150),
        }
        for _ in range(600)
    ]
    overrides += overrides[:3] * 9
    remaining, n_passes = make_visit_records(overrides), 0
    while (filtered_records := drop_small_groups(remaining, min_rows)) != remaining:
        remaining, n_passes = filtered_records, n_passes + 1
    assert remaining and n_passes > 3

    with configured(spark, {SINGLE_TASK_ROWS: single_task_rows}):
        filtered_df = peeling.filter_until_stable(
            make_visits_df(spark, overrides), min_rows
        )
    assert collect_sorted_tuples(filtered_df, "txn_id") == [
        (record["txn_id"],) for record in remaining
    ]


@pytest.mark.parametrize(("changes", "n_kept"), [([], 0), ([{}], 0), ([{}, {}], 2)])
def test_filter_until_stable_can_retain_no_rows_or_all_rows(spark, changes, n_kept):
    assert (
        peeling.filter_until_stable(make_visits_df(spark, changes), PAIRS).count()
        == n_kept
    )
