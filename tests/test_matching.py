"""Tests for name matching against a brute-force reference. The names and misspellings are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import configured, recorded_work, run_sql, collect_sorted_tuples
from venuecast.core.staging import create_local_df
from venuecast.operators import matching
from venuecast.operators.components import connected_components
from venuecast.operators.names import canonical_spellings, parse_aliases
from venuecast.plans import matching as plans
from venuecast.plans.matching_sql import SIMILAR_EXTRACT_NAMES
from venuecast.session import PAIR_BLOCK_ROWS, SINGLE_TASK_ROWS


def generate_names() -> list[str]:
    """Generate names from a few syllables so all n-grams are frequent, plus near-duplicates and edge cases."""
    rng = random.Random(3)
    syllables = ["ba", "ke", "lo", "mi", "ña", "su", "ta"]

    def generate_word(n_syllables: int) -> str:
        return "".join(rng.choices(syllables, k=n_syllables))

    names = [f"{generate_word(3)} {generate_word(3)}" for _ in range(150)] + [
        generate_word(400),
        generate_word(450),
    ]
    names += [name[:-1] for name in names[::5]] + [
        f"{names[0]} #{i}" for i in range(12)
    ]
    return sorted(
        {*names, "", "x", "aa", "aaaaaaa", "aaaaaaaa", "🍦🍦 麺", "🍦🍦 麺麺"}
    )


def build_unit_vectors(names: list[str]) -> dict[str, dict[str, float]]:
    term_freqs = {
        name: Counter(name[i : i + n] for n in (2, 3) for i in range(len(name) - n + 1))
        for name in names
    }
    doc_freqs = Counter(ngram for counts in term_freqs.values() for ngram in counts)
    vectors = {}
    for name, counts in term_freqs.items():
        tfidf = {
            ngram: tf * (math.log((1 + len(names)) / (1 + doc_freqs[ngram])) + 1)
            for ngram, tf in counts.items()
        }
        vectors[name] = {
            ngram: weight / math.hypot(*tfidf.values())
            for ngram, weight in tfidf.items()
        }
    return vectors


def brute_force_similar_pairs(
    names: list[str], threshold: float
) -> dict[tuple[str, str], float]:
    vectors = build_unit_vectors(names)
    similarities = {
        (a, b): sum(
            weight * vectors[b].get(ngram, 0) for ngram, weight in vectors[a].items()
        )
        for a, b in combinations(sorted(names), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity > threshold
    }


def make_names_df(spark, names):
    return create_local_df(
        spark, [(name, 1) for name in names], "name string, n_rows long"
    )


def collect_pairs(pairs_df):
    return {(row.name_1, row.name_2): row.similarity for row in pairs_df.collect()}


@pytest.mark.parametrize("threshold", [0.5, 0.78])
def test_exact_pairs_match_brute_force(spark, threshold):
    names = generate_names()
    pairs_df = matching.similar_pairs(make_names_df(spark, names), threshold)
    assert collect_pairs(pairs_df) == pytest.approx(
        brute_force_similar_pairs(names, threshold)
    )


def test_oversized_signature_blocks_do_not_drop_pairs(spark, either_path):
    names = generate_names()
    with configured(spark, {PAIR_BLOCK_ROWS: "4"}):
        pairs_df = matching.similar_pairs(make_names_df(spark, names))
        assert collect_pairs(pairs_df) == pytest.approx(
            brute_force_similar_pairs(names, 0.78)
        )
        assert pairs_df.count() == len(collect_pairs(pairs_df))


def test_clusters_large_near_duplicate_group_without_generating_all_pairs(
    spark, monkeypatch
):
    prefix = " ".join(f"branch {i:x}" for i in range(100, 130))
    near_duplicates = [f"{prefix} {i}" for i in range(400)]
    names = sorted([*generate_names(), *near_duplicates])
    canonical = {name: name for name in names}
    for a, b in brute_force_similar_pairs(names, 0.78):
        root, merged_root = sorted((canonical[a], canonical[b]))
        canonical |= (
            {name: root for name in names if canonical[name] == merged_root}
            if root != merged_root
            else {}
        )

    edge_counts = []
    monkeypatch.setattr(
        matching,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or connected_components(edges_df),
    )
    with configured(spark, {PAIR_BLOCK_ROWS: "10"}):
        assert (
            dict(
                collect_sorted_tuples(
                    matching.name_clusters(make_names_df(spark, names)),
                    "name",
                    "canonical",
                )
            )
            == canonical
        )
    assert len({canonical[name] for name in near_duplicates}) == 1
    assert edge_counts[0] < math.comb(len(near_duplicates), 2) / 4


def test_approximate_pairs_have_high_recall_and_no_false_positives(spark, small):
    true_pairs = {
        (row["name_1"], row["name_2"]): row["similarity"]
        for row in run_sql(SIMILAR_EXTRACT_NAMES, small).to_pylist()
    }
    cases = [(plans.approx_similar_names(spark, small), true_pairs)]
    cases.append(
        (
            matching.similar_pairs(make_names_df(spark, generate_names()), exact=False),
            brute_force_similar_pairs(generate_names(), 0.78),
        )
    )
    for pairs_df, expected in cases:
        actual = collect_pairs(pairs_df)
        assert actual == pytest.approx({pair: expected[pair] for pair in actual})
        assert len(actual) >= 0.95 * len(expected)


def test_handles_empty_and_single_name_inputs(spark):
    assert matching.similar_pairs(make_names_df(spark, [])).count() == 0
    assert collect_sorted_tuples(
        matching.name_clusters(make_names_df(spark, ["x"]))
    ) == [("x", 1, "x", 1, 1)]


def test_new_names_match_only_known_names_and_break_ties_by_smallest_name(spark):
    known_df = make_names_df(
        spark, ["casa del mar azul y", "casa del mar azul x", "horno"]
    )
    extract_df = make_names_df(
        spark, ["casa del mar azul", "horno", "taberna lejana", "taberna lejanas"]
    )
    assert collect_sorted_tuples(
        matching.match_new_names(extract_df, known_df), "name", "known_name"
    ) == [
        ("casa del mar azul", "casa del mar azul x"),
        ("taberna lejana", None),
        ("taberna lejanas", None),
    ]


def test_finds_best_match_for_new_names_among_many_near_duplicates(spark):
    prefix = " ".join(f"branch {i:x}" for i in range(100, 130))
    rng = random.Random(9)
    suffixes = (
        "".join(rng.choices("αβγδεζηθικλμνξοπρτυφ", k=rng.randint(1, 6)))
        for _ in range(400)
    )
    near_duplicates = sorted({f"{prefix}{suffix}" for suffix in suffixes})
    names = [*generate_names(), *near_duplicates]
    new_names, known_names = names[::2], names[1::2]
    similarities = brute_force_similar_pairs(names, 0.78)
    expected = dict.fromkeys(new_names)
    for name in new_names:
        candidates = {
            other: similarities[pair]
            for other in known_names
            if (pair := (min(name, other), max(name, other))) in similarities
        }
        if candidates:
            max_similarity = max(candidates.values())
            expected[name] = min(
                other
                for other, similarity in candidates.items()
                if similarity >= max_similarity - 1e-9
            )

    with configured(spark, {PAIR_BLOCK_ROWS: "10"}):
        matched_df = matching.match_new_names(
            make_names_df(spark, new_names), make_names_df(spark, known_names)
        )
    assert dict(collect_sorted_tuples(matched_df, "name", "known_name")) == expected


def test_matches_thousands_of_near_duplicates_without_shuffling_all_pairs(spark):
    names = [f"la gran casa del mar azul y verde {i}" for i in range(4_000)]
    new_names = sorted(names[::2])
    known_names = sorted(names[1::2])
    vectors = pd.DataFrame(build_unit_vectors(names)).fillna(0)
    similarities = (vectors[new_names].T @ vectors[known_names]).to_numpy()
    is_best = (similarities >= similarities.max(axis=1, keepdims=True) - 1e-9) & (
        similarities > 0.15
    )
    expected = {
        name: known_names[row.argmax()] if row.any() else None
        for name, row in zip(new_names, is_best, strict=True)
    }
    assert np.count_nonzero(similarities > 0.15) > 3_000_000

    with recorded_work(spark) as metrics:
        matched_df = matching.match_new_names(
            make_names_df(spark, new_names),
            make_names_df(spark, known_names),
            threshold=0.15,
        )
        assert dict(collect_sorted_tuples(matched_df, "name", "known_name")) == expected
    assert max(metrics.shuffled_rows) < 500_000


def test_alias_lines_apply_in_cleaning_and_resolve_conflicts_by_frequency(spark):
    records = [
        *(
            ("café sol", 9, "café sol"),
            ("cafe sol 2", 1, "café sol"),
            ("alone!", 1, "alone!"),
        ),
        *(
            ("bar 1", 5, "bar 1"),
            ("bar 2", 2, "bars 2"),
            ("inn 1", 1, "inns 1"),
            ("inn 2", 1, "inn 2"),
        ),
        *(("77", 1, "77 a"), ("b 88", 1, "88")),
    ]
    lines_df = matching.alias_lines(
        create_local_df(spark, records, "name string, n_rows long, canonical string")
    )
    assert collect_sorted_tuples(lines_df) == [("cafe sol:caf sol",), ("inn:inns",)]
    aliases = parse_aliases(lines_df.withColumn("line_no", lit(1)))
    spellings_df = create_local_df(
        spark, [("CAFE SOL 2",), ("CAFÉ SOL",)], "establecimiento string"
    )
    assert (
        collect_sorted_tuples(canonical_spellings(spellings_df, aliases), "canonical")
        == [("caf sol",)] * 2
    )


@pytest.mark.parametrize("single_task_rows", ["0", "100", "1000"])
def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, single_task_rows
):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(501, 800), 999], 500)
        | {902: 901}
    )
    with configured(spark, {SINGLE_TASK_ROWS: single_task_rows}):
        assert collect_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        ) == sorted(expected.items())
