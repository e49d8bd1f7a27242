"""Test quality counts against a Python reference, rules on synthetic and labelled documents, and cascade ordering."""

import re
import time
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    load_documents,
    split_words,
)
from tests.support import collect_sorted_tuples
from venuecast.llm import quality, queries
from venuecast.llm.quality_rules import RULES, Rule

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DEFAULT_CASCADE = [quality.CascadeStep(rule, 0, 0) for rule in RULES]

# Synthetic texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": f"{prose(2, 60)} {prose(2, 60)}".replace("\n", " "),
    "repeated_lines": prose(3, 240) + "\nShare" * 15,
    "repeated_word": " ".join(
        f"{word}{i} again" for i, word in enumerate(prose(4).split())
    ),
    "odd_word_length": " ".join(f"{word}abcdefghijk" for word in prose(5).split()),
    "symbols": prose(6).replace(" ", "# "),
    "few_letters": " ".join(str(number * 7919) for number in range(100)),
    "shouting": prose(8).upper(),
    "abusive": f"{prose(9)} You IDIOT, you nitwit!",
}


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(repeated_positions),
    )


def test_query_matches_reference_counts_and_labels(spark, small):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, small).collect()
    }
    for doc_id, text in load_documents(small):
        row, counts = results[doc_id], reference_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.base_failed and row.kept)
    labels, docs = (
        pq.read_table(f"{small}/{name}.parquet").to_pandas()
        for name in ("labels", "documents")
    )
    labelled_docs = (
        labels.merge(docs)
        .merge(pd.DataFrame(row.asDict() for row in results.values()))
        .query("~base_failed")
    )
    assert labelled_docs.query("quality == 1 and toxic == 0")["kept"].mean() >= 0.99
    assert (
        labelled_docs.query("quality == 0 or (toxic == 1 and lang == 'en')")[
            "kept"
        ].mean()
        <= 0.01
    )


def test_edge_case_rows_are_counted_and_filtered_consistently(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a\n\na\n \n \na \na\r\na"),
        (2, "a b c d a b c x a b"),
    ]
    docs = documents(spark, rows)
    cascade = quality.plan_cascade(docs)
    results_df = quality.evaluate_quality(docs, cascade, COUNT_COLUMNS)
    assert collect_sorted_tuples(results_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    filtered_docs = quality.drop_rejected(docs, cascade)
    assert filtered_docs.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_docs, "doc_id") == collect_sorted_tuples(
        results_df.where("rejected_by IS NULL"), "doc_id"
    )
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text") == sort_rows(
        row for row in rows if len(split_words(row[1])) >= 50
    )


def test_each_rule_rejects_its_example_and_filtering_is_order_independent(spark):
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *LOW_QUALITY_TEXTS.values(),
                    prose(10, 50),
                    f"{prose(11)} Take out the trash.",
                ]
            )
        ),
    )
    forward_results, reverse_results = (
        collect_sorted_tuples(quality.evaluate_quality(docs, cascade))
        for cascade in (DEFAULT_CASCADE, DEFAULT_CASCADE[::-1])
    )
    assert [reason for _, reason in forward_results] == [*LOW_QUALITY_TEXTS, None, None]
    assert [reason is None for _, reason in reverse_results] == [
        reason is None for _, reason in forward_results
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    wide, narrow, shadowed, idle = rules = [
        Rule(name, bool) for name in ("wide", "narrow", "shadowed", "idle")
    ]
    steps = quality.order_rules(rules, [10, 1, 2, 5], {0b0001: 50, 0b0110: 20, 0: 30})
    assert steps == [
        (narrow, 1, 0.2),
        (wide, 10, 50 / 80),
        (shadowed, 2, 0),
        (idle, 5, 0),
    ]


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.003
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 10

    rules = [
        Rule("slow", slow_predicate),
        Rule("quick", lambda metrics: metrics["n_words"] < 10),
    ]
    docs = documents(spark, [(n_words, prose(0, n_words)) for n_words in range(40)])
    steps = quality.plan_cascade(docs, rules)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 0.25),
        ("slow", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: not metrics["n_words"]),
        Rule("dividing", lambda metrics: 1 / metrics["n_words"] > 1),
    ]
    results_df = quality.evaluate_quality(
        documents(spark, [(1, None), (2, "word")]),
        [quality.CascadeStep(rule, 0, 0) for rule in rules],
    )
    assert collect_sorted_tuples(results_df) == [(1, "empty"), (2, None)]


def test_empty_input_preserves_default_rule_order(spark):
    empty_docs = documents(spark, [])
    assert quality.plan_cascade(empty_docs) == DEFAULT_CASCADE
    assert (
        quality.evaluate_quality(empty_docs, DEFAULT_CASCADE, COUNT_COLUMNS).collect()
        == []
    )
    assert quality.drop_rejected(empty_docs, DEFAULT_CASCADE).collect() == []
