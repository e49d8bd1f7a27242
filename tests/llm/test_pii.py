"""Test rule-based PII detection against Python regular expressions, and the classifier on held-out text.

All addresses and numbers here are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import arrays_overlap, avg, col, size, when

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    load_documents,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from venuecast.core.staging import create_local_df
from venuecast.llm import pii, queries
from venuecast.llm.__main__ import main
from venuecast.llm.pii_examples import generate_synthetic_examples

FRAGMENTS = [
    *"@@....--  +()_aé😀019",
    "255",
    "256",
    "007",
    "4111",
    "1111 ",
    "b.c",
    "1.2.",
    "+44 20",
    "\n",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.PiiModel.fit(
        generate_synthetic_examples(documents(spark, EDGE_CASE_DOCUMENTS))
    )


def test_query_matches_reference_spans_and_does_not_flag_clean_documents(spark, small):
    findings = {
        row.doc_id: row
        for row in queries.personal_data_findings(spark, small).collect()
    }
    for doc_id, text in load_documents(small):
        row, spans = findings[doc_id], reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in FORMATS] == [
            sum(span[0] == kind for span in spans) for kind in FORMATS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        cards = [
            text[int(start) : int(end)]
            for start, end in re.findall("card:([0-9]+):([0-9]+)", row.spans)
        ]
        assert all(("card", 0, len(card)) in reference_spans(card) for card in cards)
        assert not row.spans or re.search("@|[0-9]{4}|[0-9]+[.][0-9]+[.][0-9]", text)


def test_format_spans_match_reference_on_edge_case_and_random_texts(spark, model):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=150))) for doc_id in range(600)]
    long_texts = ["1 " * 50_000, "a@b" + ".c" * 50_000, "😀 1.2.3.4 " * 5000]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [*long_texts, "a@b.c_d@e.f", "4111 1111 1111 1111", "1.2.3.4.5.6.7.8"], 700
        ),
    ]
    findings = model.scan(documents(spark, rows)).collect()
    actual = sort_rows(
        (row.doc_id, list(map(tuple, row.format_spans))) for row in findings
    )
    assert actual == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert all(
        set(row.format_spans) <= set(row.spans)
        and len(set(row.spans)) == len(row.spans)
        for row in findings
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(spark, model):
    docs = documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(200, 250)])
    held_out_df = generate_synthetic_examples(docs, 2000, seed=1)
    has_pii = size("spans") > 0
    predicted_spans = model.selected(col("text"))
    metrics_df = held_out_df.agg(
        avg(when(has_pii, arrays_overlap("spans", predicted_spans).cast("int"))),
        avg(when(~has_pii, (size(predicted_spans) > 0).cast("int"))),
    )
    recall, false_positive_rate = metrics_df.first()
    assert recall > 0.95 and false_positive_rate < 0.04


def test_redaction_uses_context_and_preserves_non_pii_text(spark, model):
    expected_by_input = {
        "😀 Call 2125550147 after six.": "😀 Call [PHONE] after six.",
        "Your order 2125550147 has shipped.": "Your order 2125550147 has shipped.",
        "Write to maria [at] postbox [dot] org today": "Write to [EMAIL] today",
        "Reach me on (212) 555-0147 or jo@mail.example.com.": "Reach me on [PHONE] or [EMAIL].",
        "She gave 078-05-1120 as hers": "She gave [SSN] as hers",
        "Paid with 4111.1111.1111.1111 from 10.2.3.4": "Paid with [CARD] from [IP]",
        "Printed on 2024-03-17, ISBN 978-3-161-48410-0": "Printed on 2024-03-17, ISBN 978-3-161-48410-0",
        "The code is at example.org (ask @sam)": "The code is at example.org (ask @sam)",
        "Commit 9fe1c004512345678b77d0a1 fixed it": "Commit 9fe1c004512345678b77d0a1 fixed it",
        "It was 7000123456789011 then": "It was 7000123456789011 then",
        "Logged at 12:30:05 as 1700000000": "Logged at 12:30:05 as 1700000000",
    }
    docs = documents(spark, [*enumerate(expected_by_input), *EDGE_CASE_DOCUMENTS])
    redacted_docs = model.redact(docs)
    assert redacted_docs.dtypes == docs.dtypes
    expected = [*enumerate(expected_by_input.values()), *EDGE_CASE_DOCUMENTS]
    assert collect_sorted_tuples(redacted_docs, "doc_id", "text") == sort_rows(expected)


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, tiny):
    plan = get_physical_plan(model.scan(queries.read_documents(spark, tiny)))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_tree_expression_matches_gbt_raw_prediction(spark):
    rng = random.Random(0)
    points = [[rng.random() for _ in range(3)] for _ in range(300)]
    df = create_local_df(
        spark,
        [(x, float(x[0] * x[1] > x[2] / 2)) for x in points],
        "x array<double>, label double",
    )
    df = df.withColumn("features", array_to_vector("x"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    score_columns = (
        vector_to_array("rawPrediction")[1],
        pii.score_trees(pii.extract_trees(gbt_model), col("x")),
    )
    expected, actual = zip(*gbt_model.transform(df).select(*score_columns).collect())
    assert actual == pytest.approx(expected)


def test_thresholds_are_calibrated_to_held_out_precision(spark):
    positives_by_score = {-2.0: 0, -1.0: 3, 0.0: 6, 1.0: 9, 2.0: 10}
    rows = [
        ("card", float(i < n_positive), score)
        for score, n_positive in positives_by_score.items()
        for i in range(10)
    ]
    scores_df = create_local_df(
        spark, [*rows, ("ssn", 0.0, 5.0)], "kind string, label double, score double"
    )
    assert [
        pii.calibrate_thresholds(scores_df, min_precision)
        for min_precision in (0.2, 0.5, 0.95)
    ] == [
        {"card": -1.5},
        {"card": -0.5},
        {"card": 1.5},
    ]


def test_untrained_model_detects_only_rule_based_formats(spark):
    untrained_model = pii.PiiModel.fit(
        generate_synthetic_examples(documents(spark, []), 0)
    )
    redacted_docs = untrained_model.redact(
        documents(spark, [(1, "a@b.c 212-555-0147")])
    )
    assert collect_sorted_tuples(redacted_docs, "text") == [("[EMAIL] 212-555-0147",)]
    assert untrained_model.scan(documents(spark, [])).collect() == []
    assert generate_synthetic_examples(documents(spark, []), 10).count() == 10


def test_saved_model_round_trips_and_redacts_via_cli(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/fitted")
    assert pii.PiiModel.load(spark, f"{tmp_path}/fitted") == model
    documents(spark, [(1, "Call (212) 555-0147 now")], clashing=False).write.parquet(
        f"{tmp_path}/documents"
    )
    options = (
        f"--{name}={tmp_path}/{name}" for name in ("documents", "fitted", "output")
    )
    main(["redact-personal-data", *options], spark)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/output")) == [
        (1, "Call [PHONE] now")
    ]
