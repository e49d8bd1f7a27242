"""Compare secret detection with Python regex matching and a brute-force sliding-window entropy calculation.

All credentials here are fake.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    load_documents,
)
from tests.support import evaluate, get_physical_plan, collect_sorted_tuples
from venuecast.llm import queries, secrets

FORMATS = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
RANDOM_KEY = "q7ZrK2vXw9LmB4tYc8NdH3sJf6PgU1aE"
FRAGMENTS = [
    "token",
    "TOKEN",
    "toKen",
    "Api_Key",
    "apikey",
    "passwd",
    "password",
    "ſecret",
    "=",
    ":",
    " ",
    "  ",
    '"',
    "'",
    "\n",
    "AKIA",
    "ABCD1234",
    "abc",
    "0123456789ab",
    "deadbeef",
    "é",
    "😀",
    ".",
    "-",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_peak_entropy(text, window):
    counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    return max(
        (
            -sum(n / window * math.log2(n / window) for n in window_counts)
            for window_counts in counts
        ),
        default=None,
    )


def find_high_entropy_strings(spark, texts, **options):
    spans_per_text = evaluate(
        spark, lambda text: secrets.find_secret_spans(text, **options), texts
    )
    return [
        [text[start:end] for kind, start, end in spans if kind == "entropy"]
        for text, spans in zip(texts, spans_per_text)
    ]


def test_query_matches_regex_reference_without_shuffles_or_python_udfs(spark, small):
    findings_df = queries.secret_findings(spark, small)
    assert not any(
        keyword in get_physical_plan(findings_df)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    findings_by_id = {row.doc_id: row for row in findings_df.collect()}
    for doc_id, text in load_documents(small):
        row, spans = findings_by_id[doc_id], reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in FORMATS] == [
            sum(span[0] == kind for span in spans) for kind in FORMATS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert any("entropy" in row.spans for row in findings_by_id.values())


def test_known_formats_match_regex_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=120))) for doc_id in range(400)]
    adversarial_texts = [
        "token: token : abcdefg",
        "😀 token=abcdef " * 20_000,
        "AKIA" * 5 + "a" * 24,
    ]
    rows += [*EDGE_CASE_DOCUMENTS, *enumerate(adversarial_texts, start=700)]
    scanned = secrets.scan_secrets(documents(spark, rows)).collect()
    actual = sort_rows(
        (doc_id, [tuple(span) for span in spans if span.kind != "entropy"])
        for doc_id, spans in scanned
    )
    assert actual == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)


@pytest.mark.parametrize("window", [1, 20, 127])
def test_sliding_window_peak_entropy_matches_reference(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(string.printable[:n], k=rng.randint(1, 200)))
        for n in range(1, 65)
    ]
    texts += ["", "a" * 300]
    actual = evaluate(spark, lambda text: secrets.peak_entropy(text, window), texts)
    assert actual == pytest.approx(
        [reference_peak_entropy(text, window) for text in texts], abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_with_high_recall(spark, alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=40)) for seed in range(200)]
    detected = find_high_entropy_strings(
        spark, [f"😀 é {key}, and so on" for key in keys]
    )
    assert sum(key in strings for key, strings in zip(keys, detected)) >= 196


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = f"{'0' * 500}{RANDOM_KEY}{'0' * 500}"
    assert reference_peak_entropy(padded, len(padded)) < 1
    assert find_high_entropy_strings(spark, [padded, "ab12" * 100]) == [[padded], []]


def test_allow_list_suppresses_only_entropy_spans(spark):
    false_positives = [
        "3f2b8c1e-9d47-4a65-b0c3-7e5f1a2d8b94",
        "usr/local/lib/python3/site-packages/quickly_judged",
        "getQuickBrownFoxJumpsOverLazyDog",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abc",
    ]
    assert not any(find_high_entropy_strings(spark, false_positives))
    assert all(find_high_entropy_strings(spark, false_positives, allow_list=[]))
    (spans,) = evaluate(
        spark,
        lambda text: secrets.find_secret_spans(text, allow_list=["."]),
        [f"token: {RANDOM_KEY}"],
    )
    assert [span.kind for span in spans] == ["assign"]


def test_redaction_replaces_secrets_and_preserves_other_content(spark):
    filler = prose(3, 300) + " 😀 "
    text_with_secrets = (
        f"{filler}token='{'9f86d081884c7d65' * 2}' then {RANDOM_KEY}\n{filler}" * 3
        + RANDOM_KEY
    )
    expected_text = f"{filler}[REDACTED]' then [REDACTED]\n{filler}" * 3 + "[REDACTED]"
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, text_with_secrets)]
    ).withColumn("n_chars", lit(7).cast("long"))
    redacted_df = secrets.redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, 7) for row in EDGE_CASE_DOCUMENTS),
        (1, expected_text, len(expected_text)),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )


def test_empty_input_returns_no_findings(spark):
    empty_df = documents(spark, [])
    assert (
        secrets.scan_secrets(empty_df).collect()
        == secrets.redact_secrets(empty_df).collect()
        == []
    )
