"""Quality filtering with a short-circuit cascade of rules, ordered by rejections per unit cost.

Rules are profiled on a sample to measure their cost and which documents they reject. The planner then greedily picks
the rule that rejects the most remaining documents per second (Babu et al., "Adaptive Ordering of Pipelined Stream
Filters", SIGMOD 2004). Rule order affects the cost and the rejection reason, but never which documents are kept.
"""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from venuecast.llm.documents import sample_texts, sanitize_text
from venuecast.llm.quality_rules import RULES, TextMetrics, Rule

SAMPLE_ROWS = 2_000

# The rules that reject a sampled document are stored as a bitmask in a signed 64-bit integer.
_MAX_RULES = 63
_RULE_PROFILE_SCHEMA = pa.schema(
    {"rejections": pa.int64(), "costs": pa.list_(pa.float64())}
)


class CascadeStep(NamedTuple):
    """A cascade rule with its mean cost in seconds per document and its rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Profile the rules on up to `sample_rows` documents and order them. Empty input preserves the given order."""
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A cascade takes at most {_MAX_RULES} rules")

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [_profile_rules(text.as_py(), rules) for text in batch["text"]]
            yield pa.RecordBatch.from_pylist(profiles, _RULE_PROFILE_SCHEMA)

    profile_rows = (
        sample_texts(docs, sample_rows)
        .mapInArrow(profile_batches, "rejections long, costs array<double>")
        .groupBy("rejections")
        .agg(
            count("*").alias("n"),
            array(*(F.sum(col("costs")[i]) for i in range(len(rules)))).alias("costs"),
        )
        .collect()
    )
    n_sampled = max(sum(row.n for row in profile_rows), 1)
    costs = [
        sum(row.costs[i] for row in profile_rows) / n_sampled for i in range(len(rules))
    ]
    return order_rules(rules, costs, {row.rejections: row.n for row in profile_rows})


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], mask_counts: Mapping[int, int]
) -> list[CascadeStep]:
    """Order the rules greedily. `mask_counts` maps each rejection bitmask (bit i for rule i) to its document count."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {
            i: sum(n for mask, n in mask_counts.items() if mask >> i & 1)
            for i in remaining
        }
        _, _, best = min(
            (-rejection_counts[i] / max(costs[i], 1e-12), costs[i], i)
            for i in remaining
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejection_counts[best] / max(sum(mask_counts.values()), 1),
            )
        )
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> best & 1
        }
        remaining.remove(best)
    return steps


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, `rejected_by` (the first rejecting rule, or null) and the counts in `metric_names` per row.

    Rules run on the full text. Null or empty text has zero words, duplicate rows and null ids each produce an output
    row, and empty input produces empty output. Other metrics are computed only if a rule that needs them is reached.
    """

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"rejected_by": pa.string(), **dict.fromkeys(metric_names, pa.int64())}
        )
        for batch in batches:
            results = [
                {
                    "rejected_by": _find_first_rejection(metrics, cascade),
                    **{name: metrics[name] for name in metric_names},
                }
                for metrics in (
                    TextMetrics(text=text.as_py()) for text in batch["text"]
                )
            ]
            yield pa.RecordBatch.from_pylist(results, schema).add_column(
                0, "doc_id", batch["doc_id"]
            )

    output_schema = ", ".join(
        [
            "doc_id long",
            "rejected_by string",
            *(f"{name} long" for name in metric_names),
        ]
    )
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(evaluate_batches, output_schema)


def drop_rejected(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Filter out the rows that `evaluate_quality` would reject, preserving all columns."""

    @arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_first_rejection(TextMetrics(text=text.as_py()), cascade) is None
                for text in texts
            ],
            pa.bool_(),
        )

    return docs.where(passes(sanitize_text()))


def _find_first_rejection(
    metrics: TextMetrics, cascade: Sequence[CascadeStep]
) -> str | None:
    return next(
        (step.rule.name for step in cascade if step.rule.rejects(metrics)), None
    )


def _profile_rules(text: str, rules: Sequence[Rule]) -> dict:
    """Run and time each rule on a fresh `TextMetrics`, so that its cost includes every metric it needs."""
    rejection_mask, costs = 0, []
    for i, rule in enumerate(rules):
        start_time = time.thread_time()
        rejection_mask |= bool(rule.rejects(TextMetrics(text=text))) << i
        costs.append(time.thread_time() - start_time)
    return {"rejections": rejection_mask, "costs": costs}
