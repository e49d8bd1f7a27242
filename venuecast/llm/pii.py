"""PII detection and redaction: regexes generate candidate spans, and gradient-boosted trees classify them.

The trees are trained with MLlib and then compiled into a single column expression, so inference runs row by row in
the JVM without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exists,
    explode,
    expr,
    format_string,
    greatest,
    lead,
    least,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from venuecast.core.staging import materialize_with_metrics
from venuecast.llm.documents import sanitize_text, with_text
from venuecast.llm.pii_candidates import KINDS, features, format_spans, find_candidates
from venuecast.llm.spans import let, sort_distinct_spans, redact
from venuecast.sources import files

MAX_LABELLED_ROWS = 20_000
MIN_PROBABILITY = 0.5

_TREE_DEPTH = 6
_GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": _TREE_DEPTH,
    "stepSize": 0.5,
    "minInstancesPerNode": 10,
    "seed": 0,
}
_N_PARTITIONS = 4
_CALIBRATION_FOLDS = 4
# Minimum intersection over union with a ground-truth span of the same kind for a candidate to be labelled positive.
_MIN_OVERLAP = 0.9


class Split(NamedTuple):
    """An internal tree node: feature values <= `threshold` go to `low`, others to `high`. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | float


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted tree classifier for PII candidates, with a minimum score for each kind."""

    trees: list[Tree]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        min_probability: float = MIN_PROBABILITY,
    ) -> "PiiModel":
        """Train on up to `max_rows` rows of `text` with fully labelled `spans` (see `generate_synthetic_examples`).

        A quarter of the texts is held out for calibration: each kind's threshold is the score at which the isotonic
        probability estimate reaches `min_probability`. A kind that never reaches it is never predicted, so without
        training examples only format-based matches are detected.
        """
        sample_df = (
            labelled_df.select(sanitize_text().alias("text"), "spans")
            .orderBy(xxhash64("text"))
            .limit(max_rows)
        )
        candidate = col("proposal")
        is_positive = exists(
            "spans", lambda span: _spans_match(span, candidate)
        ).eqNullSafe(True)
        examples_df, metrics = materialize_with_metrics(
            sample_df.repartition(_N_PARTITIONS)
            .withColumn("proposal", explode(find_candidates(col("text"))))
            .select(
                candidate.kind.alias("kind"),
                features(candidate).alias("features"),
                is_positive.cast("double").alias("label"),
                (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias(
                    "held_out"
                ),
            ),
            n_training=count_if(~col("held_out")),
        )
        if not metrics["n_training"]:
            return cls([], {})
        train_df = examples_df.where("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        trees = extract_trees(GBTClassifier(**_GBT_PARAMS).fit(train_df))
        scored_df = examples_df.where("held_out").select(
            "kind", "label", score_trees(trees, col("features")).alias("score")
        )
        return cls(trees, calibrate_thresholds(scored_df, min_probability))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory, so that later batches are redacted consistently."""
        files.write_json(
            spark,
            f"{model_dir}/model.json",
            {"trees": self.trees, "thresholds": dict(self.thresholds)},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PiiModel":
        """Load a model written by `save`."""

        def deserialize_tree(node: list | float) -> Tree:
            return (
                Split(*node[:2], *map(deserialize_tree, node[2:]))
                if isinstance(node, list)
                else node
            )

        payload = files.read_json(spark, f"{model_dir}/model.json")
        return cls([*map(deserialize_tree, payload["trees"])], payload["thresholds"])

    def selected(self, text: Column) -> Column:
        """Return the candidate spans in `text` whose score meets the threshold for their kind."""

        def meets_threshold(candidate: Column) -> Column:
            kind_thresholds = (
                when(candidate.kind == kind, threshold)
                for kind, threshold in self.thresholds.items()
            )
            return score_trees(self.trees, features(candidate)) >= coalesce(
                *kind_thresholds, lit(float("inf"))
            )

        accepted = F.filter(find_candidates(text), meets_threshold)
        return transform(
            accepted,
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `format_spans` and `spans` (format and model matches, sorted by kind and start) per row.

        Spans may overlap. Null or empty text has no spans, and long text is scanned in full. Duplicate rows and null
        ids each produce an output row, and empty input produces empty output.
        """
        text = col("text")
        format_spans_df = docs.select(
            "doc_id", sanitize_text().alias("text")
        ).withColumn("format_spans", format_spans(text))
        spans = sort_distinct_spans(
            concat("format_spans", self.selected(text)),
            KINDS,
            by=["kind", "start", "end"],
        )
        return format_spans_df.select("doc_id", "format_spans", spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a marker such as [EMAIL], preserving all rows, columns and nulls."""
        spans = let(
            sanitize_text(),
            lambda text: concat(format_spans(text), self.selected(text)),
        )
        redacted_text = redact(
            make_valid_utf8("text"),
            spans,
            lambda kind: format_string("[%s]", upper(kind)),
        )
        return with_text(docs, redacted_text)


def calibrate_thresholds(
    scored_df: DataFrame, min_probability: float
) -> dict[str, float]:
    """Compute the score threshold for each kind from held-out rows of `kind`, `label` and `score`.

    An isotonic regression of the labels reaches p exactly at the cutoff that maximizes the sum of (label - p) over
    the scores at or above it, so there is no need to fit one. The threshold is the midpoint to the next lower score.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    gains_df = scored_df.groupBy("kind", "score").agg(
        F.sum(col("label") - min_probability).alias("gain")
    )
    midpoint = (col("score") + coalesce(lead("score").over(score_window), "score")) / 2
    cutoffs_df = gains_df.select(
        "kind",
        F.sum("gain").over(score_window).alias("gain"),
        midpoint.alias("threshold"),
    )
    return dict(
        cutoffs_df.where("gain > 0")
        .groupBy("kind")
        .agg(F.max(struct("gain", "threshold")).threshold)
        .collect()
    )


def extract_trees(model: GBTClassificationModel) -> list[Tree]:
    """Parse the weighted trees from their depth-first debug strings, the only form MLlib exposes to Python."""

    def parse_tree(node_matches: Iterator[re.Match], weight: float) -> Tree:
        feature, threshold, leaf = next(node_matches).groups()
        if leaf:
            return weight * float(leaf)
        return Split(
            int(feature),
            float(threshold),
            parse_tree(node_matches, weight),
            parse_tree(node_matches, weight),
        )

    node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
    return [
        parse_tree(node_pattern.finditer(tree.toDebugString), weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]


def score_trees(trees: list[Tree], feature_values: Column) -> Column:
    """Sum the trees' predictions for an array of feature values. All nodes are flattened into one constant array."""
    nodes: list[tuple[int, float, int, int]] = []

    def flatten_tree(tree: Tree) -> int:
        if isinstance(tree, Split):
            nodes.append(
                (
                    tree.feature,
                    tree.threshold,
                    flatten_tree(tree.low),
                    flatten_tree(tree.high),
                )
            )
        else:
            # Leaves point to themselves, so every traversal can run for the same number of steps.
            nodes.append((0, tree, len(nodes), len(nodes)))
        return len(nodes) - 1

    roots = array(*(lit(flatten_tree(tree)) for tree in trees or [0.0]))
    structs = (
        "struct({} AS feature, {!r}D AS value, {} AS low, {} AS high)".format(*node)
        for node in nodes
    )
    node_array = expr(f"array({', '.join(structs)})")

    def predict_tree(root: Column, values: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return node_array[
                when(values[node.feature] <= node.value, node.low).otherwise(node.high)
            ]

        return aggregate(
            array_repeat(lit(0), _TREE_DEPTH), node_array[root], descend
        ).value

    return let(
        feature_values,
        lambda values: aggregate(
            roots, lit(0.0), lambda acc, root: acc + predict_tree(root, values)
        ),
    )


def _spans_match(span: Column, candidate: Column) -> Column:
    intersection = least(span.end, candidate.end) - greatest(
        span.start, candidate.start
    )
    union = greatest(span.end, candidate.end) - least(span.start, candidate.start)
    return (span.kind == candidate.kind) & (intersection >= _MIN_OVERLAP * union)
