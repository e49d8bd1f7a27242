"""Batch scoring over all classes.

The full rows-by-classes logit matrix is too large to shuffle or store. Each task runs a batch of rows through the
network and reduces the logits locally, so only a few values per row are returned to Spark.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from venuecast.model.classifier import LABEL, Classifier, split_batches

PREDICTION_COLUMNS = ("predicted", "logit", "probability", "label_probability")
LABEL_RANK_COLUMNS = ("n_higher", "n_tied", "label_rank")
RANK_AND_PROBABILITY_COLUMNS = (*LABEL_RANK_COLUMNS, "label_probability")

_OUTPUT_TYPES = {
    **dict.fromkeys(PREDICTION_COLUMNS, DoubleType()),
    **dict.fromkeys(LABEL_RANK_COLUMNS, IntegerType()),
    "predicted": StringType(),
}


def score(
    df: DataFrame,
    classifier: Classifier,
    outputs: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each row, returning the `keep` columns and `outputs` from `PREDICTION_COLUMNS` or `LABEL_RANK_COLUMNS`.

    Rows whose establishment is not a known class get a label probability of 0 and null ranks.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            labels = classifier.class_of(batch[LABEL])
            results = classifier.network.outputs(
                classifier.inputs.encode(batch), labels, *outputs
            )
            output_columns = {
                name: _as_arrow(name, values, labels < 0, classifier.class_names)
                for name, values in zip(outputs, results, strict=True)
            }
            yield pa.RecordBatch.from_pydict(
                {name: batch[name] for name in keep} | output_columns
            )

    fields = [df.schema[name] for name in keep] + [
        StructField(name, _OUTPUT_TYPES[name]) for name in outputs
    ]
    return select_model_columns(df, classifier, LABEL, *keep).mapInArrow(
        score_partition, StructType(fields)
    )


def select_model_columns(
    df: DataFrame, classifier: Classifier, *extra_columns: str
) -> DataFrame:
    """Select the classifier's inputs and `extra_columns`, since Spark cannot prune columns inside a Python task."""
    return df.select(*dict.fromkeys([*extra_columns, *classifier.inputs.columns]))


def _as_arrow(
    name: str, values: np.ndarray, is_unknown: np.ndarray, class_names: pa.Array
) -> pa.Array:
    if name == "predicted":
        return class_names.take(values)
    if name in LABEL_RANK_COLUMNS:
        return pa.array(values.astype(np.int32), mask=is_unknown)
    return pa.array(
        np.where(is_unknown, 0.0, values) if name == "label_probability" else values
    )
