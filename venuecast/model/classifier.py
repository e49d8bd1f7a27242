"""A network with its input layout and class names, which is everything a scoring task needs."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from venuecast.model.network import Inputs, Network, Scores, count_parameters
from venuecast.session import MODEL_BYTES, get_size_limit

LABEL = "establecimiento"
BLOCK_ROWS = 2_000


def check_model_size(
    spark: SparkSession, sizes: Sequence[int], name_bytes: int = 0
) -> None:
    """Raise if the model has no classes or exceeds the session's per-worker memory limit."""
    if sizes[-1] == 0:
        raise ValueError("The model has no classes")
    check_memory_limit(spark, 8 * count_parameters(sizes) + name_bytes)


def check_memory_limit(spark: SparkSession, n_bytes: int) -> None:
    """Check the model's size before building or loading it, since every Python worker holds a copy."""
    if n_bytes > get_size_limit(spark, MODEL_BYTES):
        raise MemoryError(
            f"The model takes {n_bytes:,} bytes; raise {MODEL_BYTES} along with the workers' memory"
        )


class ValueIndex:
    """Maps values to their positions in a list. The index is built once and reused across batches."""

    def __init__(self, values: Sequence[str]):
        self._index = pd.Index(values, dtype=object)

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Return the index of each value in the column, or -1 if not found."""
        return self._index.get_indexer(column.to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class InputLayout:
    """Maps columns to input units: one per numeric column, then one per category of each one-hot column.

    `indicators` maps each one-hot column to its categories or, if it holds zero-based codes, to its cardinality.
    Nulls are treated as 0, and unknown categories activate no unit.

    Amounts and visit counts are long-tailed, so `scaling` may give the training min, max, mean and standard
    deviation of each numeric column's asinh. Values are then clipped to that range and standardised. Clipping is
    needed because requests contain values never seen in visits, such as an unknown member's visit count of 0.
    """

    numbers: Sequence[str]
    indicators: Mapping[str, Sequence[str] | int]
    scaling: Sequence[Sequence[float]] | None = None

    @property
    def n_units(self) -> int:
        """The input dimension of the first layer."""
        return len(self.numbers) + sum(map(_cardinality, self.indicators.values()))

    @property
    def columns(self) -> list[str]:
        """The distinct input column names."""
        return list(dict.fromkeys([*self.numbers, *self.indicators]))

    def encode(self, batch: pa.RecordBatch) -> Inputs:
        """Encode a record batch as network inputs."""
        numeric = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in self.numbers],
            np.float64,
        ).T
        numeric[~np.isfinite(numeric)] = 0
        if self.scaling is not None:
            min_value, max_value, mean, std = np.array(self.scaling).T
            numeric = (
                np.arcsinh(numeric).clip(min_value, max_value) - mean
            ) / np.where(std, std, 1)
        active_units = np.empty((batch.num_rows, len(self.indicators)), np.int32)
        offset = len(self.numbers)
        for i, (name, values) in enumerate(self.indicators.items()):
            codes = (
                self._listed[name](batch[name])
                if name in self._listed
                else batch[name].fill_null(-1).to_numpy()
            )
            active_units[:, i] = np.where(
                (0 <= codes) & (codes < _cardinality(values)), offset + codes, -1
            )
            offset += _cardinality(values)
        return Inputs(numeric, active_units)

    @cached_property
    def _listed(self) -> dict[str, ValueIndex]:
        return {
            name: ValueIndex(values)
            for name, values in self.indicators.items()
            if not isinstance(values, int)
        }


@dataclass(frozen=True, eq=False)
class Classifier:
    """A network with named inputs and classes. Classes are in code-point order, so ties go to the smallest name."""

    inputs: InputLayout
    network: Network
    classes: Sequence[str]

    @cached_property
    def class_names(self) -> pa.Array:
        """The class names as an Arrow array, for lookup by class index."""
        return pa.array(self.classes, pa.string())

    @cached_property
    def class_of(self) -> ValueIndex:
        """A lookup from name to class index, giving -1 for unknown names."""
        return ValueIndex(self.classes)

    def scores(self, batch: pa.RecordBatch) -> Scores:
        """Score a batch over all classes, using each row's establishment as its label."""
        return self.network.scores(
            self.inputs.encode(batch), self.class_of(batch[LABEL])
        )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into at most `BLOCK_ROWS` rows each, to keep the logits of each class block small."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _cardinality(values: Sequence[str] | int) -> int:
    return values if isinstance(values, int) else len(values)
