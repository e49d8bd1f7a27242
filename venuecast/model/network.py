"""Neural network matrix operations, run within a task on one batch of rows.

The numbers of categories and classes both grow with the data. First-layer weights for categories are therefore
looked up by unit index, and the output layer is computed in class blocks, whose maxima, sums and ranks are merged.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BLOCK_CLASSES = 2_048

# A row tile's logits should fit in the CPU cache, but too few rows make matrix multiplication slow.
_TILE_LOGITS, _MIN_TILE_ROWS = 1 << 18, 128
# Above this limit, logits are recomputed on each pass instead of being cached.
_MAX_CACHED_LOGITS = 1 << 23
_BUFFER_VALUES = 1_024

Layer = tuple[np.ndarray, np.ndarray]
# Class indices in ascending order, and their logits with shape (rows, classes).
LogitBlock = tuple[np.ndarray, np.ndarray]


@contextmanager
def short_buffers() -> Iterator[None]:
    """Shrink NumPy's ufunc buffer so broadcasting does not copy long rows into it, which doubles the runtime."""
    previous_size = np.setbufsize(_BUFFER_VALUES)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


class Inputs(NamedTuple):
    """Each row's numeric features (the leading input units) and the active unit of each one-hot column, or -1."""

    numbers: np.ndarray
    switched_on: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Inputs":
        """Return the selected rows."""
        return Inputs(self.numbers[rows], self.switched_on[rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the inputs by a weight matrix with one row per input unit."""
        product = self.numbers @ weights[: self.numbers.shape[1]]
        units_by_column = self.switched_on.T.astype(np.intp, order="C")
        for units, all_active in zip(
            units_by_column, (units_by_column >= 0).all(axis=1).tolist(), strict=True
        ):
            product += (
                weights.take(units, axis=0)
                if all_active
                else weights[units] * (units >= 0)[:, None]
            )
        return product

    def touched(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the units used by any row, and the dense input matrix for those units."""
        n_rows, n_numeric = self.numbers.shape
        sorted_units = np.sort(self.switched_on, axis=None)
        units = np.concatenate(
            [sorted_units[:1], sorted_units[1:][sorted_units[1:] != sorted_units[:-1]]]
        )
        units = units[units.searchsorted(0) :]
        # The last entry maps -1 (no active unit) to a padding column, which is dropped on return.
        positions = np.empty(units.max(initial=0) + 2, np.intp)
        positions[units], positions[-1] = (
            np.arange(n_numeric, n_numeric + len(units)),
            -1,
        )
        matrix = np.zeros((n_rows, n_numeric + len(units) + 1), self.numbers.dtype)
        (
            matrix[:, :n_numeric],
            matrix[np.arange(n_rows)[:, None], positions.take(self.switched_on)],
        ) = (self.numbers, 1)
        return np.concatenate([np.arange(n_numeric), units]), matrix[:, :-1]


@dataclass(frozen=True, eq=False)
class Network:
    """A ReLU multilayer perceptron, stored as (weights, biases) per layer. `block_classes` does not affect results.

    If set, `output_blocks` holds a copy of the output layer split into class blocks, and is read in its place.
    """

    layers: tuple[Layer, ...]
    block_classes: int = BLOCK_CLASSES
    output_blocks: tuple[Layer, ...] = ()

    @classmethod
    def view(
        cls,
        sizes: Sequence[int],
        parameters: np.ndarray,
        block_classes: int = BLOCK_CLASSES,
    ) -> "Network":
        """Create a network whose layers are views into a flat parameter vector."""
        return cls(
            tuple(
                (matrix[:-1], matrix[-1])
                for matrix in unflatten_layers(sizes, parameters)
            ),
            block_classes,
        )

    @property
    def sizes(self) -> tuple[int, ...]:
        """The sizes of the input, hidden and output layers."""
        return (len(self.layers[0][0]), *(len(biases) for _, biases in self.layers))

    @property
    def class_blocks(self) -> list[slice]:
        """The output layer's column slice for each class block."""
        return [
            slice(start, start + self.block_classes)
            for start in range(0, self.sizes[-1], self.block_classes)
        ]

    def flat(self) -> np.ndarray:
        """Flatten the parameters into the vector that `view` expects."""
        return np.concatenate([part.ravel() for layer in self.layers for part in layer])

    def only(self, classes: np.ndarray) -> "Network":
        """Return the network with its output layer restricted to the given classes."""
        weights, biases = self.layers[-1]
        return Network(
            (*self.layers[:-1], (weights[:, classes], biases[classes])),
            self.block_classes,
        )

    def forward(
        self, inputs: Inputs, masks: Sequence[np.ndarray] = ()
    ) -> list[np.ndarray]:
        """Return each hidden layer's activations, applying dropout masks if given."""
        activations = []
        for depth, (weights, biases) in enumerate(self.layers[:-1]):
            hidden = activations[-1] @ weights if depth else inputs.times(weights)
            hidden += biases
            np.maximum(hidden, 0, out=hidden)
            activations.append(hidden * masks[depth] if masks else hidden)
        return activations

    def backward(
        self,
        activations: list[np.ndarray],
        labels: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Backpropagate the cross-entropy loss through each class block, then each hidden layer in reverse order.

        Yields (depth, columns, pre-activation gradients). Those weights are not read again and may be updated at once.
        """
        class_blocks, (label_blocks, label_columns) = self.class_blocks, np.divmod(
            labels, self.block_classes
        )
        softmax_blocks = []
        max_logit = -np.inf
        sum_exp = 0
        upstream_grads = 0
        for columns in class_blocks:
            softmax_blocks.append(self._block_logits(activations[-1], columns))
            max_logit = np.maximum(
                max_logit, softmax_blocks[-1].max(axis=1, keepdims=True)
            )
        for block in softmax_blocks:
            block -= max_logit
            sum_exp = sum_exp + np.exp(block, out=block).sum(axis=1, keepdims=True)
        for i, (columns, grads) in enumerate(
            zip(class_blocks, softmax_blocks, strict=True)
        ):
            grads *= 1 / sum_exp
            [rows] = (label_blocks == i).nonzero()
            grads[rows, label_columns[rows]] -= 1
            upstream_grads = upstream_grads + grads @ self._output_block(columns)[0].T
            yield len(activations), columns, grads
        for depth in reversed(range(len(activations))):
            grads = (
                upstream_grads
                * (activations[depth] > 0)
                * (masks[depth] if masks else 1)
            )
            upstream_grads = grads @ self.layers[depth][0].T if depth else None
            yield depth, slice(None), grads

    def scores(
        self,
        inputs: Inputs,
        labels: np.ndarray,
        is_candidate: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> "Scores":
        """Score rows over all classes, or only candidates. `is_candidate` maps class indices to a per-row mask."""
        last_hidden = self.forward(inputs)[-1]

        def iter_blocks() -> Iterator[LogitBlock]:
            for columns, classes, source_columns in self._blocks_with_copies:
                logits = self._block_logits(last_hidden, columns)
                logits = (
                    logits
                    if source_columns is None
                    else logits.take(source_columns, axis=1)
                )
                yield classes, (
                    np.where(is_candidate(classes), logits, -np.inf)
                    if is_candidate
                    else logits
                )

        should_cache = (
            len(self._blocks_with_copies) == 1
            or len(labels) * self.sizes[-1] <= _MAX_CACHED_LOGITS
        )
        return Scores(list(iter_blocks()).copy if should_cache else iter_blocks, labels)

    def tiles(self, n_rows: int) -> list[slice]:
        """Return row slices small enough for `scores` to compute logits only once. Zero rows give one empty tile."""
        size = max(_TILE_LOGITS // self.sizes[-1], _MIN_TILE_ROWS)
        return [slice(start, start + size) for start in range(0, max(n_rows, 1), size)]

    def outputs(
        self, inputs: Inputs, labels: np.ndarray, *names: str
    ) -> list[np.ndarray]:
        """Compute the named `Scores` properties over all classes, one tile of rows at a time."""
        tile_scores = (
            self.scores(inputs.take(rows), labels[rows])
            for rows in self.tiles(len(labels))
        )
        with short_buffers():
            tile_outputs = [
                [getattr(scores, name) for name in names] for scores in tile_scores
            ]
        return [np.concatenate(parts) for parts in zip(*tile_outputs, strict=True)]

    def _output_block(self, columns: slice) -> Layer:
        if self.output_blocks:
            return self.output_blocks[columns.start // self.block_classes]
        weights, biases = self.layers[-1]
        return weights[:, columns], biases[columns]

    def _block_logits(self, last_hidden: np.ndarray, columns: slice) -> np.ndarray:
        weights, biases = self._output_block(columns)
        logits = last_hidden @ weights
        logits += biases
        return logits

    @cached_property
    def _blocks_with_copies(self) -> list[tuple[slice, np.ndarray, np.ndarray | None]]:
        """Blocks where classes with identical weights reuse the first one's logit, so they tie regardless of BLAS."""
        first_seen: dict[bytes, int] = {}
        columns = np.vstack(self.layers[-1]).T
        canonical = np.array(
            [
                first_seen.setdefault(column.tobytes(), i)
                for i, column in enumerate(columns)
            ]
        )
        blocks = []
        for block in self.class_blocks:
            classes = np.flatnonzero(
                (block.start <= canonical) & (canonical < block.stop)
            )
            source_columns = (
                None
                if len(first_seen) == len(canonical)
                else canonical[classes] - block.start
            )
            blocks += [(block, classes, source_columns)] if len(classes) else []
        return blocks


def count_parameters(sizes: Sequence[int]) -> int:
    """Count the weights and biases of a network with the given layer sizes."""
    return sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes))


def unflatten_layers(sizes: Sequence[int], flat: np.ndarray) -> list[np.ndarray]:
    """Split the last axis into one matrix view per layer, with the biases in each matrix's last row."""
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    parts = zip(np.split(flat, ends[:-1], axis=-1), pairwise(sizes), strict=True)
    return [
        part.reshape(*flat.shape[:-1], n_in + 1, n_out) for part, (n_in, n_out) in parts
    ]


class Scores:
    """Predictions and metrics computed lazily from logits and labels. Ties go to the lowest class index.

    `get_blocks` is called on each pass over the logits. A logit of -inf marks a class that is not a candidate.
    """

    def __init__(
        self, get_blocks: Callable[[], Iterable[LogitBlock]], labels: np.ndarray
    ):
        self._blocks = get_blocks
        self.labels = labels
        self._rows = np.arange(len(labels))

    def best(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top `k` classes and logits. Logits are padded with -inf if there are too few candidates."""
        top_classes, top_logits = [], []
        for classes, logits in self._blocks():
            remaining = logits.copy()
            for _ in range(k):
                max_columns = remaining.argmax(axis=1)
                top_classes.append(classes[max_columns])
                top_logits.append(remaining[self._rows, max_columns])
                remaining[self._rows, max_columns] = -np.inf
        classes = np.array(top_classes)
        logits = np.array(top_logits)
        order = np.lexsort((classes, -logits), axis=0)[:k]
        return classes[order, self._rows].T, logits[order, self._rows].T

    def probability_of(self, logits: np.ndarray) -> np.ndarray:
        """Convert the given logits of each row to softmax probabilities."""
        return np.exp(logits - self._shift) / self._total_odds[:, None]

    @cached_property
    def predicted(self) -> np.ndarray:
        """The index of the highest-scoring class."""
        return self.best(1)[0][:, 0]

    @cached_property
    def logit(self) -> np.ndarray:
        """The predicted class's logit."""
        return self._peaks[0]

    @cached_property
    def label_logit(self) -> np.ndarray:
        """The label's logit, or -inf if the label is not a known class."""
        return self._peaks[1]

    @cached_property
    def probability(self) -> np.ndarray:
        """The predicted class's probability."""
        return 1 / self._total_odds

    @cached_property
    def label_probability(self) -> np.ndarray:
        """The label's probability."""
        return self.probability_of(self.label_logit[:, None])[:, 0]

    @cached_property
    def loss(self) -> np.ndarray:
        """The cross-entropy loss, which stays finite even if the label's probability underflows."""
        return self.logit - self.label_logit + np.log(self._total_odds)

    @cached_property
    def n_higher(self) -> np.ndarray:
        """The number of classes that score higher than the label."""
        return self._rivals[0]

    @cached_property
    def n_tied(self) -> np.ndarray:
        """The number of classes tied with the label, including the label itself."""
        return self._rivals[1]

    @cached_property
    def label_rank(self) -> np.ndarray:
        """The label's one-based rank."""
        return self.n_higher + self._rivals[2] + 1

    @cached_property
    def _peaks(self) -> np.ndarray:
        def get_max_and_label_logits(
            classes: np.ndarray, logits: np.ndarray
        ) -> list[np.ndarray]:
            idx = classes.searchsorted(self.labels).clip(max=len(classes) - 1)
            return [
                logits.max(axis=1),
                np.where(classes[idx] == self.labels, logits[self._rows, idx], -np.inf),
            ]

        return np.max(
            [get_max_and_label_logits(*block) for block in self._blocks()], axis=0
        )

    @cached_property
    def _shift(self) -> np.ndarray:
        return np.where(self.logit == -np.inf, 0, self.logit)[:, None]

    @cached_property
    def _total_odds(self) -> np.ndarray:
        """The softmax denominator, which is at least 1 because logits are shifted by their maximum."""
        shifted = (logits - self._shift for _, logits in self._blocks())
        return np.maximum(
            sum(np.exp(block, out=block).sum(axis=1) for block in shifted), 1
        )

    @cached_property
    def _rivals(self) -> np.ndarray:
        def count_higher_and_tied(
            classes: np.ndarray, logits: np.ndarray
        ) -> np.ndarray:
            is_higher = logits > self.label_logit[:, None]
            is_tied = logits == self.label_logit[:, None]
            n_tied_before = np.zeros(len(logits), np.int32)
            count_dtype = np.min_scalar_type(len(classes))
            n_higher, n_tied = (
                mask.view(np.uint8).sum(axis=1, dtype=count_dtype)
                for mask in (is_higher, is_tied)
            )
            rows = np.flatnonzero(
                (n_tied > 0) & (classes[is_tied.argmax(axis=1)] < self.labels)
            )
            n_tied_before[rows] = (
                is_tied[rows] & (classes < self.labels[rows, None])
            ).sum(axis=1)
            return np.array([n_higher, n_tied, n_tied_before], np.int32)

        return sum(count_higher_and_tied(*block) for block in self._blocks())
