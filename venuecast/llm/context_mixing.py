"""A bitwise context-mixing predictor, based on Mahoney, "Adaptive Weighing of Context Models" (2005).

A token is encoded as its bytes plus a trailing space. Each byte is predicted, bit by bit, from the preceding bytes of
its token; a token's first byte is predicted from the previous token. Every context counts how often each bit was
0 and 1. A logistic mixer combines the predictions of six context orders, and an adaptive map refines the result.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuecast.llm.chunks import get_bytes_and_offsets

WHOLE_TOKEN = 1 << 31
# The context orders in bytes. The alphabet bounds the number of short contexts; the long ones grow with the corpus.
SHORT_ORDERS = (1, 2)
LONG_ORDERS = (3, 4, 6, WHOLE_TOKEN)

_N_ORDERS = len(SHORT_ORDERS) + len(LONG_ORDERS)
_TAIL_BYTES, _TAIL_SHIFT = 6, 16
_SPACE_PADDED_TAIL = int.from_bytes(b" " * _TAIL_BYTES)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES_PER_BATCH = 1024
_BYTES_PER_UPDATE = 256
_MIN_TURNS = 1 << 18
_LEVELS_PER_DOUBLING = 5
_N_GATES = 10
_N_CONFIDENCES = 2 * (255 // _LEVELS_PER_DOUBLING + 1)
_MAX_LOGIT = 16
_PRIOR_COUNT = 0.1
_ADAGRAD_INITIAL_ACCUMULATOR = 0.1
_MIXER_RATE, _MAP_RATE = 0.02, 0.05

# Indexed by byte and bit position (most significant first): the bit value, and the tree node for the preceding bits.
_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_NODES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)
# Multipliers that pack a quantized count into a bit state: the low byte counts zeros and the high byte counts ones.
_LEVEL_MULTIPLIERS = (1 << 8 * _BITS).astype(np.uint16)
_TARGETS = _BITS.astype(float)
_SIGNS = (1 - 2 * _BITS).astype(np.float32)
_GATE_ONE_HOT = np.eye(_N_GATES)
_MIDDLE_KNOTS = _NODES * (2 * _MAX_LOGIT + 2) + _MAX_LOGIT


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte each, on a logarithmic scale that is exact up to 8."""
    return np.minimum(np.rint(_LEVELS_PER_DOUBLING * np.log2(1 + counts)), 255).astype(
        np.uint8
    )


def _hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    return ((hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER) >> 32).view(
        np.int64
    ) % n_partitions


class Codes(NamedTuple):
    """Target bytes and their full contexts, packed into two integers per event.

    From high to low bits, `tails` holds the six preceding bytes (most recent first, space-padded past the token start),
    the gate and the target byte. `stems` holds the token's earlier bytes, or their 63-bit hash if there are over seven.
    """

    tails: np.ndarray
    stems: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """The bytes to predict."""
        return self.tails & 255

    @property
    def gates(self) -> np.ndarray:
        """The index of the mixer weight set: one for token boundaries, and one per position within a token."""
        return self.tails >> 8 & 255

    def take(self, selection: np.ndarray | slice) -> "Codes":
        """Return the selected events."""
        return Codes(*(field[selection] for field in self))

    def contexts(self, order: int) -> np.ndarray:
        """Return each event's context ID. Whole-token IDs are only comparable within this set of events."""
        if order != WHOLE_TOKEN:
            return (self.tails.view(np.uint64) >> 64 - 8 * order).view(np.int64)
        tail_ids, stem_ids = (
            np.unique(field, return_inverse=True)[1]
            for field in (self.tails >> 8, self.stems)
        )
        return tail_ids * len(stem_ids) + stem_ids

    def keys(self, order: int) -> np.ndarray:
        """Pack each context ID and target byte into one integer key."""
        return self.contexts(order) << 8 | self.symbols

    def shards(self, n_shards: int) -> np.ndarray:
        """Hash-partition by the shortest long context, so that events sharing any long context are co-located."""
        return _hash_partition(self.contexts(LONG_ORDERS[0]), n_shards)

    def distinct(self) -> tuple["Codes", np.ndarray]:
        """Return the distinct events in deterministic order, and each original event's index among them."""
        keys, inverse = np.unique(self.keys(WHOLE_TOKEN), return_inverse=True)
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return self.take(unique_indices), inverse


def compute_bit_states(
    keys: np.ndarray,
    frequencies: np.ndarray,
    selection: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Return the context's quantized counts of zeros (low byte) and ones (high byte) per selected key and bit."""
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, frequencies)
    inverse = inverse[selection]
    # Most long contexts are followed by only one distinct byte, so its count alone determines the bit states.
    states = _LEVEL_MULTIPLIERS.take(keys & 255, axis=0)
    states *= quantize_counts(counts).astype(np.uint16).repeat(8).reshape(-1, 8)
    contexts = (np.diff(keys >> 8, prepend=-1) != 0).cumsum()
    n_symbols = np.bincount(contexts)
    is_shared = (n_symbols > 1) & (
        np.bincount(contexts.take(inverse), minlength=len(n_symbols)) > 0
    )
    shared_indices = np.flatnonzero(is_shared.take(contexts))
    states[shared_indices] = _compute_tree_states(
        keys.take(shared_indices), counts.take(shared_indices)
    )
    return states.take(inverse, axis=0)


def _compute_tree_states(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute bit states for distinct, ascending keys by aggregating counts from the lowest bit to the highest."""
    states = np.empty((8, len(keys)), np.uint16)
    nodes = np.arange(len(keys))
    for bit in reversed(range(8)):
        levels = quantize_counts(counts).astype(np.int64) << 8 * (keys & 1)
        is_first = np.diff(keys >> 1, prepend=-1) != 0
        parents = is_first.cumsum() - 1
        keys = keys[is_first] >> 1
        counts = np.bincount(parents, counts)
        nodes = parents.take(nodes)
        states[bit] = np.bincount(parents, levels).astype(np.uint16).take(nodes)
    return np.ascontiguousarray(states.T)


def compute_long_order_states(
    codes: Codes, frequencies: np.ndarray, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Compute bit states for each long order. `codes` and `frequencies` must cover all counted events in the shard."""
    return np.array(
        [
            compute_bit_states(codes.keys(order), frequencies, selection)
            for order in LONG_ORDERS
        ]
    )


class Events(NamedTuple):
    """Bytes to predict: `symbols[i]` follows the first `depths[i]` bytes of the token at index `tokens[i]`."""

    tokens: np.ndarray
    depths: np.ndarray
    symbols: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Events":
        """Return the selected events."""
        return Events(*(field[selection] for field in self))

    def parts(self, size: int) -> Iterator[tuple[slice, "Events"]]:
        """Yield (slice, batch) pairs with up to `size` events per batch."""
        for start in range(0, len(self.tokens), size):
            yield slice(start, start + size), self.take(slice(start, start + size))


class TokenBytes:
    """Concatenated token bytes, with rolling-hash prefix sums for hashing any substring in constant time."""

    def __init__(self, tokens: pa.Array):
        self._data, self._bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(tokens.cast(pa.string()), "", " ")
        )
        self.lengths = np.diff(self._bounds)
        # Reuse one buffer for the powers and their inverses, as each takes eight times the memory of the token bytes.
        powers = np.full(len(self._data), _HASH_MULTIPLIER, np.uint64)
        self._sums = np.zeros(len(self._data) + 1, np.uint64)
        np.multiply(
            powers.cumprod(out=powers), self._data + np.uint16(1), out=self._sums[1:]
        )
        self._sums.cumsum(out=self._sums)
        powers.fill(pow(_HASH_MULTIPLIER, -1, 1 << 64))
        self._inverses = powers.cumprod(out=powers)
        # Sliding window of the eight bytes before each position; the most recent byte is the most significant.
        padded = np.append(np.zeros(8, np.uint8), self._data)
        self._before = np.ndarray(len(self._data) + 1, "<u8", padded, strides=1)

    def buckets(self, n_buckets: int) -> np.ndarray:
        """Assign each token to a hash bucket."""
        return _hash_partition(
            np.diff(self._sums.take(self._bounds))
            * self._inverses.take(self._bounds[:-1]),
            n_buckets,
        )

    def inner(self) -> Events:
        """Return an event for every byte after the first in each token."""
        tokens = np.repeat(np.arange(len(self.lengths)), self.lengths - 1)
        positions = np.arange(len(tokens)) + tokens + 1
        return Events(tokens, positions - self._bounds[tokens], self._data[positions])

    def following(self, tokens: np.ndarray, first_bytes: np.ndarray) -> Events:
        """Return an event for the first byte that follows each of the given tokens."""
        return Events(tokens, self.lengths[tokens], first_bytes)

    def codes(self, events: Events) -> Codes:
        """Encode events with their contexts so that they no longer reference the token buffer."""
        starts = self._bounds[events.tokens]
        stem_lengths = np.maximum(events.depths - _TAIL_BYTES, 0)
        pad_mask = (1 << 8 * np.maximum(_TAIL_BYTES - events.depths, 0)) - 1
        tails = (self._before[starts + events.depths] >> _TAIL_SHIFT).view(
            np.int64
        ) & ~pad_mask | _SPACE_PADDED_TAIL & pad_mask
        gates = np.where(
            events.depths == self.lengths[events.tokens],
            0,
            np.minimum(events.depths, _N_GATES - 1),
        )

        n_bits = (8 * np.minimum(stem_lengths, 7)).astype(np.uint64)
        packed = self._before[starts + stem_lengths] >> 8 >> 56 - n_bits | 1 << n_bits
        hashed = (
            self._sums.take(starts + stem_lengths) - self._sums.take(starts)
        ) * self._inverses.take(starts) | 1 << 63
        stems = np.where(stem_lengths <= 7, packed, hashed).view(np.int64)
        return Codes(tails << _TAIL_SHIFT | gates << 8 | events.symbols, stems)


class _AdaGradWeights:
    """A weight table trained online with a decaying learning rate per weight (AdaGrad)."""

    def __init__(self, size: int, start: float, learning_rate: float):
        self.values = np.full(size, start, np.float32)
        self.squares = np.zeros(size)
        self._rate = learning_rate

    def update(self, indices: np.ndarray, sample_gradients: np.ndarray) -> None:
        gradient = np.bincount(indices.ravel(), sample_gradients.ravel())
        nonzero_indices = (gradient != 0).nonzero()[0]
        self.step(nonzero_indices, gradient.take(nonzero_indices))

    def step(self, indices: np.ndarray | slice, gradient: np.ndarray) -> None:
        self.squares[indices] = sum_squares = (
            self.squares[indices] + gradient * gradient
        )
        self.values[indices] += (
            self._rate * gradient / np.sqrt(sum_squares + _ADAGRAD_INITIAL_ACCUMULATOR)
        )


class Predictor:
    """Gated logistic mixing of the orders' predictions, followed by an adaptive probability map.

    An order's weight is the sum of two terms: one gated by position within the token and byte, and one by context
    confidence. The map corrects the mixed logit by interpolating within a row selected by the preceding bits.
    """

    def __init__(self, rows: np.ndarray, states: np.ndarray):
        """`states` holds a row of nodes per observed short context; `rows` maps (order, context) to that row."""
        self._rows, self._states = rows, states
        self._orders = np.arange(_N_ORDERS)[:, None, None]
        self._by_place = _AdaGradWeights(
            _N_ORDERS * _N_GATES * 8, 1 / _N_ORDERS, _MIXER_RATE
        )
        self._by_evidence = _AdaGradWeights(_N_ORDERS * _N_CONFIDENCES, 0, _MIXER_RATE)
        self._map = _AdaGradWeights(256 * (2 * _MAX_LOGIT + 2), 0, _MAP_RATE)

        counts = np.rint(2 ** (np.arange(256) / _LEVELS_PER_DOUBLING) - 1)
        ones, zeros = np.divmod(np.arange(1 << 16), 256)
        self._logits = np.log(
            (counts[ones] + _PRIOR_COUNT) / (counts[zeros] + _PRIOR_COUNT)
        ).astype(np.float32)
        self._evidence = (
            2 * (np.maximum(ones, zeros) // _LEVELS_PER_DOUBLING) + (ones * zeros == 0)
        ).astype(np.uint8)
        decremented = quantize_counts(np.maximum(counts - 1, 0)).astype(np.int64)
        self._without = np.array(
            [256 * ones + decremented[zeros], 256 * decremented[ones] + zeros],
            np.uint16,
        )

    @classmethod
    def of_counts(cls, keys: np.ndarray, frequencies: np.ndarray) -> "Predictor":
        """Build an untrained predictor from the frequencies of the `Codes.keys` for the longest short order."""
        rows = np.zeros((len(SHORT_ORDERS), 1 << 8 * SHORT_ORDERS[-1]), np.int64)
        tables = [np.zeros((1, 256), np.uint16)]
        for row, order in zip(rows, SHORT_ORDERS, strict=True):
            contexts, inverse = np.unique(
                keys >> 8 * (1 + SHORT_ORDERS[-1] - order), return_inverse=True
            )
            row[contexts] = sum(map(len, tables)) + np.arange(len(contexts))
            counts = np.bincount(
                inverse << 8 | keys & 255, frequencies, 256 * len(contexts)
            ).reshape(-1, 256)
            levels = np.zeros((len(contexts), 512), np.uint8)
            while (width := counts.shape[1]) > 1:
                levels[:, width : 2 * width], counts = (
                    quantize_counts(counts),
                    counts[:, ::2] + counts[:, 1::2],
                )
            tables.append(levels.view("<u2"))
        return cls(rows, np.concatenate(tables))

    def to_bytes(self) -> bytes:
        """Serialize the short-context counts and the weights as a NumPy archive."""
        buffer = io.BytesIO()
        weights = {name: table.values for name, table in self._weights().items()}
        np.savez(buffer, rows=self._rows, states=self._states, **weights)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Predictor":
        """Deserialize the output of `to_bytes` into a predictor that produces identical scores."""
        archive = np.load(io.BytesIO(content))
        predictor = cls(archive["rows"], archive["states"])
        for name, table in predictor._weights().items():
            table.values = archive[name]
        return predictor

    def learn(
        self, codes: Codes, states: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train a new mixer and map online, returning the weights and their scaled sums of squared gradients.

        Events are weighted by frequency. Frequent events are split into several samples, shuffled with a fixed seed,
        so that no single update dominates. Each event is predicted from leave-one-out counts;
        otherwise target leakage would make the longest context always appear correct.
        """
        learner = Predictor(self._rows, self._states)
        count_per_sample = max(frequencies.sum() / max(len(frequencies), _MIN_TURNS), 1)
        n_samples = np.ceil(frequencies / count_per_sample).astype(np.int64)
        sample_weights = (frequencies / n_samples / count_per_sample).astype(np.float32)
        sample_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(frequencies)), n_samples)
        )
        symbols = codes.symbols.astype(np.uint8)
        gates = codes.gates.astype(np.uint8)
        loo_states = np.empty((_N_ORDERS, len(frequencies), 8), np.uint16)
        for batch_slice, batch, batch_states in self._all_states(codes, states):
            loo_states[:, batch_slice] = self._without.take(
                _BITS.take(batch.symbols, axis=0) << 16 | batch_states
            )
        for start in range(0, len(sample_indices), _BYTES_PER_UPDATE):
            batch = sample_indices[start : start + _BYTES_PER_UPDATE]
            learner._predict(
                symbols.take(batch),
                gates.take(batch),
                loo_states.take(batch, axis=1),
                sample_weights.take(batch),
            )
        values, sum_squares = np.hstack(
            [(table.values, table.squares) for table in learner._weights().values()]
        )
        return values, sum_squares * count_per_sample

    def set_weights(self, indices: np.ndarray, values: np.ndarray) -> None:
        """Set the weights at the given indices, using the flattened layout returned by `learn`."""
        for table in self._weights().values():
            in_range = (indices >= 0) & (indices < len(table.values))
            table.values[indices[in_range]] = values[in_range]
            indices = indices - len(table.values)

    def bits(self, codes: Codes, states: np.ndarray) -> np.ndarray:
        """Return each event's log loss in bits, given its long-order states. Read-only, so order does not matter."""
        losses = np.zeros(len(codes.tails))
        for batch_slice, batch, batch_states in self._all_states(codes, states):
            negative_margins = self._predict(
                batch.symbols, batch.gates, batch_states
            ) * _SIGNS.take(batch.symbols, axis=0)
            losses[batch_slice] = np.log1p(np.exp(negative_margins)).astype(
                float
            ) @ np.ones(8)
        return losses / np.log(2)

    def _weights(self) -> dict[str, _AdaGradWeights]:
        return {
            "by_place": self._by_place,
            "by_evidence": self._by_evidence,
            "map": self._map,
        }

    def _all_states(
        self, codes: Codes, states: np.ndarray
    ) -> Iterator[tuple[slice, Codes, np.ndarray]]:
        """Yield (slice, batch, states) tuples, with the short-order states before the long-order states."""
        for start in range(0, len(codes.tails), _BYTES_PER_BATCH):
            batch_slice = slice(start, start + _BYTES_PER_BATCH)
            batch = codes.take(batch_slice)
            rows = [
                row.take(batch.contexts(order))
                for row, order in zip(self._rows, SHORT_ORDERS, strict=True)
            ]
            indices = (256 * np.array(rows))[:, :, None].repeat(
                8, axis=2
            ) + _NODES.take(batch.symbols, axis=0)
            yield batch_slice, batch, np.concatenate(
                [self._states.take(indices), states[:, batch_slice]]
            )

    def _predict(
        self,
        symbols: np.ndarray,
        gates: np.ndarray,
        states: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> np.ndarray:
        states = states.astype(np.int64)
        input_logits = self._logits.take(states)
        confidence_bins = self._evidence.take(states).astype(np.int64)
        confidence_bins += self._orders * _N_CONFIDENCES
        weights = self._by_place.values.reshape(-1, _N_GATES, 8).take(gates, axis=1)
        weights += self._by_evidence.values.take(confidence_bins)
        mixed_logits = np.einsum("oeb,oeb->eb", weights, input_logits).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )

        floor_logits = np.floor(mixed_logits)
        knots = _MIDDLE_KNOTS.take(symbols, axis=0) + floor_logits.astype(np.int64)
        fractions = mixed_logits - floor_logits
        knots = np.array([knots, knots + 1])
        interpolation_weights = np.array([1 - fractions, fractions])
        lower, upper = self._map.values.take(knots) * interpolation_weights
        refined_logits = mixed_logits + (lower + upper)

        if sample_weights is not None:
            errors = _TARGETS.take(symbols, axis=0) - (
                1 / (1 + np.exp(-np.array([mixed_logits, refined_logits])))
            ).astype(float)
            errors *= sample_weights.astype(float).repeat(8).reshape(-1, 8)
            sample_gradients = input_logits.astype(float)
            sample_gradients *= errors[0]
            self._by_place.step(
                slice(None),
                (_GATE_ONE_HOT.take(gates, axis=0).T @ sample_gradients).ravel(),
            )
            self._by_evidence.update(confidence_bins, sample_gradients)
            self._map.update(knots, errors[1] * interpolation_weights)
        return refined_logits
