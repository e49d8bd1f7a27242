"""Hamming distance similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
`max_distance` - m + 1. Two fingerprints within `max_distance` then differ by no more than the threshold in at least
one partition, and a threshold of -1 skips its partition (Qin et al., "GPH: Similarity Search in Hamming Space",
ICDE 2018). Thresholds are chosen per fingerprint, so one in a skewed bucket probes other partitions instead.
Cardinality estimates affect only the cost of the search, never its results.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from venuecast.core.lookup import lookup
from venuecast.core.staging import cache_per_worker, stage
from venuecast.llm.chunks import balanced_slices
from venuecast.operators.components import spanning_edges
from venuecast.session import PAIR_BLOCK_ROWS, get_size_limit

N_BITS = 64

# Candidate counts are estimated from exact histograms of slices of at most this many bits.
_SLICE_BITS = 16
# Shuffling one row costs about as much as verifying this many candidates.
_ROW_COST = 100
_ROWS_PER_BATCH = 1 << 19


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and deduplicated on `fingerprint`. Each task reduces its verified pairs to
    a spanning forest instead of emitting every pair in a group.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {N_BITS - 1}, not {max_distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    plan = SearchPlan.fit(fingerprints, max_distance)
    get_plan = cache_per_worker(fingerprints.sparkSession, lambda: plan)

    def index_and_probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_plan().entries(_fingerprints_as_uint64(batch))

    entries = fingerprints.mapInArrow(
        index_and_probe, "bucket long, is_probe boolean, fingerprint long"
    )
    tiles = (
        _assign_tiles(entries)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
    )
    return tiles.mapInArrow(partial(_verify, max_distance), "a long, b long")


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and their value distributions. The size of the plan does not depend on the data.

    `shells[p][s][v, d]` is the fraction of fingerprints whose slice s of partition p is exactly d bits from v.
    """

    partitions: list[list[int]]
    shells: list[list[np.ndarray]]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "SearchPlan":
        """Fit a plan on all fingerprints by computing bit correlations, then a histogram for each slice."""
        n_fingerprints = fingerprints.count()
        widths = choose_partition_widths(n_fingerprints, max_distance)
        partitions = group_correlated_bits(
            _compute_bit_correlations(fingerprints, n_fingerprints), widths
        )
        histograms = iter(
            _compute_histograms(
                fingerprints,
                [bit_slice for bits in partitions for bit_slice in _slice_bits(bits)],
            )
        )
        distributions = [
            [
                _distance_distributions(
                    next(histograms) / max(n_fingerprints, 1),
                    len(bit_slice),
                    max_distance,
                )
                for bit_slice in _slice_bits(bits)
            ]
            for bits in partitions
        ]
        return cls(partitions, distributions, n_fingerprints, max_distance)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by partition and fingerprint."""
        costs = [
            _ROW_COST * _hamming_ball_sizes(len(bits), self.max_distance)
            + self._candidates(values, partition)
            for partition, bits in enumerate(self.partitions)
        ]
        return allocate_thresholds(np.array(costs))[0]

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per partition and fingerprint, plus a probe for every bucket within its threshold."""
        for bits, thresholds in zip(
            self.partitions, self.thresholds(values), strict=True
        ):
            buckets = values & np.uint64(_bit_mask(bits))
            yield _entries(buckets, False, values)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks = [
                    _bit_mask(flipped)
                    for n in range(threshold + 1)
                    for flipped in combinations(bits, n)
                ]
                probe_indices = np.flatnonzero(thresholds == threshold)
                for batch_slice in balanced_slices(
                    np.full(len(probe_indices), len(flip_masks)), _ROWS_PER_BATCH
                ):
                    probe_buckets = buckets[
                        probe_indices[batch_slice], None
                    ] ^ np.array(flip_masks, np.uint64)
                    yield _entries(
                        probe_buckets.ravel(),
                        True,
                        np.repeat(values[probe_indices[batch_slice]], len(flip_masks)),
                    )

    def _candidates(self, values: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the number of fingerprints within each threshold, assuming the slices are independent."""
        distance_probs = np.zeros((len(values), self.max_distance + 1))
        distance_probs[:, 0] = 1
        for bits, distributions in zip(
            _slice_bits(self.partitions[partition]), self.shells[partition], strict=True
        ):
            slice_probs = distributions[_extract_bits(values, bits)]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in range(slice_probs.shape[1])
                ],
                1,
            )
        return self.n_fingerprints * distance_probs.cumsum(axis=1)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cheapest full-recall thresholds and their cost, given `costs[partition, query, threshold]`.

    Threshold t uses t + 1 of the max_distance + 1 units that must be allocated; skipping a partition uses none and
    is free. The dynamic programme tracks the minimum cost for each number of units allocated to the partitions so far.
    """
    n_partitions, n_queries, n_units = costs.shape
    costs = np.pad(costs, [(0, 0), (0, 0), (1, 0)])
    min_costs = np.where(
        np.arange(n_units + 1) == 0, 0.0, np.full((n_queries, 1), np.inf)
    )
    best_units = np.zeros(costs.shape, np.int64)
    for partition in range(n_partitions):
        for units in range(n_units, -1, -1):
            totals = costs[partition, :, : units + 1] + min_costs[:, units::-1]
            best_units[partition, :, units], min_costs[:, units] = totals.argmin(
                axis=1
            ), totals.min(axis=1)

    thresholds = np.zeros((n_partitions, n_queries), np.int64)
    remaining_units = np.full(n_queries, n_units)
    for partition in reversed(range(n_partitions)):
        thresholds[partition] = (
            best_units[partition, np.arange(n_queries), remaining_units] - 1
        )
        remaining_units -= thresholds[partition] + 1
    return thresholds, min_costs[:, n_units]


def choose_partition_widths(n_fingerprints: int, max_distance: int) -> list[int]:
    """Choose the cheapest widths for uniformly distributed fingerprints. Larger inputs get wider partitions."""

    def estimate_cost(widths: Sequence[int]) -> float:
        costs = [
            [
                _hamming_ball_sizes(width, max_distance)
                * (_ROW_COST + n_fingerprints / 2**width)
            ]
            for width in widths
        ]
        return _ROW_COST * len(widths) + allocate_thresholds(np.array(costs))[1][0]

    return min(
        ([(N_BITS + i) // n for i in range(n)] for n in range(1, max_distance + 2)),
        key=estimate_cost,
    )


def group_correlated_bits(
    correlations: np.ndarray, widths: Sequence[int]
) -> list[list[int]]:
    """Seed each partition with the most correlated unassigned bit, then greedily add those most correlated with its bits.

    This concentrates skew in a few partitions, which the affected fingerprints can skip.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(N_BITS))
    unassigned, partitions = list(range(N_BITS)), []
    for width in widths:
        bits: list[int] = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def _compute_bit_correlations(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = (
                _fingerprints_as_uint64(batch)[:, None]
                >> np.arange(N_BITS, dtype=np.uint64)
                & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield _to_sparse_counts(cooccurrences)

    joint_probs = _sum_cell_counts(
        fingerprints.mapInArrow(count_pairs, "cell long, n long"), (N_BITS, N_BITS)
    ) / max(n_fingerprints, 1)
    means = joint_probs.diagonal()
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return (joint_probs - np.outer(means, means)) / np.outer(std_devs, std_devs)


def _compute_histograms(
    fingerprints: DataFrame, slices: Sequence[Sequence[int]]
) -> np.ndarray:
    shape = (len(slices), 1 << _SLICE_BITS)

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for histogram, bits in zip(counts, slices, strict=True):
                np.add.at(
                    histogram, _extract_bits(_fingerprints_as_uint64(batch), bits), 1
                )
        yield _to_sparse_counts(counts)

    return _sum_cell_counts(
        fingerprints.mapInArrow(count_values, "cell long, n long"), shape
    )


def _to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts.ravel()[cells].astype(np.int64)})


def _sum_cell_counts(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    totals = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _distance_distributions(
    value_probs: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    distributions = np.zeros((len(values), max_distance + 1), np.float32)
    distributions[:, 0] = value_probs[values]
    for bit in range(width):
        distributions[:, 1:] += distributions[values ^ (1 << bit), :-1]
    return distributions


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign one tile per bucket, salting skewed buckets into a grid that covers each probe/index pair exactly once."""
    tile_size = max(get_size_limit(entries.sparkSession, PAIR_BLOCK_ROWS) // 2, 1)
    is_probe = col("is_probe")
    grids = entries.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile_size).alias("n_rows"),
        ceil(count_if(is_probe) / tile_size).alias("n_columns"),
    )
    skewed_buckets = stage(grids.where("n_rows > 1 OR n_columns > 1"))
    n_rows, n_columns = (coalesce(name, lit(1)) for name in ("n_rows", "n_columns"))
    row, column = (pmod(xxhash64("fingerprint"), n) for n in (n_rows, n_columns))
    cells = when(
        is_probe, sequence(column, n_rows * n_columns - 1, n_columns)
    ).otherwise(sequence(row * n_columns, (row + 1) * n_columns - 1))
    return (
        lookup(entries, skewed_buckets, ["bucket"], row_id="fingerprint")
        .where(n_rows * n_columns > 0)
        .withColumn("cell", explode(cells))
        .select(xxhash64("bucket", "cell").alias("tile"), "is_probe", "fingerprint")
    )


def _verify(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        values = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        _, tile_starts, tile_indices = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_inverse=True
        )
        n_candidates = np.bincount(tile_indices[~is_probe], minlength=len(tile_starts))[
            tile_indices[is_probe]
        ]
        candidate_starts = tile_starts[tile_indices[is_probe]]
        probes = values[is_probe]
        for batch_slice in balanced_slices(n_candidates, _ROWS_PER_BATCH):
            sizes = n_candidates[batch_slice]
            a = np.repeat(probes[batch_slice], sizes)
            b = values[
                np.arange(len(a))
                + np.repeat(
                    candidate_starts[batch_slice] - (sizes.cumsum() - sizes), sizes
                )
            ]
            # Each pair is found from both endpoints, so keep only one direction.
            is_match = (a < b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                [*spanning_edges(a[is_match], b[is_match])], ["a", "b"]
            )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from pending


def _entries(buckets: np.ndarray, is_probe: bool, values: np.ndarray) -> pa.RecordBatch:
    columns = [
        buckets.view(np.int64),
        np.full(len(values), is_probe),
        values.view(np.int64),
    ]
    return pa.record_batch(columns, ["bucket", "is_probe", "fingerprint"])


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _slice_bits(bits: Sequence[int]) -> list[Sequence[int]]:
    return [
        bits[start : start + _SLICE_BITS] for start in range(0, len(bits), _SLICE_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(max_distance + 1)]
    )
