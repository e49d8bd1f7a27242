"""Per-task NumPy kernels for similarity joins on batches of sparse vectors, stored as feature and weight lists."""

import numpy as np
import pyarrow as pa

# Number of 64-bit words per bitmap. Each vector has one bitmap for all features and one for its heavy features.
BITMAP_WORDS = 4
BITMAPS = [
    f"{kind}_{word}" for kind in ("all", "heavy") for word in range(BITMAP_WORDS)
]

# A pair with cosine similarity 0.78 matches on about 60% of hashes, so it shares a band with probability above 99%.
_BANDS, _HASHES_PER_BAND = 64, 5
_PROBE_BATCH_SIZE = 2_000_000
_FEATURE_BATCH_SIZE = 1_024


class _FlattenedVectors:
    """A batch of sparse vectors as flat arrays, with each entry's vector index (`owners`) and position (`places`)."""

    def __init__(self, vectors: pa.RecordBatch):
        self.lengths = vectors["features"].value_lengths().to_numpy().astype(np.int64)
        self.starts = self.lengths.cumsum() - self.lengths
        self.owners, self.places = _enumerate_runs(self.lengths)
        self.features = vectors["features"].flatten().to_numpy()
        self.weights = vectors["weights"].flatten().to_numpy()

    def nested(self, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(values)).astype(np.int32), values
        )


def summarise(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """L2-normalise the vectors and add the statistics used to bound their similarity.

    A feature's mass is its squared weight, and `rests` holds the suffix sums of the masses. The heavy features
    are the top k by mass, where k maximises k times the k-th largest mass (`heavy_mass`).
    """
    flat = _FlattenedVectors(vectors)
    vector_idx, starts = flat.owners, flat.starts
    weights = (
        flat.weights / np.sqrt(np.add.reduceat(flat.weights**2, starts))[vector_idx]
    )
    masses = weights**2
    prefix_sums = masses.cumsum() - masses

    masses_desc = masses[np.lexsort((-masses, vector_idx))]
    coverage = masses_desc * (flat.places + 1)
    heavy_mass = np.maximum.reduceat(
        masses_desc * (coverage == np.maximum.reduceat(coverage, starts)[vector_idx]),
        starts,
    )
    word_idx = (flat.features >> 6) % BITMAP_WORDS
    bit_masks = np.left_shift(1, flat.features & 63)
    bitmaps = [
        np.bitwise_or.reduceat(bit_masks * (is_included & (word_idx == word)), starts)
        for is_included in (True, masses >= heavy_mass[vector_idx])
        for word in range(BITMAP_WORDS)
    ]
    list_columns = [
        vectors["features"],
        flat.nested(weights),
        flat.nested(1 - (prefix_sums - prefix_sums[starts][vector_idx])),
    ]
    names = ["id", "features", "weights", "rests", "size", "heavy_mass", *BITMAPS]
    return pa.RecordBatch.from_arrays(
        [vectors["id"], *list_columns, flat.lengths, heavy_mass, *bitmaps], names
    )


def band_signatures(vectors: pa.RecordBatch) -> pa.Array:
    """Compute each vector's weighted MinHash band signatures (Moulton and Jiang, 2018).

    Each hash samples one feature in proportion to its mass by taking the minimum of exponential variates divided
    by mass. The variates depend only on the feature, so similar vectors tend to sample the same one.
    """
    flat = _FlattenedVectors(vectors)
    unique_features, feature_idx = np.unique(
        flat.features.view(np.uint64), return_inverse=True
    )
    inverse_masses = (flat.weights**-2).astype(np.float32)
    # Positive floats sort like their bit patterns, so the minimum (wait, feature) pair is the minimum packed uint64.
    packed_keys = np.empty(len(feature_idx), [("feature", "<u4"), ("wait", "<f4")])
    packed_keys["feature"] = flat.features & 0xFFFFFFFF
    signatures = np.tile(np.arange(_BANDS, dtype=np.uint64), (vectors.num_rows, 1))
    for hash_idx in range(_BANDS * _HASHES_PER_BAND):
        uniform = (
            (_splitmix64_finalize(unique_features + np.uint64(hash_idx)) >> 12) + 0.5
        ) / 2.0**52
        packed_keys["wait"] = (-np.log(uniform)).astype(np.float32)[
            feature_idx
        ] * inverse_masses
        min_hashes = (
            np.minimum.reduceat(packed_keys.view("<u8"), flat.starts) & 0xFFFFFFFF
        )
        signatures[:, hash_idx % _BANDS] = (
            _splitmix64_finalize(signatures[:, hash_idx % _BANDS]) ^ min_hashes
        )
    offsets = np.arange(vectors.num_rows + 1, dtype=np.int32) * _BANDS
    return pa.ListArray.from_arrays(offsets, signatures.view(np.int64).ravel())


def dot_products(
    vectors: pa.RecordBatch, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Compute the dot product for each pair of ids by looking up the shorter vector's entries in the longer one."""
    flat = _FlattenedVectors(vectors)
    ids = vectors["id"].to_numpy()
    id_order = ids.argsort()
    left_idx, right_idx = (
        id_order[ids.searchsorted(query_ids, sorter=id_order)]
        for query_ids in (left_ids, right_ids)
    )
    shorter_idx, longer_idx = np.where(
        flat.lengths[left_idx] <= flat.lengths[right_idx],
        (left_idx, right_idx),
        (right_idx, left_idx),
    )

    unique_features, feature_idx = np.unique(flat.features, return_inverse=True)
    entry_keys = flat.owners * len(unique_features) + feature_idx
    key_order = entry_keys.argsort()
    entry_keys = entry_keys[key_order]
    sorted_weights = flat.weights[key_order]

    products = np.empty(len(shorter_idx))
    batch_ids = flat.lengths[shorter_idx].cumsum() // _PROBE_BATCH_SIZE
    for pair_batch in np.split(
        np.arange(len(shorter_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        pair_idx, positions = _enumerate_runs(flat.lengths[shorter_idx[pair_batch]])
        entry_idx = flat.starts[shorter_idx[pair_batch]][pair_idx] + positions
        probe_keys = (
            longer_idx[pair_batch][pair_idx] * len(unique_features)
            + feature_idx[entry_idx]
        )
        match_idx = entry_keys.searchsorted(probe_keys).clip(max=len(entry_keys) - 1)
        products[pair_batch] = np.bincount(
            pair_idx,
            flat.weights[entry_idx]
            * sorted_weights[match_idx]
            * (entry_keys[match_idx] == probe_keys),
        )
    return products


def find_best_match_candidates(
    vectors: pa.Table, threshold: float, tolerance: float
) -> pa.Table:
    """Compare each negative id `a` with each non-negative id `b` and return the possible best matches for each `a`.

    A candidate is above the threshold, within `tolerance` of the maximum, and more similar than any smaller `b`.
    """
    [batch] = vectors.sort_by("id").combine_chunks().to_batches()
    flat = _FlattenedVectors(batch)
    ids = batch["id"].to_numpy()
    n_queries = ids.searchsorted(0)
    shared_features = np.intersect1d(
        flat.features[flat.owners < n_queries], flat.features[flat.owners >= n_queries]
    )
    similarities = np.zeros((n_queries, len(ids) - n_queries))
    for feature_batch in np.split(
        shared_features,
        range(_FEATURE_BATCH_SIZE, len(shared_features), _FEATURE_BATCH_SIZE),
    ):
        dense = np.zeros((len(ids), len(feature_batch)))
        entry_mask = np.isin(flat.features, feature_batch)
        dense[
            flat.owners[entry_mask],
            feature_batch.searchsorted(flat.features[entry_mask]),
        ] = flat.weights[entry_mask]
        similarities += dense[:n_queries] @ dense[n_queries:].T

    running_max = np.maximum.accumulate(similarities, axis=1)
    is_new_max = np.diff(running_max, axis=1, prepend=0) > 0
    a, b = np.nonzero(
        is_new_max
        & (similarities > threshold)
        & (similarities >= running_max[:, -1:] - tolerance)
    )
    return pa.table(
        {
            "a": ids[a],
            "b": ids[n_queries + b],
            "similarity": similarities[a, b].clip(max=1),
        }
    )


def _enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (lengths.cumsum() - lengths)[run_ids]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
