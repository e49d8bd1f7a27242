"""Exact top-k inner product search, using branch-and-bound over vectors in a columnar layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from venuecast.core.ordering import top_k_per_group
from venuecast.core.staging import add_optimizer_barrier, materialize_with_metrics
from venuecast.session import get_shuffle_partitions

BLOCK_COMPONENTS = 1 << 20

_DIMENSIONS_PER_STEP = 8
_MAX_STEPS = 16
# Below this squared norm, every inner product and partial sum fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
# Tolerance relative to the product of the two norms; well above a bound's rounding error.
_BOUND_MARGIN = 1e-12


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x), or null if it is null, non-finite or overflows 64 bits."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x * scale) < 2.0**63, floor(x * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` corpus rows, excluding its own id: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller id. A row is dropped if its id, its
    vector or a component is null, or if its squared norm would overflow a score. Shorter vectors are zero-padded,
    duplicate rows are removed, and queries with the same id are ranked together. If either input is empty, the
    result is empty.

    Both inputs are hash-partitioned into blocks of about `block_components` values, and each pair of query and corpus
    blocks is processed in one task. Neither side is broadcast, and each pair emits at most `k` rows per query.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = corpus.sparkSession
    metric_exprs = {"n": count("*"), "width": F.max(size("vector"))}
    queries, query_metrics = materialize_with_metrics(
        _filter_valid_vectors(queries), **metric_exprs
    )
    corpus, corpus_metrics = materialize_with_metrics(
        _filter_valid_vectors(corpus), **metric_exprs
    )
    rows_per_block = max(
        block_components
        // max(query_metrics["width"] or 1, corpus_metrics["width"] or 1),
        1,
    )
    n_query_blocks = query_metrics["n"] // rows_per_block + 1
    n_corpus_blocks = corpus_metrics["n"] // rows_per_block + 1
    n_query_blocks = max(
        n_query_blocks, spark.sparkContext.defaultParallelism // n_corpus_blocks
    )

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        hashed_df = df.withColumn(
            block_col, pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
        )
        return hashed_df.withColumn(
            other_col, explode(sequence(lit(0).cast("long"), lit(n_other_blocks - 1)))
        )

    query_blocks_df = assign_blocks(
        queries, "query_block", n_query_blocks, "corpus_block", n_corpus_blocks
    )
    corpus_blocks_df = assign_blocks(
        corpus, "corpus_block", n_corpus_blocks, "query_block", n_query_blocks
    )
    local_top_k_df = (
        query_blocks_df.withColumn("is_query", lit(True))
        .unionByName(corpus_blocks_df.withColumn("is_query", lit(False)))
        .repartition(get_shuffle_partitions(spark), "query_block", "corpus_block")
        .groupBy("query_block", "corpus_block")
        .applyInArrow(
            lambda block: _search_block(k, block),
            "query_id long, vec_id long, score long",
        )
    )
    ranked_df = top_k_per_group(
        local_top_k_df, k, [desc("score"), "vec_id"], ["query_id"]
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ColumnarBlock:
    """A block of candidate vectors with each dimension stored contiguously."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._columns = np.ascontiguousarray(vectors.T)
        self._masses = np.einsum("dn,dn->n", self._columns, self._columns)
        self._longest = np.sqrt(self._masses.max(initial=0))
        self.n_components_read = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, excluding `query_id`.

        Scores are accumulated a few dimensions at a time, starting with the query's largest magnitudes. The remaining
        dimensions add at most the product of the two residual norms (Cauchy-Schwarz). A candidate is pruned if its
        upper bound is below the k-th best known score.
        """
        candidates = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(candidates), np.int64)
        residual_sq_norms = self._masses[candidates]
        query_residual_sq_norm = query @ query
        threshold = -np.inf
        margin = _BOUND_MARGIN * np.sqrt(query_residual_sq_norm) * self._longest
        dimension_order = np.argsort(-np.abs(query))
        step = max(_DIMENSIONS_PER_STEP, len(query) // _MAX_STEPS)
        for start in range(0, np.count_nonzero(query), step):
            dimensions = dimension_order[start : start + step]
            values = np.array(
                [self._columns[dimension].take(candidates) for dimension in dimensions]
            )
            self.n_components_read += values.size
            scores += np.einsum("d,dn->n", query[dimensions], values)
            residual_sq_norms -= np.einsum("dn,dn->n", values, values)
            query_residual_sq_norm -= query[dimensions] @ query[dimensions]
            if len(candidates) > k:
                top_candidates = candidates[np.argpartition(scores, -k)[-k:]]
                threshold = max(
                    threshold, (query @ self._columns[:, top_candidates]).min()
                )
                mask = (
                    scores
                    + np.sqrt(residual_sq_norms * float(query_residual_sq_norm))
                    + margin
                    >= threshold
                )
                candidates, scores, residual_sq_norms = (
                    candidates[mask],
                    scores[mask],
                    residual_sq_norms[mask],
                )
        top_indices = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    typed_df = add_optimizer_barrier(
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    )
    return typed_df.where(
        isnotnull("vec_id") & (sq_norm < _MAX_SQUARED_NORM)
    ).distinct()


def _search_block(k: int, block: pa.Table) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    is_query = block["is_query"].to_numpy()
    lists = block["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()

    search = partial(ColumnarBlock(ids[~is_query], vectors[~is_query]).search, k=k)
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
        vec_ids, scores = search(query, query_id)
        results.append(np.array([np.full(len(vec_ids), query_id), vec_ids, scores]))
    return pa.table([*np.hstack(results)], ["query_id", "vec_id", "score"])
