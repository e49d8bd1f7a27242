"""Connected components by hooking and contraction, in a number of steps logarithmic in the longest path."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import Sized, materialize, stage
from venuecast.session import SINGLE_TASK_ROWS, get_size_limit


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    Each iteration hooks every node onto its smallest neighbour, contracts each resulting tree to its root, and
    keeps the edges between different trees. Once few enough edges remain, they are resolved in a single task.
    """
    remaining = _deduplicate_edges(edges)
    resolved = remaining.rows.toDF("node", "root").limit(0)
    while remaining.n_rows > get_size_limit(edges.sparkSession, SINGLE_TASK_ROWS):
        parents = remaining.rows.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        roots = _compress_paths(stage(parents))
        resolved = materialize(_merge_roots(resolved, roots))
        root_lookups = [
            Lookup(roots.renamed(node=endpoint, root=f"root_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        contracted = {
            endpoint: coalesce(f"root_{endpoint}", endpoint) for endpoint in ("a", "b")
        }
        remaining = _deduplicate_edges(
            join_lookups(remaining.rows, root_lookups).withColumns(contracted)
        )
    if not remaining.n_rows:
        return resolved
    return _merge_roots(
        resolved,
        stage(
            remaining.rows.coalesce(1).mapInArrow(
                _resolve_roots_locally, "node long, root long"
            )
        ),
    )


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges in memory to a minimal set that links each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _merge_roots(resolved: DataFrame, roots: Sized) -> DataFrame:
    return _jump_pointers(resolved, roots).drop("moved").union(roots.rows)


def _resolve_roots_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    yield pa.record_batch(
        [*spanning_edges(edges["a"].to_numpy(), edges["b"].to_numpy())],
        ["node", "root"],
    )


def _deduplicate_edges(edges: DataFrame) -> Sized:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stage(ordered.where(col("a") != col("b")).distinct())


def _compress_paths(pointers: Sized) -> Sized:
    """Apply pointer jumping until convergence. Each iteration halves the length of every path."""
    while True:
        updated = stage(_jump_pointers(pointers.rows, pointers))
        if updated.rows.where("moved").isEmpty():
            return pointers
        pointers = updated.select("node", "root")


def _jump_pointers(pointers: DataFrame, parents: Sized) -> DataFrame:
    joined = lookup(
        pointers, parents.renamed(node="root", root="next"), ["root"], row_id="node"
    )
    return joined.select(
        "node", coalesce("next", "root").alias("root"), isnotnull("next").alias("moved")
    )
