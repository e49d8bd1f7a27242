"""Compare top-k search with brute-force scoring in exact integer arithmetic."""

import math
import operator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import sort_rows, run_sql
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from venuecast.core.staging import create_local_df
from venuecast.llm import queries, queries_sql, top_k

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, corpus, k):
    for query_id, query in query_rows:
        candidates = (row for row in corpus if row[0] != query_id)
        scored = sorted(
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        )


def reference_nearest_neighbors(input_dir):
    corpus = {
        (row["vec_id"], tuple(math.floor(256 * x) for x in row["embedding"]))
        for row in pq.read_table(f"{input_dir}/embeddings.parquet").to_pylist()
        if row["vec_id"] is not None and row["embedding"] is not None
        if all(x is not None and abs(x) < 1e7 for x in row["embedding"])
    }
    return sort_rows(
        brute_force_top_k([row for row in corpus if row[0] % 50 == 0], corpus, 5)
    )


def test_query_matches_brute_force_without_join(spark, small):
    neighbors_df = queries.nearest_embeddings(spark, small)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(neighbors_df) == reference_nearest_neighbors(small)
    assert_same_rows(neighbors_df, run_sql(queries_sql.NEAREST_EMBEDDINGS, small))
    assert "Join" not in get_physical_plan(neighbors_df)


def test_query_matches_reference_on_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf],
        [3e38, 1.0],
        [2e7, 0.0],
    ]
    valid_vectors = [
        [0.5, -0.001],
        [],
        [0.0, 0.0],
        [1.0],
        [0.5, -0.001],
        [-1.0, 2.0, 3.0],
        [8e6, -8e6],
    ]
    vectors = [*invalid_vectors, *valid_vectors, [9.0, 9.0], [1.0, 1.0], [1.0, 1.0]]
    ids = [*range(-350, 350, 50), None, 1, 1]
    columns = {
        "vec_id": ids,
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "vector": ids,
        "score": ids,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = reference_nearest_neighbors(tmp_path)
    assert (
        collect_sorted_tuples(queries.nearest_embeddings(spark, str(tmp_path)))
        == expected
    )
    assert len(expected) == 5 * len(valid_vectors)


@pytest.mark.parametrize(
    ("spread", "k"), [(1, 7), (200, 3), (500_000_000, 1), (3, 400)]
)
def test_handles_ties_and_duplicates_across_blocks(spark, spread, k):
    vectors = np.random.default_rng(k).integers(-spread, spread + 1, (300, 21))
    vectors[::3] = vectors[0]
    corpus = list(enumerate(vectors.tolist()))
    query_rows = corpus[::5]
    input_dfs = (create_local_df(spark, rows, SCHEMA) for rows in (query_rows, corpus))
    neighbors_df = top_k.top_k_inner_products(*input_dfs, k, block_components=21 * 50)
    assert collect_sorted_tuples(neighbors_df) == sort_rows(
        brute_force_top_k(query_rows, corpus, k)
    )


def test_bound_pruning_skips_most_components():
    vectors = np.random.default_rng(0).normal(0, 32, (8000, 64)).astype(np.int64)
    block = top_k.ColumnarBlock(np.arange(len(vectors)), vectors)
    for query_id in range(10):
        assert (
            block.search(vectors[query_id], query_id, 5)[1].tolist()
            == sorted(vectors @ vectors[query_id])[-2:-7:-1]
        )
    assert block.n_components_read < 0.5 * 10 * vectors.size


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    single_row_df = create_local_df(spark, [(0, [1])], SCHEMA)
    for query_df, corpus_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k.top_k_inner_products(query_df, corpus_df, 5).collect() == []
