"""Test that operators with a shuffle return the same results when shuffle outputs are lost mid-job."""

import pytest

from tests.support import assert_same_rows
from tests.test_lost_executors import lost_shuffles
from venuecast.llm import queries

__all__ = ["lost_shuffles"]


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_classes,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.packed_pieces,
    ],
    ids=lambda query: query.__name__,
)
def test_query_recovers_from_lost_shuffle_outputs(spark, tiny, request, query):
    expected = query(spark, tiny).toArrow()
    lost_outputs = request.getfixturevalue("lost_shuffles")
    assert_same_rows(query(spark, tiny), expected)
    assert lost_outputs
