"""Aggregate token-to-next-byte transition counts across a corpus.

Most transitions in a batch of text are distinct, so emitting one Spark row each costs several times more than
extracting them. They are shuffled as arrays instead, with one row per batch and token hash bucket. Each token appears
once per batch, regardless of its frequency.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from venuecast.core.staging import Sized
from venuecast.llm.chunks import split_batches, balanced_slices
from venuecast.llm.context_mixing import TokenBytes

_BUCKETS_PER_PARTITION = 4
_BUCKET_BYTES = 16 << 20
_HASH_BATCH_BYTES = 1 << 18
_TRANSITIONS_SCHEMA = "bucket long, tokens array<string>, n_steps array<short>, bytes array<short>, times array<int>"


class Transitions(NamedTuple):
    """Transition counts over distinct `tokens`: `first_bytes[i]` followed `tokens[owners[i]]` `times[i]` times."""

    tokens: pa.Array
    owners: np.ndarray
    first_bytes: np.ndarray
    times: np.ndarray


TransitionExtractor = Callable[[Iterable[pa.RecordBatch]], Iterable[Transitions]]


def count_transitions(df: DataFrame, extractor: TransitionExtractor) -> DataFrame:
    """Return each `token` with its `count` and `followers`: up to 256 distinct next bytes and their counts."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        transitions, offsets = _merge_transitions(bucket)
        followers = pa.StructArray.from_arrays(
            [transitions.first_bytes, transitions.times], ["byte", "n"]
        )
        counts = np.add.reduceat(transitions.times, offsets[:-1])
        followers = pa.ListArray.from_arrays(offsets, followers)
        return pa.table(
            {"token": transitions.tokens, "count": counts, "followers": followers}
        )

    schema = "token string, count long, followers array<struct<byte: long, n: long>>"
    return _group_by_bucket(df, extractor, _estimate_bucket_count(df)).applyInArrow(
        aggregate_bucket, schema
    )


def get_distinct_transitions(
    df: DataFrame, extractor: TransitionExtractor, token_counts: Sized
) -> DataFrame:
    """Return each `token` with its distinct next `bytes` and its `count` from `token_counts`, or null if absent."""
    n_buckets = max(_estimate_bucket_count(df), token_counts.n_bytes // _BUCKET_BYTES)

    def partition_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token"):
            order, buckets, offsets = _sort_by_bucket(batch["token"], n_buckets)
            columns = {
                name: pa.ListArray.from_arrays(offsets, batch[name].take(order))
                for name in ("token", "count")
            }
            yield pa.record_batch({"bucket": buckets, **columns})

    def join_counts(bucket: pa.Table, count_table: pa.Table) -> pa.Table:
        transitions, offsets = _merge_transitions(bucket)
        counts = _flatten_lists(count_table["count"]).take(
            pc.index_in(
                transitions.tokens, value_set=_flatten_lists(count_table["token"])
            )
        )
        first_bytes = pa.ListArray.from_arrays(
            offsets, transitions.first_bytes.astype(np.int16)
        )
        return pa.table(
            {"token": transitions.tokens, "count": counts, "bytes": first_bytes}
        )

    counts_df = token_counts.rows.mapInArrow(
        partition_counts, "bucket long, token array<string>, count array<long>"
    )
    cogrouped = _group_by_bucket(df, extractor, n_buckets).cogroup(
        counts_df.groupBy("bucket")
    )
    return cogrouped.applyInArrow(
        join_counts, "token string, count long, bytes array<short>"
    )


def _estimate_bucket_count(df: DataFrame) -> int:
    """Choose a bucket count so each bucket holds a fraction of one partition's transitions, at any corpus size."""
    return _BUCKETS_PER_PARTITION * max(df.rdd.getNumPartitions(), 1)


def _group_by_bucket(
    df: DataFrame, extractor: TransitionExtractor, n_buckets: int
) -> GroupedData:
    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for transitions in extractor(batches):
            if len(transitions.tokens):
                yield _partition_transitions(transitions, n_buckets)

    return df.mapInArrow(partition_batches, _TRANSITIONS_SCHEMA).groupBy("bucket")


def _partition_transitions(transitions: Transitions, n_buckets: int) -> pa.RecordBatch:
    order, buckets, offsets = _sort_by_bucket(transitions.tokens, n_buckets)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    token_indices = inverse_order.take(transitions.owners)
    by_token = token_indices.argsort()
    n_transitions = np.bincount(token_indices)
    transition_offsets = np.append(0, n_transitions.cumsum())[offsets]
    return pa.record_batch(
        {
            "bucket": buckets,
            "tokens": pa.ListArray.from_arrays(offsets, transitions.tokens.take(order)),
            "n_steps": pa.ListArray.from_arrays(
                offsets, n_transitions.astype(np.int16)
            ),
            "bytes": pa.ListArray.from_arrays(
                transition_offsets,
                transitions.first_bytes.astype(np.int16).take(by_token),
            ),
            "times": pa.ListArray.from_arrays(
                transition_offsets, transitions.times.astype(np.int32).take(by_token)
            ),
        }
    )


def _sort_by_bucket(
    tokens: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort tokens by bucket, the non-empty buckets, and their offsets in the sorted order."""
    slices = balanced_slices(pc.binary_length(tokens).to_numpy(), _HASH_BATCH_BYTES)
    buckets = np.concatenate(
        [TokenBytes(tokens[token_slice]).buckets(n_buckets) for token_slice in slices]
    )
    order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)
    return order, nonempty_buckets, np.append(0, sizes[nonempty_buckets].cumsum())


def _merge_transitions(bucket: pa.Table) -> tuple[Transitions, np.ndarray]:
    """Sum a bucket's duplicate transitions and return them grouped by token, along with each token's offsets."""
    tokens = _flatten_lists(bucket["tokens"]).dictionary_encode()
    n_transitions, first_bytes, counts = (
        _flatten_lists(bucket[name]).to_numpy()
        for name in ("n_steps", "bytes", "times")
    )
    token_indices = np.repeat(tokens.indices.to_numpy().astype(np.int64), n_transitions)
    keys, inverse = np.unique(token_indices << 8 | first_bytes, return_inverse=True)
    transitions = Transitions(
        tokens.dictionary,
        keys >> 8,
        keys & 255,
        np.bincount(inverse, counts).astype(np.int64),
    )
    return transitions, np.append(0, np.bincount(transitions.owners).cumsum())


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()
