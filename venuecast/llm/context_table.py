"""Language model context counts, stored in a hash-sharded Spark table whose shard count scales with the data.

Events are shuffled to the shard that holds their counts, so no worker loads more than one shard. They are batched
into compressed columnar packets, because one Spark row per byte would cost more than the prediction itself.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    size,
)

from venuecast.core.staging import cache_per_worker
from venuecast.llm.chunks import split_batches
from venuecast.llm.context_mixing import (
    SHORT_ORDERS,
    Codes,
    Events,
    Predictor,
    TokenBytes,
    compute_long_order_states,
)
from venuecast.llm.documents import materialize_parquet

SHARD_EVENTS = 400_000

_TOKEN_BLOCK_BYTES = 1 << 18
_EVENTS_PER_BATCH = 1 << 19
_PACKET_EVENTS = 1 << 13
_BUNDLE_BITS = 15
# Each token has one cost slot per possible next byte, followed by one for its spelling (its own bytes).
_COST_BITS, _SPELLING = 9, 256
_PACKET_DDL = "shard long, packet binary"
_PACKET_SCHEMA = pa.schema({"shard": pa.int64(), "packet": pa.binary()})


@dataclass(frozen=True)
class ContextTable:
    """Counts of each (context, next byte) pair, stored as packets of `Codes` and counts keyed by `shard`."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def count(
        cls, tokens: DataFrame, shard_events: int = SHARD_EVENTS
    ) -> "ContextTable":
        """Count contexts in a materialized `token`, `count`, `followers` table, one shard per `shard_events` events."""
        n_shards = _count_events(tokens, "followers") // shard_events + 1

        def emit_event_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "token", _TOKEN_BLOCK_BYTES):
                next_bytes, transition_counts = (
                    field.to_numpy() for field in block["followers"].flatten().flatten()
                )
                token_counts = block["count"].to_numpy()
                yield from _partition_events(
                    block["token"],
                    get_parent_indices(block["followers"]),
                    next_bytes,
                    token_counts,
                    transition_counts,
                    n_shards,
                )

        def sum_counts(packets: pa.Table) -> pa.Table:
            tails, stems, counts = _decode_packets(packets, 3)
            codes, inverse = Codes(tails, stems).distinct()
            return pa.table(
                _encode_packets(
                    codes.shards(n_shards),
                    *codes,
                    np.bincount(inverse, counts).astype(np.int64),
                )
            )

        context_counts = (
            tokens.mapInArrow(emit_event_packets, _PACKET_DDL)
            .groupBy("shard")
            .applyInArrow(sum_counts, _PACKET_DDL)
        )
        return cls(materialize_parquet(context_counts, "contexts"), n_shards)

    def untrained_predictor(self) -> Predictor:
        """Build an untrained predictor from the short-context counts, whose number is bounded by the alphabet size."""

        def count_short_contexts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "packet", _EVENTS_PER_BATCH):
                tails, stems, counts = _decode_packets(block, 3)
                keys, inverse = np.unique(
                    Codes(tails, stems).keys(SHORT_ORDERS[-1]), return_inverse=True
                )
                yield pa.record_batch(
                    {"key": keys, "n": np.bincount(inverse, counts).astype(np.int64)}
                )

        totals = (
            self.rows.mapInArrow(count_short_contexts, "key long, n long")
            .groupBy("key")
            .agg(F.sum("n"))
            .toArrow()
        )
        return Predictor.of_counts(*(column.to_numpy() for column in totals.columns))

    def train(self, predictor: Predictor) -> None:
        """Train the mixer and the adaptive map on all counted events.

        Each shard trains its own copy in a task. Each weight is then averaged across the copies, weighted by its
        evidence, so a shard that never used a weight does not bias it toward its initial value.
        """
        get_predictor = cache_per_worker(self.rows.sparkSession, lambda: predictor)

        def train_shard(packets: pa.Table) -> pa.Table:
            tails, stems, counts = _decode_packets(packets, 3)
            codes, inverse = Codes(tails, stems).distinct()
            counts = np.bincount(inverse, counts)
            weights, evidence = get_predictor().learn(
                codes, compute_long_order_states(codes, counts), counts
            )
            cells = np.flatnonzero(evidence)
            return pa.table(
                {"cell": cells, "value": weights[cells], "evidence": evidence[cells]}
            )

        shard_weights = self.rows.groupBy("shard").applyInArrow(
            train_shard, "cell long, value double, evidence double"
        )
        avg_weights = (
            shard_weights.groupBy("cell")
            .agg(expr("sum(value * evidence) / sum(evidence)"))
            .toArrow()
        )
        predictor.set_weights(*(column.to_numpy() for column in avg_weights.columns))

    def price(
        self, transitions: DataFrame, get_predictor: Callable[[], Predictor]
    ) -> DataFrame:
        """Add `bits` to `token`, `count`, `bytes` rows: the cost of each next byte plus the token's spelling cost."""
        # Materialize so that a task retry cannot assign different row ids.
        transitions = materialize_parquet(
            transitions.withColumn("id", monotonically_increasing_id()), "steps"
        )
        # When scoring far more events than were counted, replicate each shard and split its events across tasks.
        n_partitions = self.n_shards * (
            _count_events(transitions, "bytes") // (2 * SHARD_EVENTS * self.n_shards)
            + 1
        )
        replica_ids = explode(
            sequence("shard", lit(n_partitions - 1), lit(self.n_shards))
        )

        def emit_query_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "token", _TOKEN_BLOCK_BYTES):
                token_indices = get_parent_indices(block["bytes"])
                next_bytes = block["bytes"].flatten().to_numpy()
                base_slots = block["id"].to_numpy() << _COST_BITS
                yield from _partition_events(
                    block["token"],
                    token_indices,
                    next_bytes,
                    base_slots + _SPELLING,
                    base_slots[token_indices] + next_bytes,
                    n_partitions,
                )

        def score_shard(queries: pa.Table, counts: pa.Table) -> pa.Table:
            if not len(queries):
                return _PACKET_SCHEMA.empty_table()
            queries = _decode_packets(queries, 3)
            counts = _decode_packets(counts, 3)
            codes, inverse = Codes(*np.hstack([counts[:2], queries[:2]])).distinct()
            count_inverse, query_inverse = np.split(inverse, [counts.shape[1]])
            is_queried = np.bincount(query_inverse) > 0
            queried_indices = np.flatnonzero(is_queried)
            query_inverse = is_queried.cumsum().take(query_inverse) - 1
            states = compute_long_order_states(
                codes,
                np.bincount(count_inverse, counts[2], len(codes.tails)),
                queried_indices,
            )
            bits = (
                get_predictor()
                .bits(codes.take(queried_indices), states)
                .astype(np.float32)
            )
            return pa.table(
                _encode_packets(
                    queries[2] >> _COST_BITS + _BUNDLE_BITS,
                    queries[2],
                    bits.view(np.int32)[query_inverse],
                )
            )

        def sum_costs(rows: pa.Table, packets: pa.Table) -> pa.Table:
            rows, (slots, bits) = rows.sort_by("id"), _decode_packets(packets, 2)
            bits = bits.astype(np.int32).view(np.float32)
            next_bytes = rows["bytes"].combine_chunks()
            # Row ids within a bundle are consecutive.
            slots -= rows["id"][0].as_py() << _COST_BITS
            token_indices = get_parent_indices(next_bytes)
            is_transition = slots & _SPELLING == 0
            costs = np.bincount(
                slots >> _COST_BITS, np.where(is_transition, 0, bits), len(rows)
            )[token_indices]
            slot_order = (
                token_indices << _COST_BITS | next_bytes.flatten().to_numpy()
            ).argsort()
            costs[slot_order] += bits[is_transition][slots[is_transition].argsort()]
            costs = pa.ListArray.from_arrays(next_bytes.offsets, costs)
            return rows.select(["token", "count", "bytes"]).append_column("bits", costs)

        counts_by_shard = self.rows.select(
            replica_ids.alias("shard"), "packet"
        ).groupBy("shard")
        cost_packets = (
            transitions.mapInArrow(emit_query_packets, _PACKET_DDL)
            .groupBy("shard")
            .cogroup(counts_by_shard)
            .applyInArrow(score_shard, _PACKET_DDL)
        )
        bundles = transitions.withColumn(
            "bundle", shiftright("id", _BUNDLE_BITS)
        ).groupBy("bundle")
        schema = "token string, count long, bytes array<short>, bits array<double>"
        return bundles.cogroup(cost_packets.groupBy("shard")).applyInArrow(
            sum_costs, schema
        )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def _count_events(tokens: DataFrame, next_bytes_col: str) -> int:
    return (
        tokens.agg(F.sum(octet_length("token") + size(next_bytes_col))).first()[0] or 0
    )


def _partition_events(
    tokens: pa.Array,
    token_indices: np.ndarray,
    next_bytes: np.ndarray,
    token_payloads: np.ndarray,
    transition_payloads: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield sharded packets of within-token and transition events, each with its token's or transition's payload."""
    token_bytes = TokenBytes(tokens)
    inner_events = token_bytes.inner()
    payloads = np.append(token_payloads[inner_events.tokens], transition_payloads)
    events = Events(
        *map(
            np.concatenate,
            zip(
                inner_events,
                token_bytes.following(token_indices, next_bytes),
                strict=True,
            ),
        )
    )
    for batch_slice, batch_events in events.parts(_EVENTS_PER_BATCH):
        codes = token_bytes.codes(batch_events)
        yield _encode_packets(codes.shards(n_shards), *codes, payloads[batch_slice])


def _encode_packets(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode integer columns as per-shard packets, sorted and split into byte planes to improve compression."""
    order = columns[0].argsort()
    order = order[
        shards.astype(np.min_scalar_type(shards.max(initial=0)))[order].argsort(
            kind="stable"
        )
    ]
    shards, table = shards[order], np.array(columns, "<i8").take(order, axis=1)
    planes = table.view(np.uint8).reshape(len(columns), -1, 8).swapaxes(1, 2)
    codec = pa.Codec("zstd")
    starts = np.union1d(
        np.flatnonzero(np.diff(shards)) + 1, np.arange(0, len(shards), _PACKET_EVENTS)
    )
    uncompressed = (
        planes[:, :, start:stop].copy().tobytes()
        for start, stop in pairwise([*starts.tolist(), len(shards)])
    )
    packets = [
        len(content).to_bytes(4) + codec.compress(content, asbytes=True)
        for content in uncompressed
    ]
    return pa.record_batch([shards[starts], packets], schema=_PACKET_SCHEMA)


def _decode_packets(packets: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    planes = [np.zeros((n_columns, 8, 0), np.uint8)]
    for packet in packets["packet"].to_pylist():
        content = codec.decompress(packet[4:], int.from_bytes(packet[:4]), asbytes=True)
        planes.append(np.frombuffer(content, np.uint8).reshape(n_columns, 8, -1))
    planes = np.concatenate(planes, axis=2)
    table = np.empty((n_columns, planes.shape[2], 8), np.uint8)
    for plane in range(8):
        table[:, :, plane] = planes[:, plane]
    return table.view("<i8")[:, :, 0]
