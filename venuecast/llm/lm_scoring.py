"""Document scoring with a context-mixing language model and an add-one smoothed unigram baseline.

Text is lowercased (A-Z only), split on ASCII whitespace and terminated with an empty end-of-text token.
The model's contexts look back at most one token, so the corpus is first aggregated into (token, next byte) transition
counts. All bit counts can be derived exactly from that table, and each token's spelling is scored only once.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from venuecast.core.lookup import lookup
from venuecast.core.staging import Sized, measure_size, cache_per_worker
from venuecast.llm.chunks import (
    SPACE,
    Chunks,
    split_batches,
    balanced_slices,
    get_bytes_and_offsets,
)
from venuecast.llm.context_mixing import Predictor
from venuecast.llm.context_table import SHARD_EVENTS, ContextTable, get_parent_indices
from venuecast.llm.documents import (
    build_broadcast_filter,
    materialize_parquet,
    sanitize_text,
)
from venuecast.llm.step_counts import (
    Transitions,
    count_transitions,
    get_distinct_transitions,
)
from venuecast.sources import files

_SCORED_TRANSITION_BYTES = 10
_TRANSITIONS_PER_BATCH = 1 << 20
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_bytes long, bits double, n_known long, log_counts double, "
    "rare array<struct<token: string, byte: short>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. The predictor and the most frequent tokens' costs are cached per worker; the rest stays in tables."""

    predictor: Callable[[], Predictor]
    contexts: ContextTable
    common_tokens: Callable[[], pa.RecordBatch]
    rare_tokens: Sized
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        train_mixer: bool = True,
        shard_events: int = SHARD_EVENTS,
    ) -> "LanguageModel":
        """Fit the model on the full text of every row, including duplicates.

        The counts, mixer and adaptive map all use every token; without `train_mixer`, orders are weighted equally.
        The result is independent of input partitioning. With empty input, the model gives every bit probability 0.5.
        """
        spark = docs.sparkSession
        tokens = materialize_parquet(
            count_transitions(
                docs.select(sanitize_text().alias("text")), _iter_text_transitions
            ),
            "tokens",
        )
        n_distinct, n_tokens = tokens.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        contexts = ContextTable.count(tokens, shard_events)
        predictor = contexts.untrained_predictor()
        if train_mixer:
            contexts.train(predictor)
        get_predictor = cache_per_worker(spark, lambda: predictor)

        row_bytes = octet_length("token") + _SCORED_TRANSITION_BYTES * size("followers")
        is_common = build_broadcast_filter(tokens, "count", row_bytes)
        next_bytes = sort_array(col("followers.byte").cast("array<short>"))
        transitions = tokens.where(is_common).select(
            "token", "count", next_bytes.alias("bytes")
        )
        common_tokens = _to_record_batch(
            contexts.price(transitions, get_predictor).toArrow()
        )
        rare_tokens = measure_size(tokens.where(~is_common).select("token", "count"))
        return cls(
            get_predictor,
            contexts,
            cache_per_worker(spark, lambda: common_tokens),
            rare_tokens,
            n_tokens,
            n_distinct,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model atomically to a new folder."""

        def write_model(staging_dir: str) -> None:
            buffer = io.BytesIO()
            pq.write_table(pa.table(self.common_tokens()), buffer)
            files.write_bytes(
                spark, f"{staging_dir}/common_tokens.parquet", buffer.getvalue()
            )
            files.write_bytes(
                spark, f"{staging_dir}/predictor.npz", self.predictor().to_bytes()
            )
            sizes = {
                "n_tokens": self.n_tokens,
                "n_distinct": self.n_distinct,
                "n_shards": self.contexts.n_shards,
            }
            files.write_json(spark, f"{staging_dir}/sizes.json", sizes)
            self.contexts.rows.write.parquet(f"{staging_dir}/contexts")
            self.rare_tokens.rows.write.parquet(f"{staging_dir}/rare_tokens")

        files.publish_atomically(spark, folder, write_model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by `save`. It produces the same scores as the original."""
        predictor = Predictor.from_bytes(
            files.read_bytes(spark, f"{folder}/predictor.npz")
        )
        common_tokens = _to_record_batch(
            pq.read_table(
                pa.BufferReader(
                    files.read_bytes(spark, f"{folder}/common_tokens.parquet")
                )
            )
        )
        rare_tokens = measure_size(
            spark.read.parquet(files.literal(f"{folder}/rare_tokens"))
        )
        sizes = files.read_json(spark, f"{folder}/sizes.json")
        contexts = ContextTable(
            spark.read.parquet(files.literal(f"{folder}/contexts")),
            sizes.pop("n_shards"),
        )
        return cls(
            cache_per_worker(spark, lambda: predictor),
            contexts,
            cache_per_worker(spark, lambda: common_tokens),
            rare_tokens,
            **sizes,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score`, `n_bytes` and `bits_per_byte` for each row.

        `score` is the model's log10 probability of the tokens, and `base_score` is the unigram baseline's. `n_known`
        counts tokens seen in training. `n_bytes` counts predicted bytes: each token plus a trailing space. Null or
        empty text is a single end-of-text token, and long text is not truncated. Duplicate rows and null ids each get
        a result, and empty input gives empty output. Text is never shuffled; only rare tokens and transitions are,
        to join with their counts.
        """
        get_common_tokens = self.common_tokens
        partial_scores = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        ).mapInArrow(
            lambda batches: (
                _score_block(get_common_tokens(), block)
                for block in split_batches(batches)
            ),
            _PARTIAL_SCORES_SCHEMA,
        )
        # Materialize so that a task retry cannot assign different row ids.
        partial_scores = materialize_parquet(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_transitions = partial_scores.select("row", inline("rare"))
        distinct_transitions = get_distinct_transitions(
            partial_scores.select("rare"), _iter_rare_transitions, self.rare_tokens
        )
        scored_transitions = self.contexts.price(distinct_transitions, self.predictor)
        scored_transitions = scored_transitions.select(
            "token", "count", inline(arrays_zip("bytes", "bits"))
        )
        transition_costs = measure_size(
            materialize_parquet(
                scored_transitions.withColumnRenamed("bytes", "byte"), "prices"
            )
        )
        rare_scores = (
            lookup(
                rare_transitions, transition_costs, ["token", "byte"], "inner", "row"
            )
            .groupBy("row")
            .agg(
                count("count").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("log_rare_counts"),
                F.sum("bits").alias("rare_bits"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("log_rare_counts")
        bits = col("bits") + zeroifnull("rare_bits")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            (bits * -math.log10(2)).alias("score"),
            "n_bytes",
            (bits / col("n_bytes")).alias("bits_per_byte"),
        )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _tokenize(texts: pa.Array) -> Chunks:
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting produces the empty end-of-text token from a trailing space or from an empty text.
    texts = pc.binary_join_element_wise(
        texts, pc.if_else(pc.equal(texts, ""), "", " "), ""
    )
    texts = pc.ascii_split_whitespace(texts)
    return Chunks.of(texts.flatten(), texts.offsets.to_numpy())


def _find_distinct_transitions(
    tokens: Chunks,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (token, first byte of next token) pairs, returning token indices, next bytes and inverse indices."""
    data, offsets = get_bytes_and_offsets(tokens.distinct)
    first_bytes = np.where(
        np.diff(offsets) > 0, np.append(data, np.uint8(SPACE))[offsets[:-1]], SPACE
    )
    # Every text ends with an end-of-text token, so the first token of a text always follows one.
    transition_keys = np.roll(tokens.codes, 1) * np.int64(256)
    transition_keys += first_bytes.take(tokens.codes)
    inverse, transition_keys = pd.factorize(
        transition_keys, size_hint=2 * len(first_bytes)
    )
    return transition_keys >> 8, transition_keys & 255, inverse


def _iter_text_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[Transitions]:
    for block in split_batches(batches):
        tokens = _tokenize(block["text"])
        token_indices, next_bytes, inverse = _find_distinct_transitions(tokens)
        yield Transitions(
            tokens.distinct, token_indices, next_bytes, np.bincount(inverse)
        )


def _iter_rare_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[Transitions]:
    for batch in batches:
        for batch_slice in balanced_slices(
            batch["rare"].value_lengths().to_numpy(), _TRANSITIONS_PER_BATCH
        ):
            tokens, next_bytes = batch["rare"][batch_slice].flatten().flatten()
            tokens = tokens.dictionary_encode()
            transition_keys = (
                tokens.indices.to_numpy() * np.int64(256) + next_bytes.to_numpy()
            )
            transition_keys, counts = np.unique(transition_keys, return_counts=True)
            yield Transitions(
                tokens.dictionary, transition_keys >> 8, transition_keys & 255, counts
            )


def _score_block(
    common_tokens: pa.RecordBatch, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Sum each document's transition costs found in `common_tokens`, and list unmatched transitions in `rare`."""
    tokens = _tokenize(block["text"])
    common_indices = (
        pc.index_in(tokens.distinct, value_set=common_tokens["token"])
        .fill_null(len(common_tokens))
        .to_numpy()
        .astype(np.int64)
    )
    counts = np.append(common_tokens["count"].to_numpy(), 0).take(common_indices)

    token_indices, next_bytes, inverse = _find_distinct_transitions(tokens)
    common_keys = (
        get_parent_indices(common_tokens["bytes"]) << 8
        | common_tokens["bytes"].flatten().to_numpy()
    )
    query_keys = common_indices.take(token_indices) << 8 | next_bytes
    # Search in ascending key order for cache locality.
    positions = np.empty_like(query_keys)
    sort_order = query_keys.argsort()
    positions[sort_order] = common_keys.searchsorted(query_keys.take(sort_order))
    is_rare = np.append(common_keys, -1).take(positions) != query_keys
    bits = np.where(
        is_rare,
        0,
        np.append(common_tokens["bits"].flatten().to_numpy(), 0).take(positions),
    )

    transitions = tokens._replace(codes=inverse)
    rare_transitions = inverse[is_rare.take(inverse)]
    rare_transitions = [
        tokens.distinct.take(token_indices[rare_transitions]),
        next_bytes[rare_transitions].astype(np.int16),
    ]
    rare_transitions = pa.StructArray.from_arrays(rare_transitions, ["token", "byte"])
    n_tokens = np.diff(tokens.bounds).astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": n_tokens,
            "n_bytes": tokens.sums(pc.binary_length(tokens.distinct).to_numpy())
            + n_tokens,
            "bits": transitions.sums(bits),
            "n_known": tokens.sums(counts > 0),
            "log_counts": tokens.sums(np.log10(counts + 1)),
            "rare": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(transitions.sums(is_rare))), rare_transitions
            ),
        }
    )
