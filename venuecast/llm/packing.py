"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned for the whole corpus at once from a histogram of
piece lengths, which has at most `capacity` entries regardless of the number of documents.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from venuecast.core.lookup import lookup
from venuecast.core.ordering import add_row_numbers
from venuecast.core.staging import (
    materialize,
    measure_size,
    cache_per_worker,
    create_local_df,
)
from venuecast.llm.chunks import (
    ChunkCache,
    split_batches,
    split_at_word_boundaries,
    to_string_list,
)
from venuecast.llm.documents import sanitize_text
from venuecast.llm.token_counts import load_word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BinPattern(NamedTuple):
    """A packing pattern shared by `n_bins` bins. `pieces` maps each piece length to its count per bin."""

    pieces: Counter[int]
    n_bins: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize and split documents into pieces: `doc_id`, `piece`, `start`, `length` and `ids` (little-endian int32).

    Each document is encoded with the `tokenizers` JSON file and terminated with `end_id`, so null or empty text has
    one token. Only documents longer than `capacity` are split, and every piece after the first is full. Duplicate
    rows and null document ids get their own pieces, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer = load_word_tokenizer(docs.sparkSession, tokenizer_file)

    def encode(words: pa.Array) -> pa.Array:
        return pa.array(
            [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in to_string_list(words)
            ],
            _TOKEN_IDS_TYPE,
        )

    get_cache = cache_per_worker(
        docs.sparkSession, lambda: ChunkCache(encode, _TOKEN_IDS_TYPE)
    )

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            words = split_at_word_boundaries(block["text"])
            yield _build_pieces_batch(
                block["doc_id"],
                words.joined(get_cache().lookup(words.distinct), [end_id]),
                capacity,
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences are numbered and filled without gaps.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Pieces of equal length are assigned in `doc_id`,
    `piece` order, and large groups are distributed across tasks. All other columns are shuffled too, so drop the
    token ids first if only the layout is needed.
    """
    materialized_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length",
            struct("*").alias("row"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slot_ranges = create_local_df(
        pieces.sparkSession,
        _iter_slot_assignments(length_counts, plan_bins(length_counts, capacity)),
        "length long, first_slot long, n_slots long, per_bin long, first_bin long, first_offset long",
    )
    numbered_pieces = add_row_numbers(
        materialized_pieces,
        "slot",
        ["length", "row.doc_id", "row.piece", "copy"],
        start=0,
    )
    return (
        lookup(
            numbered_pieces,
            measure_size(slot_ranges),
            ["length"],
            "inner",
            row_id="slot",
        )
        .where("slot >= first_slot AND slot < first_slot + n_slots")
        .selectExpr(
            "row.*",
            "first_bin + (slot - first_slot) DIV per_bin AS sequence_id",
            "first_offset + (slot - first_slot) % per_bin * length AS `offset`",
        )
    )


def pack_layout(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign the output of `split_into_pieces` to sequences, replacing `ids` with `ids_crc32` to avoid shuffling them."""
    pieces = split_into_pieces(docs, tokenizer_file, capacity)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build the `pack_layout` sequences: `sequence_id`, per-piece `doc_ids` and `lengths`, and concatenated `ids`."""
    assigned_pieces = assign_pieces_to_sequences(
        split_into_pieces(docs, tokenizer_file, capacity), capacity
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Compute bin packing patterns from a histogram of piece lengths.

    Each bin starts with the longest remaining piece, since it must be placed anyway, and adds the combination that
    minimizes slack. That pattern stays optimal until its pieces run out, so it is repeated as many times as possible.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pieces = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        patterns.append(
            BinPattern(
                pieces, min(remaining[length] // n for length, n in pieces.items())
            )
        )
        for length, n in pieces.items():
            remaining[length] -= n * patterns[-1].n_bins
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding `capacity`, using a bitset of reachable sums.

    Lengths are tried in the given order until an exact fit is found, so later ones are used only when needed.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, n_available in length_counts.items():
        if length <= capacity:
            for _ in range(min(n_available, capacity // length)):
                history.append((length, reachable))
                reachable |= reachable << length & capacity_mask
            if reachable >> capacity:
                break
    total, selected = reachable.bit_length() - 1, []
    for length, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _iter_slot_assignments(
    length_counts: Mapping[int, int], patterns: Iterable[BinPattern]
) -> Iterator[tuple[int, ...]]:
    """Yield the slot range, first bin and offset for each pattern and length. Slots number the pieces by length."""
    lengths = sorted(length_counts)
    next_slot = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=0),
        )
    )
    first_bin = 0
    for pieces, n_bins in patterns:
        offset = 0
        for length, per_bin in pieces.items():
            yield length, next_slot[
                length
            ], per_bin * n_bins, per_bin, first_bin, offset
            next_slot[length] += per_bin * n_bins
            offset += per_bin * length
        first_bin += n_bins


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
    n_pieces_after = n_pieces.cumsum()[doc_indices] - 1 - np.arange(len(doc_indices))
    piece_offsets = np.append(
        doc_offsets[0], doc_offsets[doc_indices + 1] - capacity * n_pieces_after
    )
    buffers = [
        None,
        pa.py_buffer(4 * piece_offsets),
        pa.py_buffer(token_ids.values.to_numpy().astype("<i4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (n_pieces[doc_indices] - 1 - n_pieces_after).astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
