"""Test pieces against `tokenizers` IDs, sequences against packing bounds, and subset sums against brute force."""

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    load_documents,
)
from tests.llm.test_tokenizing import RANDOM_DOCUMENTS
from tests.support import collect_sorted_tuples
from venuecast.core.staging import create_local_df
from venuecast.llm import packing, queries
from venuecast.llm.documents import tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def reference_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def assert_valid_packing(layout_df, rows, tokenizer_file, capacity):
    expected = sort_rows(reference_pieces(rows, tokenizer_file, capacity))
    assert (
        collect_sorted_tuples(
            layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequences = groupby(
        collect_sorted_tuples(layout_df, "sequence_id", "offset", "length"),
        key=lambda piece: piece[0],
    )
    for sequence_index, (sequence_id, pieces) in enumerate(sequences):
        _, offsets, lengths = zip(*pieces)
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert (sequence_id, list(offsets)) == (
            sequence_index,
            expected_offsets,
        ) and total_length <= capacity
    assert sequence_index <= 1.005 * sum(piece[3] for piece in expected) / capacity


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, small, tokenizer_file
):
    assert_valid_packing(
        queries.packed_pieces(spark, small), load_documents(small), tokenizer_file, 2048
    )


def test_packs_edge_case_and_duplicate_rows_without_token_loss(
    spark, tokenizer_file, either_path
):
    boundary_rows = [(3000 + n, " the" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *RANDOM_DOCUMENTS,
        *boundary_rows,
        *[(7, "a repeated row")] * 300,
    ]
    assert_valid_packing(
        packing.pack_layout(documents(spark, rows), tokenizer_file, 64),
        rows,
        tokenizer_file,
        64,
    )


def test_packed_sequences_match_layout(spark, tokenizer_file):
    rows = [(i, prose(i, i)) for i in range(60)]
    docs = documents(spark, rows)
    sequences = {
        row.sequence_id: row
        for row in packing.pack_sequences(docs, tokenizer_file, 100).collect()
    }
    layout = packing.pack_layout(
        documents(spark, rows[::-1]).repartition(5), tokenizer_file, 100
    ).collect()
    for piece in layout:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(
                sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            )
            == piece.ids_crc32
        )
        assert (piece.doc_id, piece.length) in zip(sequence.doc_ids, sequence.lengths)
    assert sum(len(sequence.ids) for sequence in sequences.values()) == 4 * sum(
        piece.length for piece in layout
    )


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(300):
        lengths, capacity = rng.choices(range(5, 60), k=rng.randint(0, 8)), rng.randint(
            0, 120
        )
        selected = packing.solve_subset_sum(Counter(lengths), capacity)
        sums = (
            sum(subset)
            for n in range(len(lengths) + 1)
            for subset in combinations(lengths, n)
        )
        assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
            total for total in sums if total <= capacity
        )


def test_minimum_slack_uses_fewer_bins_than_greedy_packing():
    # First-fit decreasing needs three bins: 5+4, 4+3+2 and 2.
    assert packing.plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_bin_plan_stays_compact_for_100_billion_pieces():
    counts = {
        length: int(3e8 * length / 300 * 2.7 ** (-length / 300)) + length
        for length in range(1, 2049)
    }
    patterns = packing.plan_bins(counts, 2048)
    packed_counts = Counter()
    for pieces, n_bins in patterns:
        packed_counts.update({length: n * n_bins for length, n in pieces.items()})
    assert packed_counts == counts and len(patterns) < 4 * 2048
    assert (
        sum(n_bins for _, n_bins in patterns)
        < 1.001 * sum(length * n for length, n in counts.items()) / 2048
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_pieces_to_sequences(
            create_local_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    empty_docs = documents(spark, [])
    assert packing.pack_layout(empty_docs, tokenizer_file).collect() == []
    assert packing.pack_sequences(empty_docs, tokenizer_file).collect() == []
