"""Test the unigram baseline against reference counts, and the context-mixing model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    sort_rows,
    prose,
    load_documents,
    split_words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    recorded_work,
    collect_sorted_tuples,
)
from venuecast.llm import queries
from venuecast.llm.__main__ import main
from venuecast.llm.context_mixing import (
    WHOLE_TOKEN,
    Codes,
    Events,
    TokenBytes,
    compute_bit_states,
    compute_long_order_states,
    quantize_counts,
)
from venuecast.llm.lm_scoring import LanguageModel
from venuecast.session import BROADCAST_BYTES

TRAINING_DOCUMENTS = [
    *((doc_id, prose(doc_id, 300)) for doc_id in range(10, 110)),
    *EDGE_CASE_DOCUMENTS[::2],
]


def reference_tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def assert_matches_baseline(scores_df, rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in reference_tokenize(text)
    )
    total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 1) / total) for freq in freqs),
        )
        for doc_id, text in rows
        for freqs in [[counts[token] for token in reference_tokenize(text)]]
    )
    actual = collect_sorted_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    return counts


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_DOCUMENTS))


def test_query_matches_reference_counts_and_beats_zlib_on_held_out_documents(
    spark, small
):
    rows = load_documents(small)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = queries.language_model_scores(spark, small)
    counts = assert_matches_baseline(
        scores_df, rows, [row for row in rows if row[0] not in held_out_ids]
    )
    held_out_rows = scores_df.where("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {counts.total()}
    encoded = "".join(
        f"{token} "
        for doc_id, text in rows
        if doc_id in held_out_ids
        for token in reference_tokenize(text)
    ).encode()
    assert -sum(row.score for row in held_out_rows) / math.log10(2) < 0.9 * 8 * len(
        zlib.compress(encoded, 9)
    )


def test_token_counting_shuffles_far_fewer_rows_than_vocabulary_size(spark):
    # Synthetic text in which every word is unique.
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{i}" for i in range(2_000)))
        for doc_id in range(20)
    ]
    docs = documents(spark, rows).repartition(2)
    with configured(spark, {BROADCAST_BYTES: "0"}), recorded_work(spark) as metrics:
        fitted_model = LanguageModel.fit(docs, train_mixer=False)
    assert fitted_model.n_distinct == 40_001 and max(metrics.shuffled_rows) < 4_000
    assert_matches_baseline(fitted_model.score(docs), rows, rows)


def test_edge_case_rows_have_exact_counts_and_finite_scores(spark, model):
    scores_df = model.score(documents(spark, EDGE_CASE_DOCUMENTS))
    assert_matches_baseline(scores_df, EDGE_CASE_DOCUMENTS, TRAINING_DOCUMENTS)
    for row in scores_df.collect():
        assert -math.inf < row.score < 0
        assert row.bits_per_byte == pytest.approx(
            -row.score / math.log10(2) / row.n_bytes
        )


def test_bits_per_byte_is_higher_for_noise_and_lower_with_trained_mixer(spark, model):
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=2000))
    held_out_docs = documents(spark, [(1, prose(500, 2000)), (2, noise)])
    (_, prose_bpb), (_, noise_bpb) = collect_sorted_tuples(
        model.score(held_out_docs), "doc_id", "bits_per_byte"
    )
    uniform_model = LanguageModel.fit(
        documents(spark, TRAINING_DOCUMENTS), train_mixer=False
    )
    assert 2 * prose_bpb < noise_bpb
    assert (
        prose_bpb
        < 0.95
        * collect_sorted_tuples(
            uniform_model.score(held_out_docs), "doc_id", "bits_per_byte"
        )[0][1]
    )


def test_mixer_learns_from_long_tokens(spark):
    # Synthetic text consisting of a single 100-byte word.
    docs = documents(
        spark, [(1, "".join(random.Random(0).choices("abcd", k=100)))] * 300
    )
    assert LanguageModel.fit(docs).score(docs).first().bits_per_byte < 0.02


def test_averaging_mixer_over_more_shards_gives_similar_scores(spark, model):
    held_out_docs = documents(spark, [(1, prose(500, 2000))])
    sharded_model = LanguageModel.fit(
        documents(spark, TRAINING_DOCUMENTS), shard_events=5000
    )
    assert sharded_model.contexts.n_shards > model.contexts.n_shards
    assert sharded_model.score(held_out_docs).first().score == pytest.approx(
        model.score(held_out_docs).first().score, rel=0.03
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "20000"])
def test_scores_are_independent_of_partitioning_and_broadcast_threshold(
    spark, model, broadcast_bytes
):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, *((doc_id, "unseen " * 50) for doc_id in range(60))],
    )
    with configured(spark, {**LARGE_SCALE_CONF, BROADCAST_BYTES: broadcast_bytes}):
        refitted_model = LanguageModel.fit(
            documents(spark, TRAINING_DOCUMENTS[::-1]).repartition(5)
        )
        assert refitted_model.rare_tokens.n_rows > 0
        actual = refitted_model.score(docs.repartition(2)).toArrow()
    assert_same_rows(actual, model.score(docs))


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_next_byte_probabilities_sum_to_one(model, depth):
    events = Events(np.zeros(256, np.int64), np.full(256, depth), np.arange(256))
    token_bytes = TokenBytes(pa.array(["kalo", "kale"]))
    codes = Codes(
        *np.hstack([token_bytes.codes(events), token_bytes.codes(token_bytes.inner())])
    )
    states = compute_long_order_states(
        codes, np.arange(len(codes.tails)) % 5, slice(256)
    )
    assert (
        2 ** -model.predictor().bits(codes.take(slice(256)), states)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_identical_contexts_share_counts():
    token_bytes = TokenBytes(pa.array(["abc", "xyabd"]))
    events = token_bytes.inner()
    states_after_ab = compute_bit_states(
        token_bytes.codes(events).keys(2), np.array([3, 4])[events.tokens]
    )[1]
    # c is 01100011 and d is 01100100.
    expected = [[7, 0], [0, 7], [0, 7], [7, 0], [7, 0], [3, 4], [0, 3], [0, 3]]
    assert (
        states_after_ab.view(np.uint8).reshape(-1, 2).tolist()
        == quantize_counts(np.array(expected)).tolist()
    )


def bits_with_contexts(text):
    """Yield each bit the model predicts in `text`, along with its context for each order."""
    encoded_tokens = [f"{token} ".encode() for token in reference_tokenize(text)]
    for prev_token, token in zip([b" ", *encoded_tokens], encoded_tokens, strict=False):
        for depth, byte in enumerate(token):
            for bit in range(8):
                history, node = token[:depth] or prev_token, 256 + byte >> 8 - bit
                yield byte >> 7 - bit & 1, [
                    (order, history[-order:], node)
                    for order in (1, 2, 3, 4, 6, WHOLE_TOKEN)
                ]


def test_distinct_contexts_have_separate_counts(spark, either_path):
    # Synthetic noise produces many distinct contexts.
    noise = [
        "".join(random.Random(seed).choices("abcdefghé\0 ", k=1500))
        for seed in range(6)
    ]
    rows = list(
        enumerate(
            [
                *noise,
                prose(1, 200),
                "a" + "x" * 70 + "y b" + "x" * 70 + "z",
                None,
                prose(2, 200),
            ]
        )
    )
    training_events = (
        event for _, text in rows[1:-1] for event in bits_with_contexts(text)
    )
    counts = Counter(
        (context, bit) for bit, contexts in training_events for context in contexts
    )
    dequantized = (
        np.rint(2 ** (quantize_counts(np.arange(max(counts.values()) + 1)) / 5) - 1)
        + 0.1
    )

    def log_probability(bit, contexts):
        logits = [
            math.log(
                dequantized[counts[context, bit]]
                / dequantized[counts[context, 1 - bit]]
            )
            for context in contexts
        ]
        return -math.log10(1 + math.exp(-sum(logits) / len(logits)))

    uniform_model = LanguageModel.fit(
        documents(spark, rows[1:-1]), train_mixer=False, shard_events=1000
    )
    expected = [
        sum(log_probability(*event) for event in bits_with_contexts(text))
        for _, text in rows
    ]
    actual = collect_sorted_tuples(
        uniform_model.score(documents(spark, rows)), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-6)
    assert uniform_model.contexts.n_shards > 5


def test_untrained_model_predicts_uniform_bit_probabilities(spark):
    untrained_model = LanguageModel.fit(documents(spark, []))
    (row,) = untrained_model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )
    assert untrained_model.score(documents(spark, [])).collect() == []


def test_reloaded_model_scores_match_freshly_fitted_model(spark, tmp_path):
    def run_job(job, **paths):
        main(
            [job, *(f"--{option}={tmp_path}/{name}" for option, name in paths.items())],
            spark,
        )

    documents(spark, TRAINING_DOCUMENTS).write.parquet(f"{tmp_path}/known")
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(f"{tmp_path}/new")
    with configured(spark, {BROADCAST_BYTES: "20000"}):
        run_job("fit-language-model", documents="known", output="model")
    run_job("score", documents="new", fitted="model", output="reloaded")
    run_job("score", documents="new", training="known", output="fresh")
    assert LanguageModel.load(spark, f"{tmp_path}/model").rare_tokens.n_rows > 0
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("reloaded", "fresh"))
    )
