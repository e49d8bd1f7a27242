"""Compare token counts and SentencePiece ids with the tokenizer libraries' output on unchunked text."""

import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, load_documents
from tests.support import column, configured, get_physical_plan, collect_sorted_tuples
from venuecast.core.staging import create_local_df
from venuecast.llm import chunks, queries, sentence_pieces, token_counts
from venuecast.llm.documents import tokenizer_path
from venuecast.llm.sentence_pieces import SentencePieceCodec
from venuecast.session import BROADCAST_BYTES

FRAGMENTS = [
    *"    \n\t\r  　\x85\x1f▁aZ9.'éΣİ漢😀́",
    "'s",
    "the",
    "<|endoftext|>",
    "</w>",
]
RANDOM_DOCUMENTS = [
    (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 60)))
    for seed in range(600)
]
ROWS = [*EDGE_CASE_DOCUMENTS, *RANDOM_DOCUMENTS]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_counts(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return sort_rows(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    )


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(spark, f"file://{tokenizer_path(queries.PIECE_MODEL)}")


def test_token_count_query_matches_library(spark, tiny):
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(
            load_documents(tiny), queries.COUNTING_TOKENIZER
        )
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, tiny)) == expected


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_token_counts_match_library_on_edge_case_and_random_texts(spark, name):
    assert collect_sorted_tuples(
        token_counts.count_tokens(documents(spark, ROWS), tokenizer_path(name))
    ) == reference_token_counts(ROWS, name)


def test_count_tokens_avoids_shuffle_and_accepts_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    counts_df = token_counts.count_tokens(
        invalid_utf8_df, tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_tuples(counts_df) == reference_token_counts(
        [(0, "a � b")], queries.COUNTING_TOKENIZER
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert token_counts.find_single_token_words(tokenizer) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    assert token_counts.WordTokenCounter(tokenizer)(
        pa.array(["ab", " abc", "abab"])
    ).to_pylist() == [1, 2, 2]


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    (tmp_path / "across.json").write_text(tokenizer.to_str())
    with pytest.raises(ValueError, match="across spaces"):
        token_counts.count_tokens(documents(spark, []), str(tmp_path / "across.json"))


def test_cache_recomputes_chunk_only_after_eviction(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 60)
    cache_misses = []
    cache = chunks.ChunkCache(
        lambda words: cache_misses.append(words.to_pylist()) or pc.utf8_upper(words),
        pa.string(),
    )
    for keys in ("ab", "cb", "da", "bc"):
        assert cache.lookup(pa.array(list(keys))).to_pylist() == list(keys.upper())
    assert cache_misses == [["a", "b"], ["c"], ["d"], ["b"]]


def test_split_batches_bounds_size_and_preserves_rows():
    texts = ["", "a" * 50, *["b" * 4] * 20, "", ""]
    batches = [
        batch["text"].to_pylist()
        for batch in chunks.split_batches(
            [pa.record_batch({"text": texts})], max_bytes=16
        )
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch)) - max(map(len, batch)) <= 16 for batch in batches)


def test_round_trip_query_matches_library(spark, tiny, processor):
    encoded = [
        (doc_id, processor.encode(text, add_eos=True))
        for doc_id, text in load_documents(tiny)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert collect_sorted_tuples(queries.piece_round_trips(spark, tiny)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "30000", "10000000"])
def test_token_ids_match_library_regardless_of_broadcast_limit(
    spark, codec, processor, broadcast_bytes
):
    with configured(spark, {BROADCAST_BYTES: broadcast_bytes}):
        actual = collect_sorted_tuples(
            codec.encode(documents(spark, ROWS), decode=True)
        )
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in ROWS
    ]
    assert actual == sort_rows(
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded
    )


def test_decode_restores_text_and_replaces_markers_with_spaces(spark, codec):
    decoded_df = codec.decode(codec.encode(documents(spark, ROWS), add_end=False))
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in ROWS
    )
    missing_ids_df = create_local_df(
        spark, [(1, None), (2, []), (3, [None, 2])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_tuples(codec.decode(missing_ids_df)) == [
        (1, ""),
        (2, ""),
        (3, ""),
    ]


def test_chunked_decode_matches_library_on_random_ids(processor, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_IDS_AT_ONCE", 2)
    token_ids = [0, 1, 2, *processor.encode("a   word, \U0010ffff and more \n")]
    sequences = [
        random.Random(seed).choices(token_ids, k=1 + seed % 40) for seed in range(2000)
    ]
    assert sentence_pieces._decode(
        processor, pa.array(sequences)
    ).to_pylist() == processor.decode(sequences)


def test_chunk_table_contains_each_shared_chunk_once(spark, codec):
    docs_df = documents(
        spark, [(doc_id, f"hot  words hot only{doc_id}") for doc_id in range(90)]
    )
    assert sorted(column(codec.chunk_table(docs_df).select("chunk"))) == [
        "  words",
        " hot",
    ]


def test_empty_input_returns_no_tokens(spark, codec):
    empty_df = documents(spark, [])
    assert codec.decode(codec.encode(empty_df)).collect() == []
    assert (
        token_counts.count_tokens(
            empty_df, tokenizer_path(queries.COUNTING_TOKENIZER)
        ).collect()
        == []
    )
