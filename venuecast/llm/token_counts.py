"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from venuecast.core.staging import cache_per_worker
from venuecast.llm.chunks import (
    ChunkCache,
    split_batches,
    split_at_word_boundaries,
    to_string_list,
)
from venuecast.llm.documents import read_tokenizer, sanitize_text


def load_word_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a JSON tokenizer for use with `split_at_word_boundaries`, with truncation and padding disabled.

    Raise ValueError if splitting changes the token ids of a sample text that includes all added tokens.
    """
    tokenizer = Tokenizer.from_buffer(read_tokenizer(spark, path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample_text = " then  ".join(
        ["It's  a trial,\n\n of 12 345 words... The", *added_tokens, "end . "]
    )
    words = split_at_word_boundaries(pa.array([sample_text]))
    if encode(sample_text) != [
        token
        for word in to_string_list(words.distinct.take(words.codes))
        for token in encode(word)
    ]:
        raise ValueError(
            "The tokenizer reaches across spaces or stops, so its texts cannot be encoded word by word"
        )
    return tokenizer


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token when tokenized on their own.

    Vocabulary membership is not enough: it also contains word prefixes and entries that no merges produce.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        entry for entry in candidates if len(tokenizer.model.tokenize(entry)) == 1
    )


class WordTokenCounter:
    """Counts tokens per word. Added tokens and single-token pre-tokens count as one; the rest are tokenized."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            raise ValueError("Added tokens must be matched literally")
        if tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokens")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._tokenizer = tokenizer
        self._whole = find_single_token_words(tokenizer)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token count of each word."""
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        counts = []
        for word in to_string_list(words):
            parts = self._special.split(word)
            count = len(parts) - 1
            for part in parts:
                for pre_token, _ in pre_tokenize(normalize(part)):
                    count += 1 if pre_token in self._whole else len(tokenize(pre_token))
            counts.append(count)
        return pa.array(counts, pa.int64())


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching the `tokenizers` library for the given JSON file.

    No special tokens are inserted, and those already in a text count as one token each. Texts are never truncated or
    padded, and null or empty texts count as 0. Duplicate rows and rows with null ids each produce an output row;
    empty input returns an empty result. Single-token words are precomputed once, before any text is read. The texts
    are scanned once and never shuffled.
    """
    counter = WordTokenCounter(load_word_tokenizer(docs.sparkSession, tokenizer_file))
    get_cache = cache_per_worker(
        docs.sparkSession, lambda: ChunkCache(counter, pa.int64())
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_at_word_boundaries(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": words.sums(
                        get_cache().lookup(words.distinct).to_numpy()
                    ),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
