"""Learn a quality rule's word blocklist from labelled documents, for languages and slang that no fixed list covers."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    percentile,
    xxhash64,
)

from venuecast.core.staging import materialize_with_metrics
from venuecast.llm.documents import sanitize_text
from venuecast.llm.quality_rules import TextMetrics, Rule, make_word_list_rule

MAX_LABELLED_ROWS = 20_000
MAX_WORDS = 20_000

# Minimum document frequency in flagged texts, and minimum lift over unflagged texts, for a word to be blocklisted.
_MIN_TEXTS = 3
_MIN_LIFT = 20
_MAX_WORD_BYTES = 64
# The allowed ratio of blocklisted words is the larger of this minimum and this quantile over the unflagged texts.
_MIN_RATIO_THRESHOLD = 0.005
_UNFLAGGED_QUANTILE = 0.999


def learn_word_list_rule(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_LABELLED_ROWS,
    max_words: int = MAX_WORDS,
) -> Rule:
    """Learn a blocklist rule named `label_col` from words that indicate `label_col` is 1 or true in `labels`.

    The rule is fitted on the `max_rows` labelled ids with the smallest hashes and lists at most `max_words` words.
    Texts are used in full, deduplicated, and flagged if any of their labels is positive. Null ids, null labels and
    labels without a matching document are ignored, and a null text has no words. Unless both classes are present,
    the rule rejects nothing.
    """
    examples_df, class_counts = materialize_with_metrics(
        _sample_labelled_docs(docs, labels, label_col, max_rows),
        n_flagged=count_if("flagged"),
        n_others=count_if(~col("flagged")),
    )
    words = (
        _select_words_by_lift(examples_df, max_words, **class_counts)
        if all(class_counts.values())
        else []
    )
    return make_word_list_rule(
        label_col,
        words,
        _fit_ratio_threshold(examples_df.where("NOT flagged"), words) if words else 1,
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    sampled_labels_df = (
        labels.select("doc_id", col(label_col).cast("boolean").alias("flagged"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id", "flagged")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy(sanitize_text().alias("text"))
        .agg(F.max("flagged").alias("flagged"))
    )


def _select_words_by_lift(
    examples_df: DataFrame, max_words: int, n_flagged: int, n_others: int
) -> list[str]:
    schema = pa.schema(
        {"word": pa.string(), "in_flagged": pa.int64(), "in_others": pa.int64()}
    )

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = {True: Counter(), False: Counter()}
            for text, flagged in zip(
                batch["text"], batch["flagged"].to_pylist(), strict=True
            ):
                doc_freqs[flagged].update(
                    set(TextMetrics(text=text.as_py())["bare_words"])
                )
            words = [
                word
                for word in doc_freqs[True].keys() | doc_freqs[False]
                if len(word) <= _MAX_WORD_BYTES
            ]
            counts = [
                [counter.get(word, 0) for word in words]
                for counter in doc_freqs.values()
            ]
            yield pa.record_batch([words, *counts], schema)

    lift = (col("in_flagged") / n_flagged) / ((col("in_others") + 1) / n_others)
    candidates_df = (
        examples_df.mapInArrow(
            count_doc_freqs, "word string, in_flagged long, in_others long"
        )
        .groupBy("word")
        .agg(
            F.sum("in_flagged").alias("in_flagged"),
            F.sum("in_others").alias("in_others"),
        )
        .where((col("in_flagged") >= _MIN_TEXTS) & (lift >= _MIN_LIFT))
    )
    return [
        row.word
        for row in candidates_df.orderBy(lift.desc(), "word").limit(max_words).collect()
    ]


def _fit_ratio_threshold(unflagged_df: DataFrame, words: Sequence[str]) -> float:
    """Fit the ratio threshold on unflagged texts.

    Near duplicates of a flagged text can put its harmless words on the blocklist; this limits the false positives.
    """
    blocklist = frozenset(word.encode() for word in words)

    @arrow_udf("double")
    def compute_blocklist_ratio(texts: pa.Array) -> pa.Array:
        text_metrics = (TextMetrics(text=text.as_py()) for text in texts)
        return pa.array(
            [metrics.listed_share(blocklist) for metrics in text_metrics], pa.float64()
        )

    (ratio,) = unflagged_df.agg(
        percentile(compute_blocklist_ratio("text"), _UNFLAGGED_QUANTILE)
    ).first()
    return max(ratio, _MIN_RATIO_THRESHOLD)
