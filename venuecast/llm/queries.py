"""Ready-made queries over a folder with `documents.parquet` and `embeddings.parquet`, one for each operator.

Each applies its operator to the whole table. Long results such as ids and spans are also given as digests, so that
two runs can be compared cheaply. Tokenizer files come from the folder that `TOKENIZER_DIR` names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from venuecast.core.staging import alias_columns, ensure_parallelism
from venuecast.llm import packing, quality, secrets, sharding, simhash, spans, top_k
from venuecast.llm.documents import tokenizer_path
from venuecast.llm.lm_scoring import LanguageModel
from venuecast.llm.pii import PiiModel
from venuecast.llm.pii_candidates import FORMAT_KINDS
from venuecast.llm.pii_examples import generate_synthetic_examples
from venuecast.llm.quality_rules import MAX_REPEATED_PERCENT, MIN_WORDS, RULES, Rule
from venuecast.llm.sentence_pieces import SentencePieceCodec
from venuecast.llm.token_counts import count_tokens
from venuecast.llm.word_lists import learn_word_list_rule
from venuecast.session import make_scratch_path
from venuecast.sources import files
from venuecast.sources.tables import read_table, get_table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return read_table(spark, get_table_path(data_dir, "documents"))


def build_quality_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Return the default rules, plus a word list rule learned from the `toxic` labels if `labels.parquet` exists."""
    labels_path = get_table_path(data_dir, "labels")
    if not files.exists(spark, labels_path):
        return [*RULES]
    return [
        *RULES,
        learn_word_list_rule(
            read_documents(spark, data_dir), read_table(spark, labels_path), "toxic"
        ),
    ]


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 3)."""
    clusters_df = simhash.cluster_near_duplicates(
        ensure_parallelism(read_documents(spark, data_dir))
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    docs = ensure_parallelism(read_documents(spark, data_dir))
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = LanguageModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of at most 64 MiB of text, read them back, and return each document's size and shard."""
    sharded_df = sharding.write_and_read_shards(
        read_documents(spark, data_dir), make_scratch_path(spark, "shards")
    )
    bucket_cols = alias_columns(sharding.parse_shard_name(col("shard")))
    return sharded_df.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), *bucket_cols, "shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    quality_df = quality.evaluate_quality(
        ensure_parallelism(docs),
        quality.plan_cascade(docs, build_quality_rules(spark, data_dir)),
        metric_names,
    )
    return quality_df.select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a hash of the format-based matches."""
    all_spans = col("spans")
    format_matches = F.filter(all_spans, lambda span: span.kind != secrets.ENTROPY_KIND)
    return secrets.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            {
                f"n_{kind}": spans.count_spans(all_spans, kind)
                for kind in secrets.FORMAT_KINDS
            }
        ),
        sha2(spans.format_spans(format_matches), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        ensure_parallelism(read_documents(spark, data_dir)),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product, quantized in steps of 1/256."""
    embeddings_df = read_table(spark, get_table_path(data_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantize(col("embedding"), 256).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors_df.where(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and hashes of its ids and decoded text."""
    codec = SentencePieceCodec(spark, tokenizer_path(PIECE_MODEL))
    return codec.encode(
        ensure_parallelism(read_documents(spark, data_dir)), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return packing.pack_layout(
        ensure_parallelism(read_documents(spark, data_dir)),
        tokenizer_path(PACKING_TOKENIZER),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a hash of the format-based matches."""
    docs = read_documents(spark, data_dir)
    format_matches = col("format_spans")
    return (
        PiiModel.fit(generate_synthetic_examples(docs))
        .scan(ensure_parallelism(docs))
        .select(
            "doc_id",
            *alias_columns(
                {
                    f"n_{kind}": spans.count_spans(format_matches, kind)
                    for kind in FORMAT_KINDS
                }
            ),
            sha2(spans.format_spans(format_matches), 256).alias("base_sha256"),
            spans.format_spans(col("spans")).alias("spans"),
        )
    )
