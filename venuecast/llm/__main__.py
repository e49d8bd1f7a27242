"""CLI for the corpus operators. Each job reads a documents table and writes a new table or model."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from venuecast.llm import packing, quality, secrets, sharding, simhash
from venuecast.llm.lm_scoring import LanguageModel
from venuecast.llm.pii import PiiModel
from venuecast.llm.pii_examples import generate_synthetic_examples
from venuecast.llm.quality_rules import RULES
from venuecast.llm.sentence_pieces import SentencePieceCodec
from venuecast.llm.token_counts import count_tokens
from venuecast.llm.word_lists import learn_word_list_rule
from venuecast.session import build_session
from venuecast.sources import files
from venuecast.sources.tables import read_table

_OPTIONS = {
    "documents": {"required": True, "help": "a Parquet table with doc_id and text"},
    "output": {"required": True, "help": "a folder that does not exist yet"},
    "tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "model": {"required": True, "help": "a SentencePiece model file"},
    "max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "bits in which linked texts may differ",
    },
    "labelled": {
        "help": "a table of text and its true spans (default: made-up values planted in the documents)"
    },
    "labels": {
        "help": "a table of doc_id and toxic (0 or 1), from which a further word list is learnt"
    },
    "training": {"help": "the documents to learn from (default: the scored ones)"},
    "fitted": {"help": "a model that a fit job saved, to use instead of learning one"},
    "capacity": {
        "type": int,
        "default": packing.SEQUENCE_TOKENS,
        "help": "tokens per sequence",
    },
    "max-bytes": {
        "type": int,
        "default": sharding.MAX_SHARD_BYTES,
        "help": "bytes of text per shard",
    },
}


def _filter(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    learned_rules = (
        [
            learn_word_list_rule(
                docs, read_table(docs.sparkSession, args.labels), "toxic"
            )
        ]
        if args.labels
        else []
    )
    return quality.drop_rejected(
        docs, quality.plan_cascade(docs, [*RULES, *learned_rules])
    )


def _deduplicate_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, max_distance=args.max_distance)


def _redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secrets.redact_secrets(docs)


def _fit_pii_model(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a PII detection model and save it for later batches."""
    _train_pii_model(docs, args).save(docs.sparkSession, args.output)


def _redact_pii(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII with a placeholder for its entity type."""
    model = (
        PiiModel.load(docs.sparkSession, args.fitted)
        if args.fitted
        else _train_pii_model(docs, args)
    )
    return model.redact(docs)


def _train_pii_model(docs: DataFrame, args: argparse.Namespace) -> PiiModel:
    return PiiModel.fit(
        read_table(docs.sparkSession, args.labelled)
        if args.labelled
        else generate_synthetic_examples(docs)
    )


def _fit_language_model(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language model on the documents and save it for later batches."""
    LanguageModel.fit(docs).save(docs.sparkSession, args.output)


def _score_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score each document in bits per byte using a language model fitted on the training documents."""
    if args.fitted:
        return LanguageModel.load(docs.sparkSession, args.fitted).score(docs)
    return LanguageModel.fit(
        read_table(docs.sparkSession, args.training) if args.training else docs
    ).score(docs)


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(docs, args.tokenizer)


def _encode_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode each document as SentencePiece token IDs."""
    return SentencePieceCodec(docs.sparkSession, args.model).encode(docs)


def _pack_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents' token IDs into as few training sequences as possible."""
    return packing.pack_sequences(docs, args.tokenizer, args.capacity)


def _shard_documents(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents as size-limited shards, with a manifest in _manifest."""
    files.write_table(
        sharding.write_shards(docs, args.output, args.max_bytes),
        f"{args.output}/_manifest/shards",
    )


_JOBS: dict[
    str,
    tuple[Callable[[DataFrame, argparse.Namespace], DataFrame | None], Sequence[str]],
] = {
    "filter": (_filter, ["labels"]),
    "deduplicate": (_deduplicate_documents, ["max-distance"]),
    "redact-secrets": (_redact_secrets, []),
    "fit-personal-data": (_fit_pii_model, ["labelled"]),
    "redact-personal-data": (_redact_pii, ["labelled", "fitted"]),
    "fit-language-model": (_fit_language_model, []),
    "score": (_score_documents, ["training", "fitted"]),
    "count-tokens": (_count_tokens, ["tokenizer"]),
    "encode": (_encode_documents, ["model"]),
    "pack": (_pack_documents, ["tokenizer", "capacity"]),
    "shard": (_shard_documents, ["max-bytes"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="venuecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in ("documents", *options, "output"):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    result = _JOBS[args.job][0](
        read_table(spark or build_session(), args.documents), args
    )
    if result is not None:
        files.write_table(result, args.output)


if __name__ == "__main__":
    main()
