"""SentencePiece encoding using a lookup table of the corpus's distinct chunks, and decoding.

SentencePiece replaces each space with a whitespace marker and prepends one to the text. If no piece contains a marker
after another character, no piece crosses the start of a run of markers. A text's token ids are then the concatenated
ids of its marker-prefixed words, so each distinct word only needs to be encoded once.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, octet_length
from sentencepiece import SentencePieceProcessor

from venuecast.core.staging import cache_per_worker
from venuecast.llm.chunks import (
    SPACE,
    Chunks,
    ChunkTable,
    split_batches,
    cut,
    to_string_list,
)
from venuecast.llm.documents import (
    build_broadcast_filter,
    read_tokenizer,
    materialize_parquet,
    sanitize_text,
)

_WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IDS_AT_ONCE = 100_000


class SentencePieceCodec:
    """Encodes and decodes document DataFrames, matching the sentencepiece library with sampling disabled.

    Null and empty texts produce no pieces, and long texts are not truncated. Duplicate rows and rows with null ids
    each produce an output row. Empty input returns an empty result.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        """Load the model. It must not normalize text beyond adding markers, and its pieces must not cross markers."""
        model_proto = read_tokenizer(spark, model_file)
        processor = SentencePieceProcessor(model_proto=model_proto)
        _validate_normalization(processor)
        self._end_id = processor.eos_id()
        self._processor = cache_per_worker(
            spark, lambda: SentencePieceProcessor(model_proto=model_proto)
        )

    def chunk_table(self, docs: DataFrame) -> DataFrame:
        """Return the token `ids` of each `chunk` that occurs in multiple batches, up to the broadcast size limit.

        Chunks that occur in the most batches take priority. Other chunks are encoded in the batch that contains them.
        A chunk unique to one batch is still encoded only once, which is cheaper than shuffling the texts for a join.
        """
        get_processor = self._processor

        def extract_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield pa.record_batch(
                    {"chunk": _split_on_markers(batch["text"]).distinct}
                )

        def add_token_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "ids", _encode_chunks(get_processor(), batch["chunk"])
                )

        chunks_df = docs.select(sanitize_text().alias("text")).mapInArrow(
            extract_chunks, "chunk string"
        )
        shared_df = materialize_parquet(
            chunks_df.groupBy("chunk").count().where("count > 1"), "chunks"
        )
        # A chunk has at most one 4-byte id for each of its bytes.
        size_filter = build_broadcast_filter(
            shared_df, "count", 5 * octet_length("chunk").cast("long")
        )
        return (
            shared_df.where(size_filter)
            .select("chunk")
            .mapInArrow(add_token_ids, "chunk string, ids array<int>")
        )

    def encode(
        self, docs: DataFrame, add_end: bool = True, decode: bool = False
    ) -> DataFrame:
        """Return `doc_id` and token `ids` per row. `add_end` appends the EOS id; `decode` adds the `decoded` text.

        The texts are scanned twice and never shuffled.
        """
        get_processor = self._processor
        eos_ids = [self._end_id] if add_end else []
        if eos_ids and self._end_id < 0:
            raise ValueError("The model has no end id")
        table = self.chunk_table(docs).toArrow()
        chunks = table["chunk"].combine_chunks()
        ids = table["ids"].combine_chunks().cast(_TOKEN_IDS_TYPE)
        get_cached_chunks = cache_per_worker(docs.sparkSession, lambda: (chunks, ids))

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_table = ChunkTable(
                partial(_encode_chunks, get_processor()), *get_cached_chunks()
            )
            for batch in split_batches(batches):
                words = _split_on_markers(batch["text"])
                encoded = words.joined(lookup_table.lookup(words.distinct), eos_ids)
                decoded = (
                    {"decoded": _decode(get_processor(), encoded)} if decode else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": encoded, **decoded}
                )

        texts_df = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        return texts_df.mapInArrow(
            encode_batches,
            "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode rows of `doc_id` and `ids` to `doc_id` and `text`. Skip null token ids; treat a null list as empty."""
        get_processor = self._processor

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text": _decode(get_processor(), batch["ids"]),
                    }
                )

        ids = array_compact(coalesce("ids", array())).alias("ids")
        return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
            decode_batches, "doc_id long, text string"
        )


def _validate_normalization(processor: SentencePieceProcessor) -> None:
    cross_word_pattern = re.compile(f"[^{_WHITESPACE_MARKER}]{_WHITESPACE_MARKER}")
    if any(
        cross_word_pattern.search(processor.id_to_piece(piece_id))
        for piece_id in range(processor.vocab_size())
    ):
        raise ValueError("The model has pieces that cross white space")
    sample_text = "a  b " + "".join(map(chr, range(1, 0x3400)))
    if processor.normalize(sample_text) != f" {sample_text}".replace(
        " ", _WHITESPACE_MARKER
    ):
        raise ValueError(
            "The model must put a marker before a text and otherwise leave it as it is"
        )


def _split_on_markers(texts: pa.Array) -> Chunks:
    """Split texts into chunks that each start with a run of markers, represented as spaces."""
    normalized = pc.replace_substring(texts.cast(pa.string()), _WHITESPACE_MARKER, " ")
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
    )
    return cut(prefixed, lambda data: (data == SPACE) & (np.roll(data, 1) != SPACE))


def _encode_chunks(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Encode chunks without their leading marker, which the library adds back. A lone marker is mapped directly."""
    marker_ids = [processor.piece_to_id(_WHITESPACE_MARKER)]
    encoded = processor.encode(
        [chunk[1:] for chunk in to_string_list(chunks)], num_threads=1
    )
    return pa.array([ids or marker_ids for ids in encoded], _TOKEN_IDS_TYPE)


def _decode(processor: SentencePieceProcessor, encoded: pa.Array) -> pa.Array:
    return pa.array(
        [
            "".join(_decode_in_parts(processor, ids.values.to_numpy()))
            for ids in encoded
        ],
        pa.string(),
    )


def _decode_in_parts(
    processor: SentencePieceProcessor, ids: np.ndarray
) -> Iterator[str]:
    """Decode a long sequence in slices, because the library uses hundreds of bytes of memory per id.

    Slices are split after a regular (non-byte, non-control) piece. That piece is also prepended to the next slice as
    context, since its leading space would otherwise be dropped.
    """
    start, context_ids = 0, []
    while start < len(ids):
        stop = start + _IDS_AT_ONCE
        while stop < len(ids) and (
            processor.is_byte(int(ids[stop - 1]))
            or processor.is_control(int(ids[stop - 1]))
        ):
            stop += 1
        slice_ids = ids[start:stop].tolist()
        yield processor.decode(context_ids + slice_ids)[
            len(processor.decode(context_ids)) if context_ids else 0 :
        ]
        start, context_ids = stop, slice_ids[-1:]
