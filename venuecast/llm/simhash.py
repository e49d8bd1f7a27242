"""Near-duplicate detection with SimHash, clustering fingerprints within a small Hamming distance."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lpad,
    struct,
    xxhash64,
)

from venuecast.core.lookup import lookup
from venuecast.core.staging import Sized, materialize, stage
from venuecast.llm.documents import sanitize_text
from venuecast.llm.hamming import N_BITS, find_near_duplicate_edges
from venuecast.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. They are deduplicated before the search,
    regardless of the number of duplicates. Null and empty texts have fingerprint zero and are clustered normally;
    long texts are not truncated. Duplicate rows are preserved, and empty input returns an empty result. A row with a
    null id gets the smallest id in its cluster, or null if there is none.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts_df = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    hashed_df = materialize(
        texts_df.mapInArrow(
            fingerprint_batches, f"doc_id {texts_df.dtypes[0][1]}, fingerprint long"
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        )
    )
    clustered_df = lookup(
        hashed_df,
        _find_duplicate_clusters(distinct_df, max_distance),
        ["fingerprint"],
        row_id="doc_id",
    )
    return clustered_df.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    sortable_id = lpad(
        F.hex(col("doc_id").cast("long").bitwiseXOR(-(1 << 63))), 16, "0"
    )
    key = concat(coalesce(sortable_id, lit("none")), F.hex(xxhash64("text")))
    clustered_df = cluster_near_duplicates(
        docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_counts_df = clustered_df.groupBy(
        col("doc_id").alias("key"), expr("doc_id = component_id AS stays")
    ).count()
    duplicate_keys = stage(key_counts_df.where("NOT stays OR count > 1").drop("count"))

    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    result_df = lookup(
        keyed_df, duplicate_keys.select("key"), ["key"], "left_anti", row_id="key"
    )
    keys_to_dedupe = duplicate_keys.where(col("stays"))
    if not keys_to_dedupe.rows.isEmpty():
        deduped_df = lookup(
            keyed_df, keys_to_dedupe.select("key"), ["key"], "left_semi", row_id="key"
        ).dropDuplicates(["key"])
        result_df = result_df.unionByName(deduped_df)
    return result_df.select("row.*")


def _find_duplicate_clusters(distinct_df: DataFrame, max_distance: int) -> Sized:
    """Return the `component_id` of each `fingerprint` whose cluster has more than one row."""
    components_df = materialize(
        connected_components(find_near_duplicate_edges(distinct_df, max_distance))
    )
    root_lookup = stage(
        components_df.union(components_df.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
    )
    members_df = materialize(
        lookup(distinct_df, root_lookup, ["fingerprint"], row_id="fingerprint")
        .where("root IS NOT NULL OR n > 1")
        .select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    cluster_ids = stage(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return stage(
        lookup(members_df, cluster_ids, ["root"], row_id="fingerprint").select(
            "fingerprint", "component_id"
        )
    )
