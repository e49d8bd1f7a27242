"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

A shard contains the rows whose key hashes share a bit prefix. Only buckets over the byte limit are split on the next
bit, so when a corpus grows, rows move only out of the shards that overflow.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.ordering import add_row_numbers
from venuecast.core.staging import Sized, materialize, materialize_with_metrics, stage
from venuecast.sources import files

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 60
# Number of hash bits resolved per pass over the row sizes; a petabyte takes two passes.
_BITS_PER_LEVEL = 12


class _DirectoryLevel(NamedTuple):
    """One directory level, mapping each `slot` (the first `depth` hash bits) to its bucket's local depth."""

    depth: int
    slots: Sized
    has_overflow: bool


def text_bytes() -> Column:
    """Return the document size used for sharding: the text's length in UTF-8 bytes, or 0 if it is null."""
    return zeroifnull(octet_length("text")).cast("long")


def assign_shards(
    df: DataFrame, key: Column, size: Column, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Add each row's bucket `depth`, hash `prefix` and `shard` name ("s" followed by the prefix in binary).

    A shard's total size is at most `max_bytes`, except that a single oversized row gets its own shard. Rows with the
    same key, including null, cannot be split by hash; if they exceed the limit, they go to overflow shards named
    after the bucket plus a suffix. A null size counts as 0. Existing columns with the three output names are
    replaced. Empty input returns an empty result.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, not {max_bytes}")
    hashed_df = df.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS).alias("hash"),
        zeroifnull(size).cast("long").alias("n_bytes"),
    )
    levels = _build_directory(materialize(hashed_df.drop("row")), max_bytes)
    sharded_df = _lookup_buckets(hashed_df, levels)
    if any(level.has_overflow for level in levels):
        sharded_df = sharded_df.where("NOT overflows").unionByName(
            _assign_overflow_shards(sharded_df.where("overflows"), max_bytes)
        )
    shard_cols = ["depth", "prefix", "shard"]
    return sharded_df.select(
        *(col("row")[name].alias(name) for name in df.drop(*shard_cols).columns),
        *shard_cols,
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write documents as one Parquet file per shard under `path/shard=NAME`, and return per-shard statistics.

    The limit applies to the text size in bytes. The result has `shard`, `n_docs` and `n_bytes`.
    """
    written_df = write_and_read_shards(docs, path, max_bytes)
    return written_df.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum(text_bytes()).alias("n_bytes")
    )


def write_and_read_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the same files as `write_shards`, then read the documents back with their `shard` column."""
    sized_df = docs.select(struct("*").alias("doc"), text_bytes().alias("n_bytes"))
    sharded_df = assign_shards(sized_df, col("doc.doc_id"), col("n_bytes"), max_bytes)
    sharded_df = sharded_df.select(
        *(col("doc")[name].alias(name) for name in docs.drop("shard").columns), "shard"
    )
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(files.literal(path))


def parse_shard_name(shard: Column) -> dict[str, Column]:
    """Parse the `depth` and hash `prefix` from a shard name."""
    bits = regexp_extract(shard, "^s([01]*)", 1)
    return {
        "depth": length(bits),
        "prefix": conv(concat(lit("0"), bits), 2, 10).cast("long"),
    }


def _build_directory(sizes_df: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    """Build the directory level by level, scanning only the rows of still oversized buckets in each pass."""
    levels, min_depth = [], 0
    for max_depth in range(_BITS_PER_LEVEL, _HASH_BITS + 1, _BITS_PER_LEVEL):
        buckets_df, metrics = materialize_with_metrics(
            _split_buckets(sizes_df, min_depth, max_depth, max_bytes),
            depth=F.max(when(~col("splits"), col("depth"))),
            n_open=count_if("splits"),
            n_overflowing=count_if("overflows"),
        )
        depth = metrics["depth"] or min_depth
        pad_bits = depth - col("depth")
        slots = sequence(
            _shift("left", col("prefix"), pad_bits),
            _shift("left", col("prefix") + 1, pad_bits) - 1,
        )
        entries_df = buckets_df.where("NOT splits").select(
            explode(slots).alias("slot"), "depth", "overflows"
        )
        levels.append(
            _DirectoryLevel(depth, stage(entries_df), metrics["n_overflowing"] > 0)
        )
        if not metrics["n_open"]:
            break
        pending_buckets = stage(buckets_df.where("splits").select("prefix"))
        sizes_df = sizes_df.withColumn("prefix", _hash_prefix(lit(max_depth)))
        sizes_df = materialize(
            lookup(sizes_df, pending_buckets, ["prefix"], "left_semi")
        )
        min_depth = max_depth + 1
    return levels


def _split_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets in the depth range, plus those at `max_depth` that need splitting (flagged `splits`)."""

    def must_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    agg_exprs = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    row_stats_df = sizes_df.withColumns(
        {"n_rows": lit(1), "low": col("hash"), "high": col("hash")}
    )
    prefix_stats_df = row_stats_df.groupBy(
        _hash_prefix(lit(max_depth)).alias("prefix")
    ).agg(*agg_exprs)
    rollup_df = (
        prefix_stats_df.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(
            "depth",
            _shift("right", col("prefix"), max_depth - col("depth")).alias("prefix"),
        )
        .agg(*agg_exprs)
    )
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = must_split(
        F.sum("n_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    needs_split = must_split(col("n_bytes"), col("low"), col("high"))
    return (
        rollup_df.withColumns(
            {"exists": (col("depth") == 0) | parent_splits, "splits": needs_split}
        )
        .where(col("exists") & (~needs_split | (col("depth") == max_depth)))
        .withColumn(
            "overflows",
            ~needs_split & (col("n_bytes") > max_bytes) & (col("n_rows") > 1),
        )
        .select("depth", "prefix", "splits", "overflows")
    )


def _lookup_buckets(hashed_df: DataFrame, levels: list[_DirectoryLevel]) -> DataFrame:
    """Join each row to its bucket. Exactly one directory level has an entry for a row's hash."""
    level_indices = range(len(levels))
    slots = {f"slot_{i}": _hash_prefix(lit(levels[i].depth)) for i in level_indices}
    lookups = [
        Lookup(
            levels[i].slots.renamed(
                slot=f"slot_{i}", depth=f"depth_{i}", overflows=f"overflows_{i}"
            ),
            [f"slot_{i}"],
        )
        for i in level_indices
    ]
    joined_df = join_lookups(
        hashed_df.withColumns(slots), lookups, row_id="hash"
    ).select(
        *hashed_df.columns,
        *(
            coalesce(*(f"{name}_{i}" for i in level_indices)).alias(name)
            for name in ("depth", "overflows")
        ),
    )
    prefix = _hash_prefix(col("depth"))
    shard_name = concat(lit("s"), lpad(F.bin(prefix), col("depth"), lit("0")))
    return joined_df.withColumns({"prefix": prefix, "shard": shard_name})


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Group rows by size class and assign 2^k per shard, where 2^k is the largest power of two that fits."""
    rows_per_shard = expr(f"{max_bytes:d} DIV greatest(n_bytes, 1)")
    binned_df = df.withColumn("k", length(F.bin(rows_per_shard)) - 1)
    # Materialize a unique id as a tiebreaker, so that duplicates can be spread across range partitions.
    binned_df = materialize(binned_df.withColumn("copy", monotonically_increasing_id()))
    numbered_df = add_row_numbers(
        binned_df, "number", ["n_bytes", "copy"], ["hash", "k"], start=0
    )
    shard_name = concat_ws("-", "shard", "k", _shift("right", col("number"), col("k")))
    return numbered_df.withColumn("shard", shard_name).select(*df.columns)


def _hash_prefix(depth: Column) -> Column:
    return _shift("right", col("hash"), _HASH_BITS - depth)


def _shift(direction: str, value: Column, n_bits: Column) -> Column:
    return call_function(f"shift{direction}", value, n_bits)
