"""Compare shard assignment with a recursive reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, xxhash64

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    load_documents,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from venuecast.llm import queries, sharding

MAX_SHARD_BYTES = 4000
ROWS = [(doc_id, "x" * (doc_id * 37 % 900)) for doc_id in range(600)]


def assign_document_shards(docs_df, limit=MAX_SHARD_BYTES):
    return sharding.assign_shards(docs_df, col("doc_id"), sharding.text_bytes(), limit)


def reference_shards(bucket, prefix=""):
    """Assign each (id, size, binary hash) row to a shard by recursively splitting on the hash prefix."""
    if sum(size for _, size, _ in bucket) <= MAX_SHARD_BYTES or len(bucket) == 1:
        return [
            (doc_id, f"s{prefix}", len(prefix), int(prefix or "0", 2))
            for doc_id, _, _ in bucket
        ]
    child_buckets = {
        prefix + bit: [row for row in bucket if row[2].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for child_prefix, child in child_buckets.items()
        for row in reference_shards(child, child_prefix)
    ]


def test_only_oversized_buckets_split(spark, either_path):
    docs_df = documents(
        spark,
        [*ROWS, *((doc_id, "y" * 2 * MAX_SHARD_BYTES) for doc_id in range(1000, 1040))],
    )
    hashed = collect_sorted_tuples(
        docs_df.select(
            "doc_id", sharding.text_bytes(), lpad(F.bin(xxhash64("doc_id")), 64, "0")
        )
    )
    expected = sort_rows(reference_shards(hashed))
    assert (
        collect_sorted_tuples(
            assign_document_shards(docs_df), "doc_id", "shard", "depth", "prefix"
        )
        == expected
    )
    assert min(row[2] for row in expected) < 8 and max(row[2] for row in expected) > 12


def test_shards_respect_size_limit_with_edge_cases_and_hot_key(spark, either_path):
    rows = [
        *ROWS,
        *EDGE_CASE_DOCUMENTS,
        *[(7, prose(1, 40))] * 300,
        *((None, "z" * size) for size in range(0, 6000, 150)),
    ]
    assignments = collect_sorted_tuples(
        assign_document_shards(documents(spark, rows)), "doc_id", "text", "shard"
    )
    assert [row[:2] for row in assignments] == sort_rows(rows)
    sizes = Counter()
    n_rows = Counter(shard for _, _, shard in assignments)
    for _, text, shard in assignments:
        sizes[shard] += len((text or "").encode())
    assert all(
        size <= MAX_SHARD_BYTES or n_rows[shard] == 1 for shard, size in sizes.items()
    )
    n_hot_shards = len({shard for doc_id, _, shard in assignments if doc_id == 7})
    assert (
        1 < n_hot_shards <= 2 * 300 * len(prose(1, 40).encode()) / MAX_SHARD_BYTES + 2
    )


def test_adding_rows_only_extends_prefixes_of_oversized_shards(spark):
    before, after = (
        dict(
            collect_sorted_tuples(
                assign_document_shards(documents(spark, ROWS[:n])), "doc_id", "shard"
            )
        )
        for n in (550, 600)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 150


def test_writes_one_file_per_shard(spark, tmp_path):
    rows = [*ROWS[:60], (None, None)]
    manifest = sharding.write_shards(
        documents(spark, rows), str(tmp_path / "shards"), MAX_SHARD_BYTES
    ).collect()
    assert sum(shard.n_docs for shard in manifest) == len(rows)
    assert max(shard.n_bytes for shard in manifest) <= MAX_SHARD_BYTES
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(f"shard={shard.shard}" for shard in manifest)


def test_query_assigns_every_document_without_python_udfs(spark, tiny):
    sharded_df = queries.document_shards(spark, tiny)
    expected = [
        (doc_id, len(text.encode()), "s") for doc_id, text in load_documents(tiny)
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "n_bytes", "shard") == sort_rows(
        expected
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_reads_from_shard_files_containing_all_documents(spark, tiny):
    paths = queries.document_shards(spark, tiny).inputFiles()
    assert paths and all("/shard=s/" in path for path in paths)
    assert collect_sorted_tuples(
        spark.read.parquet(*paths), "doc_id", "text"
    ) == sort_rows(load_documents(tiny))


def test_parses_depth_and_prefix_from_shard_name(spark):
    names_df = spark.sql(
        "SELECT explode(array('s', 's-3-0', 's0010', 's101-1-10')) AS shard"
    )
    assert collect_sorted_tuples(
        names_df.select(*sharding.parse_shard_name(col("shard")).values())
    ) == [(0, 0), (0, 0), (3, 5), (4, 2)]


def test_empty_input_returns_no_shards_and_zero_limit_raises(spark):
    assert assign_document_shards(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_document_shards(documents(spark, []), limit=0)
