"""Tests for table size estimation and skew-safe joins."""

import pytest
from pyspark.sql.functions import col, isnull, md5, spark_partition_id, when

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    get_physical_plan,
    shuffled_rows,
)
from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import (
    add_optimizer_barrier,
    materialize,
    measure_size,
    create_local_df,
    ensure_parallelism,
    stage,
)
from venuecast.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    ensure_checkpoint_dir,
    run_concurrently,
    make_scratch_path,
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table of 4,000 rows: a third have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(4_000).withColumn("key", key)


@pytest.fixture(scope="module")
def dimension(spark):
    records = [
        (0, "hot"),
        (0, "hot again"),
        (None, "no key"),
        *((key, "cold") for key in range(1, 2_000)),
    ]
    return stage(create_local_df(spark, records, "key int, note string"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(facts, dimension, how, either_path):
    assert_same_rows(
        lookup(facts, dimension, ["key"], how, "id"),
        facts.join(dimension.rows, "key", how),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, facts, dimension):
    with configured(spark, LARGE_SCALE_CONF):
        null_key_df = lookup(facts, dimension, ["key"], "left_anti", "id").where(
            isnull("key")
        )
        matched_df = lookup(facts, dimension, ["key"], "left_semi", "id")
        for df in (null_key_df, matched_df):
            partition_sizes = [
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            ]
            assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_broadcasts_only_tables_within_threshold(spark, facts, dimension):
    with configured(spark, {BROADCAST_BYTES: str(dimension.n_bytes)}):
        assert "SortMergeJoin" not in get_physical_plan(
            lookup(facts, dimension, ["key"])
        )
    with configured(spark, {BROADCAST_BYTES: str(dimension.n_bytes - 1)}):
        assert "SortMergeJoin" in get_physical_plan(lookup(facts, dimension, ["key"]))
        assert dimension.where(col("key") == 0).is_small


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_shuffles_only_long_tail_when_key_frequencies_are_known(spark, how):
    df = spark.range(20_000).selectExpr(
        "id",
        "if(id % 20 = 0, id, id % 7) AS name",
        "if(id % 19 = 0, nullif(id, 19), id % 3) AS city",
    )
    counts = {
        key: stage(df.where("id > 99").groupBy(key).count().toDF(key, f"n_{key}"))
        for key in ("name", "city")
    }
    expected_df = df.join(counts["name"].rows, "name", how).join(
        counts["city"].rows, "city", how
    )
    with configured(spark, {**LARGE_SCALE_CONF, BROADCAST_BYTES: "1000"}):
        joined_df = join_lookups(
            df,
            [Lookup(table, [key], how, f"n_{key}") for key, table in counts.items()],
            "id",
        )
        assert 0 < shuffled_rows(joined_df) < 7_000
        assert_same_rows(joined_df, expected_df)


def test_join_is_not_split_without_frequent_keys(spark, facts):
    uniform_table = stage(spark.range(2_000).selectExpr("id AS key", "1 AS n"))
    with configured(spark, {BROADCAST_BYTES: "1000"}):
        assert "Union" not in get_physical_plan(
            join_lookups(facts, [Lookup(uniform_table, ["key"], frequency="n")])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_batch_joins_large_table_without_shuffle(spark, facts, dimension, how):
    batch_df = facts.where("id < 15 OR id > 3990")
    with configured(spark, {BROADCAST_BYTES: "2000", HOT_KEY_ROWS: "20"}):
        joined_df = lookup(batch_df, dimension, ["key"], how, "id")
        assert not dimension.is_small and shuffled_rows(joined_df) == 0
        assert_same_rows(joined_df, batch_df.join(dimension.rows, "key", how))


def test_size_estimate_includes_strings_and_arrays(spark):
    sized_table = measure_size(
        create_local_df(
            spark,
            [("é" * 500, [1.0] * 100), (None, None)],
            "name string, weights array<double>",
        )
    )
    assert sized_table.n_rows == 2
    assert 1_800 < sized_table.n_bytes < 2_000
    assert stage(spark.range(0)).n_bytes == 0


def test_optimizer_barrier_prevents_inlining_expensive_column_into_filters(spark):
    hashed_df = spark.range(10).withColumn("digest", md5(col("id").cast("string")))
    assert (
        get_physical_plan(add_optimizer_barrier(hashed_df).where("digest > '8'")).count(
            "md5"
        )
        == 1
    )


def test_checkpoints_and_scratch_paths_use_shared_directory(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark).removeprefix("file:")
    checkpoint_file = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert checkpoint_dir in checkpoint_file
    assert (
        checkpoint_dir in make_scratch_path(spark, "a") != make_scratch_path(spark, "a")
    )


def test_repartitions_only_when_partition_count_is_low(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
