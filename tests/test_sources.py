"""Tests for file I/O, snapshots, the landing zone, and mutable tables."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from tests.support import (
    column,
    evaluate,
    get_physical_plan,
    collect_sorted_tuples,
    write_parquet,
)
from venuecast.core.staging import create_local_df
from venuecast.schemas import MissingColumnError
from venuecast.sources import files, listing
from venuecast.sources.keyed import KeyedTable
from venuecast.sources.landing import read_landing, write_landing
from venuecast.sources.partitioned import DatePartitionedTable
from venuecast.sources.snapshots import SnapshotStore
from venuecast.sources.tables import read_folder, read_table

FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)
TENTH = date(2025, 1, 10)


def inject_failure(df):
    return df.withColumn(df.columns[0], raise_error("stopped on purpose").cast("long"))


def make_dated_df(spark, *records):
    return create_local_df(spark, records, "id long, run_date date, note string")


def test_files_are_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/new folder/report.json"
    files.write_json(spark, path, {"name": "Café"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"name": "Café"}


def test_reads_latest_complete_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, f"{tmp_path}/nested/store")
    store.write(spark.range(2), "20250101_020000")
    store.write(spark.range(0), "20240101_020000")
    with pytest.raises(Exception, match="stopped on purpose"):
        store.write(inject_failure(spark.range(1)), "20260101_020000")

    assert store.stamps() == ["20240101_020000", "20250101_020000"]
    assert (
        read_table(spark, store.root).count(),
        store.read("20240101_020000").count(),
    ) == (2, 0)
    with pytest.raises(FileExistsError):
        store.write(spark.range(9), "20250101_020000")
    with pytest.raises(ValueError):
        store.write(spark.range(9), "2025011_020000")
    store.write(spark.range(5), "20260101_020000")
    assert read_table(spark, store.root).count() == 5


def test_rapid_writes_get_increasing_timestamps(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for number in range(3):
        with store.new_version() as version_dir:
            files.write_json(spark, f"{version_dir}/number.json", number)
    assert [
        files.read_json(spark, f"{store.path(timestamp)}/number.json")
        for timestamp in store.stamps()
    ] == [0, 1, 2]


def test_missing_table_or_snapshot_raises(spark, tmp_path):
    (tmp_path / "store/20250101_020000").mkdir(parents=True)
    for path in ("absent", "store"):
        with pytest.raises(FileNotFoundError):
            read_table(spark, f"{tmp_path}/{path}")


def test_read_folder_matches_columns_by_name_and_reads_only_top_level_parquet(
    spark, tmp_path
):
    schema = StructType.fromDDL("a long, b string")
    assert read_folder(spark, str(tmp_path), schema).count() == 0
    write_parquet(tmp_path / "1.parquet", [{"a": 1}], StructType.fromDDL("a long"))
    write_parquet(
        tmp_path / "2 [copy].parquet",
        [{"b": "", "a": 2}],
        StructType.fromDDL("b string, a long"),
    )
    write_parquet(tmp_path / "inner.parquet/3.parquet", [{"a": 3}], schema)
    (tmp_path / "notes.txt").write_text("not a table")

    assert collect_sorted_tuples(read_folder(spark, str(tmp_path), schema)) == [
        (1, None),
        (2, ""),
    ]
    assert collect_sorted_tuples(
        read_folder(spark, str(tmp_path), schema, max_files=1)
    ) == [(1, None)]
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{tmp_path}/absent", schema)


def test_read_landing_scans_only_requested_partitions(spark, tmp_path):
    df = make_dated_df(
        spark, (1, FIRST, " "), (2, TENTH, ""), (3, date(2025, 10, 1), None)
    )
    write_landing(df, str(tmp_path), "cards", col("run_date"))
    partition_df = read_landing(spark, str(tmp_path), "cards", df.schema, [FIRST])
    assert collect_sorted_tuples(partition_df) == [(1, FIRST, " ")]
    assert all(
        "/type=cards/year=2025/month=1/day=1/" in path
        for path in partition_df.inputFiles()
    )
    assert collect_sorted_tuples(
        read_landing(spark, str(tmp_path), "cards", df.schema)
    ) == collect_sorted_tuples(df)
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path), "cards", df.schema, [SECOND])
    with pytest.raises(MissingColumnError):
        read_landing(spark, str(tmp_path), "cards", StructType.fromDDL("absent int"))


def test_replace_overwrites_only_target_partitions_even_with_empty_input(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(
        make_dated_df(spark, (1, FIRST, "old"), (2, SECOND, "old"), (3, TENTH, "old"))
    )
    for _ in range(2):
        table.replace(make_dated_df(spark, (4, FIRST, "new")), [FIRST, TENTH])
        assert collect_sorted_tuples(table.read()) == [
            (2, SECOND, "old"),
            (4, FIRST, "new"),
        ]
    assert all(
        "run_date=2025-01-02" in path for path in table.read_latest().inputFiles()
    )

    table.replace(make_dated_df(spark), [FIRST, SECOND])
    assert table.days() == [] and table.read().count() == 0


def test_failed_replace_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(make_dated_df(spark, (1, FIRST, "old")))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(files, "write_json", lambda *_: 1 / 0)
        table.replace(make_dated_df(spark, (2, FIRST, "never committed")))
    assert collect_sorted_tuples(table.read()) == [(1, FIRST, "old")]


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.upsert(
        make_dated_df(
            spark, (1, FIRST, "a"), (2, SECOND, "a"), (3, SECOND, "a"), (4, None, "a")
        ),
        "id",
    )
    original_files = set(table.read([FIRST]).inputFiles())
    table.upsert(
        make_dated_df(
            spark,
            (5, FIRST, "late"),
            (2, SECOND, "fixed"),
            (4, None, "fixed"),
            (6, date(1, 1, 1), "odd"),
        ),
        "id",
    )
    assert column(table.read().orderBy("id").select("note")) == [
        "a",
        "fixed",
        "a",
        "fixed",
        "late",
        "odd",
    ]
    assert original_files < set(table.read([FIRST]).inputFiles())


def test_upsert_moves_rows_between_partitions_and_hides_stale_rows_from_direct_reads(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.upsert(
        make_dated_df(
            spark, (1, None, "bad day"), (2, FIRST, "wrong day"), (3, FIRST, "right")
        ),
        "id",
    )
    for _ in range(2):
        table.upsert(
            make_dated_df(spark, (1, SECOND, "fixed"), (2, TENTH, "fixed")), "id"
        )
        assert collect_sorted_tuples(table.read()) == [
            (1, SECOND, "fixed"),
            (2, TENTH, "fixed"),
            (3, FIRST, "right"),
        ]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_daily_keyed_table_pushes_down_batch_date_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["day"], compact_every=2, by_day=True)
    ddl = "day date, n long"
    for batch_id, records in enumerate(
        [[(FIRST, 1), (SECOND, 1)], [], [(SECOND, 10), (TENTH, 1)]]
    ):
        table.add(create_local_df(spark, records, ddl), batch_id)
    assert collect_sorted_tuples(table.read()) == [(FIRST, 1), (SECOND, 11), (TENTH, 1)]
    pruned_df = table.read(near=create_local_df(spark, [(SECOND, 0)], ddl))
    assert collect_sorted_tuples(pruned_df) == [
        (SECOND, 11)
    ] and "PushedFilters: [Or(EqualTo(_day" in get_physical_plan(pruned_df)


def test_keyed_table_add_is_idempotent_per_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 10)], [("a", 100), ("c", 1)]]
    for batch_id, records in enumerate(batches):
        for _ in range(2):
            table.add(create_local_df(spark, records, "key string, n long"), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 111), ("b", 1), ("c", 1)]
    assert not any("changes/000000000000" in path for path in table.read().inputFiles())


def test_parses_only_first_date_in_object_key(spark):
    expected_timestamps = {
        "a/t_20250101_235959": datetime(2025, 1, 1, 23, 59, 59),
        "a/t_2025-03_09023000": datetime(2025, 3, 9, 2, 30),
        "a/t_20250102_256199": datetime(2025, 1, 2),
        "a/t_2025-0102": None,
        "a/v99999999/t_20250101": None,
        "a/undated": None,
    }
    assert evaluate(spark, listing.key_stamp, expected_timestamps) == list(
        expected_timestamps.values()
    )


def write_files_in_order(root, *keys):
    """Write a single-row file for each key, containing that key, with modification times in the given order."""
    for mtime, key in enumerate(keys):
        os.utime(
            write_parquet(root / key, [{"key": key}], StructType.fromDDL("key string")),
            (mtime, mtime),
        )


@pytest.mark.parametrize(
    ("newest", "others"),
    [
        (
            ["t_20250301_020000.parquet"],
            ["t_20250201_020000.parquet", "t_undated.parquet", "t_20251301.parquet"],
        ),
        (
            ["t_20250301/a.parquet", "t_20250301/b.parquet"],
            ["t_20250201/t_20990101.parquet", "t_20250202.parquet"],
        ),
        (
            ["t_2025-03-01 [a].parquet"],
            ["t_20250201/a.parquet", "t_20260101/_temporary/0/a.parquet"],
        ),
        (
            ["t_runs/2025-03-01/t.parquet"],
            ["t_runs/2025-02-01/t.parquet", "deep/er/t_20250228_235959.parquet"],
        ),
        (
            ["t_all/t_20250301.parquet"],
            ["t_all/t_20250201.parquet", "t_20260101.json", "_t/t_20260101.parquet"],
        ),
    ],
    ids=["files", "folders", "unfinished", "nested", "container"],
)
def test_reads_latest_table_from_versioned_directory(spark, tmp_path, newest, others):
    root = tmp_path / "root_20991231"
    write_files_in_order(root, *newest, *others)
    for path in (str(root), f"{root}/t*"):
        assert sorted(column(read_table(spark, path))) == newest


def test_prefix_search_falls_back_to_mtime_and_raises_without_match(spark, tmp_path):
    write_files_in_order(
        tmp_path,
        "t_b.parquet",
        "inner/t_c.parquet",
        "t_a.parquet",
        "u_20260101.parquet",
    )
    assert listing.find_latest_table(spark, str(tmp_path), "", "t_") == (
        f"{tmp_path}/t_a.parquet",
        "t_a.parquet",
        None,
    )
    assert (
        listing.find_latest_table(spark, str(tmp_path), "inner/", "t_").object_key
        == "inner/t_c.parquet"
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/v_*")


@pytest.mark.parametrize(
    "parts",
    [
        ["a.parquet", "b.parquet"],
        ["day=2025-01-01/a.parquet", "day=2025-01-02/a.parquet"],
        [
            "ab20250101cd-0.parquet",
            "part-00000-20250102-aaaa-bbbb-cccc-0123456789ab-c000.parquet",
        ],
    ],
)
def test_reads_all_part_files_from_unversioned_directory(spark, tmp_path, parts):
    write_files_in_order(tmp_path, *parts)
    assert sorted(column(read_table(spark, str(tmp_path)).select("key"))) == parts


def test_brackets_in_path_are_not_treated_as_glob(spark, tmp_path):
    root = f"{tmp_path}/team [a]"
    df = create_local_df(spark, [(1, date(2025, 1, 1))], "txn_id long, run_date date")
    partitioned = DatePartitionedTable(spark, f"{root}/dated")
    keyed = KeyedTable(spark, f"{root}/keyed", ["txn_id"])
    partitioned.upsert(df, "txn_id")
    keyed.upsert(df, batch_id=0)
    write_landing(df, root, "payments", date(2025, 1, 1))
    for actual_df in (
        partitioned.read(),
        keyed.read(),
        read_landing(spark, root, "payments", df.schema),
    ):
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(df)


def test_large_file_is_transferred_over_py4j_in_chunks(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    message_sizes = []
    original_send = client.send_command
    content = bytes(range(256)) * 20_001

    def send_and_record_sizes(command, *args, **kwargs):
        response = original_send(command, *args, **kwargs)
        message_sizes.extend([len(command), len(response)])
        return response

    monkeypatch.setattr(client, "send_command", send_and_record_sizes)
    files.write_bytes(spark, f"{tmp_path}/weights", content)
    assert files.read_bytes(spark, f"{tmp_path}/weights") == content
    assert max(message_sizes) < 500_000
