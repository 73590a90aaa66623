from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.operators.checkpoints import staging
from orderlake.sources import catalog
from orderlake.sources import lake as lake_module
from orderlake.sources.catalog import ConcurrentWriteError
from orderlake.sources.layout import Layout, layout_by_key
from tests.support import create_df, settings, collect_sorted_tuples

ID_LAYOUT = layout_by_key("id")
AMOUNT_BUCKET_LAYOUT = Layout(("id",), "amount div 10")


@pytest.fixture
def table(spark):
    return lambda *rows: create_df(spark, rows, "id string, amount int")


def test_changes_become_visible_atomically_on_publish(lake, table):
    lake.write("dim_a", table(("old", 1)))
    snapshot_df = lake.read("dim_a")
    draft = lake.draft()
    draft.replace_all({"dim_a": table(("new", 2)), "dim_b": table(("new", 3))})
    assert collect_sorted_tuples(lake.read("dim_a")) == [("old", 1)]
    with pytest.raises(LookupError, match="dim_b"):
        lake.read("dim_b")
    draft.publish()
    assert [collect_sorted_tuples(lake.read(name)) for name in ("dim_a", "dim_b")] == [
        [("new", 2)],
        [("new", 3)],
    ]
    assert collect_sorted_tuples(snapshot_df) == [("old", 1)]


def test_failed_write_leaves_table_readable(lake, table):
    lake.write("silver_a", table(("old", 1)))
    with pytest.raises(Exception, match="broken on purpose"):
        lake.write(
            "silver_a",
            table(("new", 2)).withColumn(
                "id", F.raise_error("broken on purpose").cast("string")
            ),
        )
    assert collect_sorted_tuples(lake.read("silver_a")) == [("old", 1)]


def test_upsert_replaces_all_rows_per_key_without_modifying_existing_files(lake, table):
    lake.write("log", table(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("*.parquet")
    }
    draft = lake.draft()
    draft.upsert("log", table(("a", 6), (None, 7)), ID_LAYOUT)
    draft.replace_groups(
        {"log": table(("a", 8))}, table(("a", 0), ("b", 0)).select("id"), ID_LAYOUT
    )
    draft.append("log", table(("a", 9)))
    draft.publish()
    assert collect_sorted_tuples(lake.read("log")) == [
        ("a", 8),
        ("a", 9),
        ("c", 4),
        (None, 7),
    ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in file_mtimes.items())


def test_only_affected_partitions_are_read_and_rewritten(spark, lake, table):
    draft = lake.draft()
    draft.replace(
        "fact_a",
        table(("a", 1), ("b", 2), ("c", 11), ("d", None)),
        AMOUNT_BUCKET_LAYOUT,
    )
    low_bucket_folder, high_bucket_folder = draft.folders()["fact_a"]
    assert len(draft.read("fact_a", only=table(("c", 11))).inputFiles()) == 1
    draft.upsert("fact_a", table(("c", 12), ("e", 25)), AMOUNT_BUCKET_LAYOUT)
    draft.publish()
    folders = lake.draft().folders()["fact_a"]
    assert (
        len(folders) == 3
        and low_bucket_folder in folders
        and lake.unused_folders() == [f"file:{high_bucket_folder}"]
    )
    expected = [("a", 1), ("b", 2), ("c", 12), ("d", None), ("e", 25)]
    assert (
        collect_sorted_tuples(lake.read("fact_a"))
        == collect_sorted_tuples(spark.read.parquet(*folders))
        == expected
    )


def test_oversized_partition_is_split_by_key(lake, table, monkeypatch):
    amounts_by_id = {f"key {index}": index for index in range(2000)}
    lake.write("log", table(*amounts_by_id.items()))
    monkeypatch.setattr(lake_module, "PARTITION_BYTES", 5000)
    draft = lake.draft()
    draft.upsert("log", table(("key 1", -1)), ID_LAYOUT)
    split_folders = set(draft.folders()["log"])
    draft.upsert("log", table(("key 2", -2)), ID_LAYOUT)
    assert (
        len(split_folders) > 2 and len(split_folders - set(draft.folders()["log"])) == 1
    )
    assert collect_sorted_tuples(
        draft.append_unseen("log", table(("key 3", -3), ("new", 0)), ID_LAYOUT, ["id"])
    ) == [("new", 0)]
    assert collect_sorted_tuples(draft.read("log")) == sorted(
        {**amounts_by_id, "key 1": -1, "key 2": -2, "new": 0}.items()
    )


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    draft = lake.draft()
    df = spark.range(50_000, numPartitions=8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        for _ in range(2):
            draft.upsert("log", df, ID_LAYOUT)
    assert len(draft.read("log").inputFiles()) > 4


def test_fragmented_partition_is_merged_on_append_and_compacts_to_one_folder(
    spark, lake, table, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_FOLDERS", 2)
    monkeypatch.setattr(catalog, "_SHELF", 2)
    for amount in range(4):
        draft = lake.draft()
        draft.append("fact_a", table(("a", amount)))
        draft.publish()
    assert len(lake.draft().folders()["fact_a"]) == 2

    lake.compact("fact_a")
    (folder,) = lake.draft().folders()["fact_a"]
    assert "/gold/facts/fact_a/" in folder
    assert collect_sorted_tuples(spark.read.parquet(folder)) == [
        ("a", amount) for amount in range(4)
    ]


def test_only_replaced_and_unpublished_folders_are_unused(lake, table):
    lake.write("dim_a", table(("old", 1)))
    unpublished_draft = lake.draft()
    draft = lake.draft()
    unpublished_draft.append("dim_a", table(("never seen", 2)))
    draft.replace("dim_a", table(("new", 3)))
    draft.append("dim_a", table(("new", 4)))
    draft.publish()
    assert lake.unused_folders() == [
        f"file:{folder}" for folder in unpublished_draft.folders()["dim_a"]
    ]


def test_append_fills_missing_columns_with_null(lake, table):
    draft = lake.draft()
    draft.append("log", table(("a", 1)))
    draft.append("log", table(("b", 2)).drop("amount"))
    assert collect_sorted_tuples(draft.read("log")) == [("a", 1), ("b", None)]


def test_concurrent_writes_conflict_only_on_same_table(lake, table):
    first_draft = lake.draft()
    second_draft = lake.draft()
    conflicting_draft = lake.draft()
    first_draft.replace("one", table(("first", 1)))
    second_draft.replace("two", table(("second", 2)))
    conflicting_draft.replace("one", table(("third", 3)))
    first_draft.publish()
    second_draft.publish()
    with pytest.raises(ConcurrentWriteError, match="one"):
        conflicting_draft.publish()
    assert collect_sorted_tuples(lake.read("one").union(lake.read("two"))) == [
        ("first", 1),
        ("second", 2),
    ]


def test_staging_removes_only_its_own_folder(spark, table):
    with staging(spark) as stage_outer:
        outer_df = stage_outer(table(("kept", 1)))
        with staging(spark) as stage_inner:
            inner_files = stage_inner(table(("gone", 2))).inputFiles()
        assert inner_files and not any(
            Path(file.removeprefix("file://")).exists() for file in inner_files
        )
        assert collect_sorted_tuples(outer_df) == [("kept", 1)]
