"""Tests for the versioned table store and shared folder resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from docloom.session import (
    BUCKETS_CONF,
    CHECKPOINT_DIR_CONF,
    resolve_output_folder,
    get_shared_folder,
)
from docloom.sources.store import MAX_PENDING_UPSERTS, Store
from docloom.sources.tables import create_small_df
from tests.support.compare import count_scanned_files
from tests.support.tables import settings


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, "key string, value int")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failed_publish_leaves_all_tables_unchanged(store, rows):
    store.save("first", rows(("a", 1)))
    with pytest.raises(ZeroDivisionError), store.publish() as txn:
        txn.replace("first", rows(("a", 2)))
        txn.replace("second", rows(("b", 2)))
        raise ZeroDivisionError
    assert store.current().names() == ["first"]
    assert collect_sorted_rows(store.read("first")) == [("a", 1)]


def test_readers_have_snapshot_isolation(store, rows):
    old_df = store.save("table", rows(("a", 1)))
    new_df = store.save("table", old_df.withColumn("value", F.col("value") + 1))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_folders_are_unused_when_no_retained_version_references_them(store, rows):
    old_df = store.save("table", rows(("a", 1)))
    store.save("table", rows(("a", 2)))
    assert store.unused_folders(keep_versions=2) == []
    [unused_folder] = store.unused_folders()
    assert all(unused_folder in file for file in old_df.inputFiles())


def test_concurrent_write_fails_without_overwriting_first_commit(store, rows):
    with pytest.raises(FileExistsError), store.publish() as txn:
        txn.replace("table", rows(("slow", 1)))
        store.save("table", rows(("fast", 1)))
    assert collect_sorted_rows(store.read("table")) == [("fast", 1)]


def test_append_keeps_duplicates_and_table_can_be_truncated_and_dropped(store, rows):
    with store.publish() as txn:
        txn.append("table", rows(("a", 1)))
        txn.append("table", txn.read("table"))
        assert collect_sorted_rows(txn.read("table")) == [("a", 1), ("a", 1)]
        with pytest.raises(ValueError, match="but the rows are"):
            txn.append("table", rows().drop("value"))
        txn.create("table", rows().schema)
    assert collect_sorted_rows(store.read("table")) == []
    with store.publish() as txn:
        txn.drop("table")
    with pytest.raises(LookupError):
        store.read("table")


def test_upsert_keeps_latest_value_before_and_after_compaction(store, rows):
    expected = {}
    for step in range(MAX_PENDING_UPSERTS + 2):
        changes = {f"k{step % 3}": step, f"new{step}": step, None: step}
        expected |= changes
        with store.publish() as txn:
            txn.upsert("table", rows(*changes.items()), ["key"])
        if step % 3 == 0:
            assert collect_sorted_rows(store.read("table")) == sorted(
                expected.items(), key=repr
            )
    assert len({Path(file).parent for file in store.read("table").inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_a_large_table(spark, store, rows):
    base_df = store.save(
        "table",
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value"),
    )
    with store.publish() as txn:
        for step in range(MAX_PENDING_UPSERTS):
            txn.upsert("table", rows((str(step % 2), step)), ["key"])
    updated_df = store.read("table")
    assert (
        len(
            {
                Path(file).parent
                for file in set(updated_df.inputFiles()) - set(base_df.inputFiles())
            }
        )
        == 1
    )
    assert set(base_df.inputFiles()) < set(updated_df.inputFiles())
    assert (
        updated_df.count(),
        collect_sorted_rows(updated_df.filter("key IN ('0', '1')")),
    ) == (20_000, [("0", 6), ("1", 7)])


def test_single_key_update_reads_and_writes_only_its_bucket(spark, store, rows):
    with settings(spark, {BUCKETS_CONF: 16}):
        base_df = store.seed(
            "table",
            spark.range(2_000).selectExpr("string(id) AS key", "1 AS value"),
            bucket_by=["key"],
        )
    assert (
        count_scanned_files(base_df),
        count_scanned_files(store.current().read("table", near=rows(("7", 0)))),
    ) == (16, 1)
    with store.publish() as txn:
        written_df = txn.accumulate(
            "table", rows(("7", 2)), ["key"], [F.max("value").alias("value")]
        )
    assert (count_scanned_files(written_df), collect_sorted_rows(written_df)) == (
        1,
        [("7", 2)],
    )
    assert collect_sorted_rows(store.read("table").groupBy("value").count()) == [
        (1, 1999),
        (2, 1),
    ]


def test_deleted_key_can_be_reinserted(store, rows):
    for value, expected in [(1, [("a", 1)]), (None, []), (2, [("a", 2)])]:
        with store.publish() as txn:
            txn.upsert(
                "table",
                rows(("a", value)),
                ["key"],
                bucket_by=["key"],
                deleted="value IS NULL",
            )
        assert collect_sorted_rows(store.read("table")) == expected


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark).startswith(spark.conf.get(CHECKPOINT_DIR_CONF))
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
