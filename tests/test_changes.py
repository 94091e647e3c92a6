"""Tests for the CDC replay and audit jobs, compared with an event-by-event reference implementation."""

import math
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from docloom.operators import replay
from docloom.plans import changes, restores
from docloom.sources.dumps import read_backup_documents
from docloom.sources.store import Store, Version
from tests.support import plain_json as plain
from tests.support.compare import (
    assert_same_rows,
    count_scanned_files,
    only,
    collect_rows,
)
from tests.support.odd_tables import NEW_RUN, OLD_RUN
from tests.support.plain_json import MISSING, get_at_path
from tests.support.streams import run_with_restart, simulate_crash_before_commit
from tests.support.tables import settings, read_table_rows, write_tables

FIELDS = ("customer", "status", "total")
ORDERS_NAMESPACE = {"db": "shop", "coll": "orders"}


def expected_orders(data_dir):
    orders, steps = plain.replay_order_changes(data_dir)
    last_change_ids = {step["key"][2]: step["change_id"] for step in steps}
    return [
        {
            "order_id": order_id,
            **plain.fields(order, *FIELDS),
            "members": sorted(order),
            "last_change_id": last_change_ids.get(order_id),
            "document": plain.write(order),
        }
        for order_id, order in orders.items()
    ]


def expected_totals(data_dir):
    totals = defaultdict(list)
    for row in expected_orders(data_dir):
        totals[row["status"]].append(row["total"])
    for status, amounts in totals.items():
        non_null = [amount for amount in amounts if amount is not None]
        yield {
            "status": status,
            "order_count": len(amounts),
            "total_sum": math.fsum(non_null) if non_null else None,
        }


def get_change_ids(step):
    return {"change_id": step["change_id"], "order_id": step["key"][2]}


def image(document):
    return {**plain.fields(document, *FIELDS), "document": plain.write(document)}


def test_cdc_apply_matches_reference(spark, data_dir, out_dir):
    assert_same_rows(
        changes.cdc_apply(spark, data_dir, out_dir=out_dir),
        expected_orders(data_dir),
        ["document"],
    )
    changes_without_id = [
        {"change_id": event["change_id"]}
        for event in read_table_rows(data_dir, "change_events")
        if event["ns"] == ORDERS_NAMESPACE
        and event["operation_type"] in ("insert", "update", "replace", "delete")
        and plain.string(get_at_path(event, "document_key", "_id")) is None
    ]
    assert_same_rows(
        Store(spark, out_dir).read("changes_without_id").select("change_id"),
        changes_without_id,
    )


def test_streaming_replica_matches_reference_after_restart(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, changes.cdc_apply_stream, data_dir, "change_events", tmp_path
    )
    assert_same_rows(
        result, only(expected_orders(data_dir), "order_id", *FIELDS, "last_change_id")
    )


def test_streaming_totals_match_reference_after_restart(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, changes.order_status_totals_stream, data_dir, "change_events", tmp_path
    )
    assert_same_rows(result, expected_totals(data_dir))


def test_totals_keep_precision_after_large_retraction_and_batch_replay(
    spark, tmp_path, out_dir
):
    backup = [
        {
            "line_id": i,
            "backup_run": NEW_RUN,
            **ORDERS_NAMESPACE,
            "doc": f'{{"_id":"{i}","status":"NEW","total":{total}}}',
        }
        for i, total in enumerate(["1e300", "0.25"])
    ]
    delete_event = {
        "change_id": 1,
        "operation_type": "delete",
        "ns": ORDERS_NAMESPACE,
        "document_key": {"_id": "0"},
    }
    source = write_tables(
        tmp_path / "source", dump_lines=backup, change_events=[delete_event]
    )
    changes.order_status_totals_stream(spark, source, out_dir=out_dir)
    result = changes.order_status_totals_stream(
        spark, source, out_dir=simulate_crash_before_commit(out_dir, 0)
    )
    assert_same_rows(result, [{"status": "NEW", "order_count": 1, "total_sum": 0.25}])


def test_post_images_match_reference(spark, data_dir):
    expected = [
        {
            **get_change_ids(step),
            "operation_type": step["operation_type"],
            **image(step["after"]),
        }
        for step in plain.replay_order_changes(data_dir)[1]
        if step["operation_type"] != "delete"
    ]
    assert_same_rows(changes.cdc_post_images(spark, data_dir), expected, ["document"])


def test_pre_images_match_reference(spark, data_dir):
    expected = []
    for step in plain.replay_order_changes(data_dir)[1]:
        if step["operation_type"] != "insert":
            candidates = {
                "feed": plain.parse(step["full_document_before_change"]),
                "replay": step["before"],
            }
            source = next(
                (
                    name
                    for name, document in candidates.items()
                    if document is not MISSING
                ),
                "none",
            )
            expected.append(
                {
                    **get_change_ids(step),
                    "image_source": source,
                    **image(candidates.get(source, MISSING)),
                }
            )
    assert_same_rows(changes.cdc_pre_images(spark, data_dir), expected, ["document"])


def test_gap_check_matches_reference(spark, data_dir):
    def detect_problem(step):
        pre_image = plain.parse(step["full_document_before_change"])
        if step["before"] is MISSING:
            return None if step["operation_type"] == "insert" else "not_present"
        if step["operation_type"] == "insert":
            return "already_present"
        return (
            None
            if pre_image is MISSING or plain.same(pre_image, step["before"])
            else "image_differs"
        )

    steps = plain.replay_order_changes(data_dir)[1]
    expected = [
        get_change_ids(step) | {"problem": detect_problem(step)}
        for step in steps
        if detect_problem(step)
    ]
    assert_same_rows(changes.cdc_gap_check(spark, data_dir), expected)


def test_field_audit_matches_reference(spark, data_dir):
    expected = {}
    for event in read_table_rows(data_dir, "change_events"):
        if (
            event["ns"] == ORDERS_NAMESPACE
            and event["operation_type"] == "update"
            and event["update_description"]
        ):
            before = plain.parse(event["full_document_before_change"])
            updated, removed = event["update_description"].values()
            removals = {name: MISSING for name in removed or () if name is not None}
            for name, new_value in (plain.parse(updated or "{}") | removals).items():
                expected[event["change_id"], name] = {
                    "change_id": event["change_id"],
                    "field": name,
                    "order_id": plain.string(get_at_path(event, "document_key", "_id")),
                    "action": "removed" if new_value is MISSING else "set",
                    "changed": (
                        None
                        if before is MISSING
                        else not plain.same(get_at_path(before, name), new_value)
                    ),
                    "old_value": plain.write(get_at_path(before, name)),
                    "new_value": plain.write(new_value),
                }
    assert_same_rows(
        changes.cdc_field_audit(spark, data_dir),
        expected.values(),
        ["old_value", "new_value"],
    )


def test_status_history_matches_reference(spark, data_dir):
    intervals = defaultdict(list)

    def get_status(document):
        return (
            MISSING
            if document is MISSING
            else plain.string(get_at_path(document, "status"))
        )

    def open_interval(order_id, status, valid_from):
        interval = {
            "order_id": order_id,
            "version": len(intervals[order_id]) + 1,
            "status": status,
        }
        intervals[order_id].append(
            interval | {"valid_from": valid_from, "valid_to": None}
        )

    for order_id, order in plain.collection(data_dir).items():
        open_interval(order_id, get_status(order), None)
    for step in plain.replay_order_changes(data_dir)[1]:
        old_status = get_status(step["before"])
        new_status = get_status(step["after"])
        if old_status != new_status and old_status is not MISSING:
            intervals[step["key"][2]][-1]["valid_to"] = step["cluster_time"]
        if old_status != new_status and new_status is not MISSING:
            open_interval(step["key"][2], new_status, step["cluster_time"])
    expected = [row for rows in intervals.values() for row in rows]
    assert_same_rows(changes.order_status_history(spark, data_dir), expected)


def test_snapshot_diff_matches_reference(spark, data_dir):
    old_snapshot = plain.deduplicate_dump_lines(data_dir, OLD_RUN)
    new_snapshot = plain.deduplicate_dump_lines(data_dir)
    expected = []
    for key in old_snapshot.keys() | new_snapshot.keys():
        old, new = get_at_path(old_snapshot.get(key), "body"), get_at_path(
            new_snapshot.get(key), "body"
        )
        if not plain.same(old, new):
            operation = (
                "insert" if old is MISSING else "delete" if new is MISSING else "update"
            )
            updated = removed = None
            if operation == "update":
                updated = sorted(
                    name
                    for name in new
                    if not plain.same(get_at_path(old, name), new[name])
                )
                removed = sorted(old.keys() - new.keys())
            expected.append(
                {
                    **dict(zip(restores.RESTORE_KEY, key)),
                    "operation_type": operation,
                    "updated_fields": updated,
                    "removed_fields": removed,
                    "full_document": (
                        new_snapshot[key]["doc"] if operation == "insert" else None
                    ),
                    "full_document_before_change": (
                        None if operation == "insert" else old_snapshot[key]["doc"]
                    ),
                }
            )
    assert_same_rows(changes.snapshot_diff(spark, data_dir), expected)


def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark, odd_dir, out_dir):
    changes.snapshot_diff(spark, odd_dir, out_dir=out_dir)
    change_log = (
        Store(spark, out_dir)
        .read("change_log")
        .withColumn("change_id", F.lit(1).cast("bigint"))
    )
    replica = replay.init_replica(
        read_backup_documents(spark, odd_dir, OLD_RUN), restores.RESTORE_KEY
    )
    rebuilt = replay.get_live_documents(
        replay.apply_changes(replica, change_log, restores.RESTORE_KEY)
    ).drop("last_change_id")
    new_snapshot = read_backup_documents(spark, odd_dir, NEW_RUN).selectExpr(
        *restores.RESTORE_KEY, "doc AS document"
    )
    assert_same_rows(rebuilt, new_snapshot, ["document"])


def test_point_in_time_restore_matches_reference(spark, data_dir):
    documents, steps = plain.replay(
        data_dir, lambda _, event: event["cluster_time"] < datetime(2024, 6, 1)
    )
    last_change_ids = {step["key"]: step["change_id"] for step in steps}
    expected = [
        {
            **dict(zip(restores.RESTORE_KEY, key)),
            **plain.fields(document, "status"),
            "members": sorted(document),
            "last_change_id": last_change_ids.get(key),
            "document": plain.write(document),
        }
        for key, document in documents.items()
        if key[0] not in plain.SYSTEM_DATABASES
    ]
    assert_same_rows(
        restores.restore_point_in_time(spark, data_dir), expected, ["document"]
    )


def test_post_images_are_independent_of_arrow_batch_size(spark, odd_dir):
    expected = collect_rows(changes.cdc_post_images(spark, odd_dir))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(
            changes.cdc_post_images(spark, odd_dir), expected, ["document"]
        )


def test_single_change_reads_one_replica_bucket_and_writes_one_row(
    spark, odd_dir, tmp_path, monkeypatch
):
    def spy_read(version, name, near=None):
        df = original_read(version, name, near)
        file_counts.append(count_scanned_files(df) if near else None)
        return df

    event = {
        "change_id": 1,
        "operation_type": "delete",
        "ns": ("shop", "orders"),
        "document_key": {"_id": "hot"},
    }
    source = write_tables(
        tmp_path,
        dump_lines=read_table_rows(odd_dir, "dump_lines"),
        change_events=[event],
    )
    store = Store(spark)
    original_read = Version.read
    file_counts = []
    monkeypatch.setattr(Version, "read", spy_read)
    changes.cdc_apply_stream(spark, source, out_dir=store.path)
    initial_replica = store.version(1).read("replica")
    assert file_counts[0] == 1 < count_scanned_files(initial_replica)
    assert (
        spark.read.parquet(
            *set(store.read("replica").inputFiles()) - set(initial_replica.inputFiles())
        ).count()
        == 1
    )
