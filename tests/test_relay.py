"""Tests for watching the change feed, publishing it to a topic and consuming the topic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docloom.plans import relay, relay_sql
from docloom.sources import topics
from docloom.sources.change_feed import stream_changes
from docloom.sources.tables import create_small_df
from tests.support.compare import assert_same_rows, only, collect_rows
from tests.support.streams import run_with_restart, simulate_crash_before_commit
from tests.support.tables import run_duckdb_query, write_tables

JOBS_WITH_SQL = {
    relay.watch_order_changes: relay_sql.WATCHED_CHANGES,
    relay.cdc_publish_messages: relay_sql.MESSAGES,
    relay.cdc_publish_once: relay_sql.DISTINCT_EVENTS,
    relay.cdc_fan_out: relay_sql.CONSUMER_METRICS,
    relay.cdc_latest_events: relay_sql.TIMELINE,
    relay.cdc_hourly_activity_stream: relay_sql.HOURLY_ACTIVITY,
}
UPDATE_EVENT = {
    "change_id": 1,
    "operation_type": "update",
    "ns": {"db": "shop", "coll": "orders"},
    "document_key": {"_id": "7"},
    "update_description": {
        "updated_fields": '{"status": "paid", "note": null}',
        "removed_fields": ["gift", None],
    },
    "cluster_time": datetime(1970, 1, 2, 0, 0, 0, 250000),
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_after_restart(spark, data_dir, job, tmp_path):
    result = run_with_restart(spark, job, data_dir, "change_events", tmp_path)
    assert_same_rows(result, run_duckdb_query(data_dir, JOBS_WITH_SQL[job]))


def test_status_log_is_consistent_with_topic(spark, data_dir, tmp_path):
    log_df = run_with_restart(
        spark, relay.cdc_publish_log, data_dir, "change_events", tmp_path
    )
    assert_same_rows(
        log_df.drop("logged_at"), run_duckdb_query(data_dir, relay_sql.LOG_ENTRIES)
    )
    assert abs(
        log_df.first().logged_at.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=10)
    topic = topics.FolderTopic(str(tmp_path / "out" / "topic"))
    assert (
        topic.read(spark).count() == log_df.filter("entry_type = 'published'").count()
    )


def test_replayed_batch_is_published_once_and_can_be_consumed(spark, tmp_path, out_dir):
    source = write_tables(tmp_path / "source", change_events=[UPDATE_EVENT])
    topic = str(tmp_path / "topic")
    relay.cdc_publish_messages(spark, source, topic=topic, out_dir=out_dir)
    crashed_out_dir = simulate_crash_before_commit(out_dir, 0)
    [message] = collect_rows(
        relay.cdc_publish_messages(spark, source, topic=topic, out_dir=crashed_out_dir)
    )
    assert message["message_value"] == (
        '{"operationType":"update","database":"shop","collection":"orders","documentKey":{"_id":"7"},'
        '"updateDescription":{"updatedFields":{"status": "paid", "note": null},"removedFields":["gift",null]},'
        '"clusterTime":86400}'
    )
    [change] = collect_rows(relay.consume_order_changes(spark, topic))
    assert tuple(change.values()) == (
        "7",
        "update",
        "paid",
        None,
        ["gift", None],
        False,
        UPDATE_EVENT["cluster_time"],
    )


def test_consumer_quarantines_malformed_messages(spark, tmp_path, out_dir):
    # The malformed messages are synthetic test data.
    malformed_messages = [
        ("{}", '{"operationType":"ins'),
        ("no json", '{"operationType":"delete"}'),
        ("{}", "[]"),
        (None, None),
    ]
    valid_message = (
        "{}",
        '{"operationType":"insert","fullDocument":{"total":2},"clusterTime":60}',
    )
    topic = str(tmp_path / "topic")
    create_small_df(
        spark, [valid_message, *malformed_messages], topics.MESSAGE_SCHEMA
    ).write.parquet(topic)
    for _ in range(2):
        parsed_rows = only(
            relay.consume_order_changes(spark, topic, out_dir=out_dir),
            "order_id",
            "total",
            "cluster_time",
        )
        assert parsed_rows == [
            {"order_id": None, "total": 2, "cluster_time": datetime(1970, 1, 1, 0, 1)}
        ]
    assert set(
        map(tuple, spark.read.parquet(f"{out_dir}/unreadable").collect())
    ) == set(malformed_messages)


@pytest.mark.parametrize("source", ["", None, "/no/such/folder"])
def test_relay_fails_without_a_source(spark, source):
    with pytest.raises(FileNotFoundError):
        relay.cdc_publish_messages(spark, source)


def test_open_topic_parses_addresses():
    assert topics.open_topic("kafka://one:9092,two:9092/orders") == topics.KafkaTopic(
        "one:9092,two:9092", "orders"
    )
    assert topics.open_topic("/data/orders") == topics.FolderTopic("/data/orders")
    with pytest.raises(ValueError):
        topics.open_topic("kafka://one:9092")


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_small_df(
        spark,
        [("{}", "é", {"change_id": "5"}), (None, "", None)],
        topics.MESSAGE_SCHEMA,
    )
    records_df = topics.to_kafka_records(messages_df)
    assert (
        dict(records_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    assert_same_rows(topics.from_kafka_records(records_df), messages_df)
    duplicate_headers_df = records_df.selectExpr(
        "key", "value", "concat(headers, headers) AS headers"
    )
    assert_same_rows(topics.from_kafka_records(duplicate_headers_df), messages_df)


def test_rejected_messages_are_retried_then_logged_with_reason(
    spark, tmp_path, out_dir
):
    source = write_tables(
        tmp_path,
        change_events=[
            UPDATE_EVENT | {"change_id": change_id} for change_id in (1, 3, 3, 9, 2)
        ],
    )
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    flaky_topic = topics.FilteringTopic(
        topic, F.when(F.col("attempts") < F.col("change_id"), "busy")
    )
    log_df = relay.cdc_publish_with_retries(
        spark, source, topic=flaky_topic, out_dir=out_dir
    )
    published_rows = [
        (change_id, "7", "published", change_id, None) for change_id in (1, 2, 3, 3)
    ]
    assert sorted(map(tuple, log_df.collect())) == [
        *published_rows,
        (9, "7", "publish_error", 4, "busy"),
    ]
    assert sorted(row.headers["change_id"] for row in topic.read(spark).collect()) == [
        "1",
        "2",
        "3",
        "3",
    ]


def test_relay_continues_after_topic_write_failure(spark, tmp_path, out_dir):
    (tmp_path / "file").write_text("not a folder")
    for change_id, topic in enumerate(("file/topic", "topic")):
        source = write_tables(
            tmp_path, change_events=[UPDATE_EVENT | {"change_id": change_id}]
        )
        log_df = relay.cdc_publish_with_retries(
            spark, source, retries=1, topic=str(tmp_path / topic), out_dir=out_dir
        )
    failed_entry, published_entry = sorted(log_df.collect())
    assert (failed_entry.outcome, failed_entry.attempts, published_entry.outcome) == (
        "publish_error",
        2,
        "published",
    )
    assert "not a directory" in failed_entry.detail


def test_failed_feed_resumes_from_checkpoint(spark, tmp_path, out_dir):
    def open_flaky_feed(session, folder):
        return stream_changes(session, folder).filter(
            F.when(F.col("change_id") == 2, faults.pop()).otherwise(True)
        )

    faults = [F.lit(True), F.raise_error("connection lost")]
    source = write_tables(tmp_path, change_events=[UPDATE_EVENT])
    relay.cdc_publish_with_retries(spark, source, out_dir=out_dir)
    write_tables(source, change_events=[UPDATE_EVENT | {"change_id": 2}])
    log_df = relay.cdc_publish_with_retries(
        spark, source, feed=open_flaky_feed, reopen_seconds=0, out_dir=out_dir
    )
    entries = sorted(
        map(tuple, log_df.select("outcome", "change_id", "detail").collect())
    )
    assert entries == [
        ("feed_error", None, "connection lost"),
        ("published", 1, None),
        ("published", 2, None),
    ]
    assert topics.FolderTopic(f"{out_dir}/topic").read(spark).count() == 2


def test_relay_raises_when_feed_never_opens(spark, out_dir):
    with pytest.raises(PySparkException, match="absent"):
        relay.cdc_publish_with_retries(
            spark, "absent", feed=type(spark).table, reopen_seconds=0, out_dir=out_dir
        )


def test_failing_consumer_does_not_block_other_consumers(spark, tmp_path, out_dir):
    source = write_tables(tmp_path, change_events=[UPDATE_EVENT])
    relay.cdc_fan_out(
        spark, source, consumers=["broken", "sound"], late_consumers=[], out_dir=out_dir
    )
    # Deliberately corrupt the checkpoint so this consumer fails.
    Path(out_dir, "consumers/broken/_checkpoint/offsets/0").write_text("garbage")
    write_tables(source, change_events=[UPDATE_EVENT | {"change_id": 2}])
    with pytest.raises(ExceptionGroup, match="consumers failed"):
        relay.cdc_fan_out(spark, source, consumers=["broken", "sound"], out_dir=out_dir)
    row_counts = {
        name: spark.read.parquet(f"{out_dir}/consumers/{name}").count()
        for name in ("broken", "sound", "audit")
    }
    assert row_counts == {"broken": 1, "sound": 2, "audit": 2}
