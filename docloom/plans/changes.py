"""CDC jobs that rebuild and audit the orders collection from a backup and the subsequent change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import exact_json, json_read
from docloom.functions.shop import ORDERS, SHOP, order_fields
from docloom.operators import replay
from docloom.operators.diff import diff_snapshots
from docloom.operators.documents import with_body
from docloom.operators.stages import with_computed
from docloom.sources.change_feed import (
    filter_collection_changes,
    read_changes,
    stream_changes,
)
from docloom.sources.dumps import (
    COLLECTION_KEY,
    EARLIER_RUN,
    LATEST_RUN,
    read_collection_documents,
    read_backup_documents,
)
from docloom.sources.store import Store
from docloom.streaming.replica import (
    maintain_replica,
    maintain_status_totals,
    read_status_totals,
)
from docloom.streaming.runner import await_queries

_ORDER_FIELDS = ("customer", "status", "total")


def _read_order_backup(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    return read_collection_documents(spark, data_dir, run, SHOP, ORDERS)


def _filter_replayable_changes(changes: DataFrame) -> DataFrame:
    return (
        filter_collection_changes(changes, SHOP, ORDERS)
        .filter(F.col("document_id").isNotNull())
        .drop(*COLLECTION_KEY)
    )


def _replay_order_history(
    spark: SparkSession, data_dir: str, run: str, *passthrough_cols: str
) -> DataFrame:
    return replay.with_pre_post_images(
        _read_order_backup(spark, data_dir, run),
        _filter_replayable_changes(read_changes(spark, data_dir)),
        passthrough_cols,
    )


def _parse_orders(df: DataFrame) -> DataFrame:
    """Parse ``document`` into typed order columns and rename ``document_id`` to ``order_id``."""
    parsed = with_body(df, "document").withColumnRenamed("document_id", "order_id")
    return parsed.select("*", *order_fields(F.col("body"), *_ORDER_FIELDS))


def cdc_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply all changes and save the resulting orders. Changes without a document id go to a separate table."""
    changes = read_changes(spark, data_dir)
    replica = replay.apply_changes(
        replay.init_replica(_read_order_backup(spark, data_dir, run)),
        _filter_replayable_changes(changes),
    )
    with Store(spark, out_dir).publish() as draft:
        saved_orders = draft.replace(ORDERS, replay.get_live_documents(replica))
        draft.replace(
            "changes_without_id",
            filter_collection_changes(changes, SHOP, ORDERS).filter(
                "document_id IS NULL"
            ),
        )
    member_names = json_read.member_names(F.col("body")).alias("members")
    return _parse_orders(saved_orders).select(
        "order_id", *_ORDER_FIELDS, member_names, "last_change_id", "document"
    )


def cdc_apply_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a stored replica of the orders from a change stream with late and duplicate events."""
    store = Store(spark, out_dir)
    await_queries(
        maintain_replica(
            _read_order_backup(spark, data_dir, run),
            _filter_replayable_changes(stream_changes(spark, data_dir)),
            store,
            every,
        )
    )
    return _parse_orders(replay.get_live_documents(store.read("replica"))).select(
        "order_id", *_ORDER_FIELDS, "last_change_id"
    )


def order_status_totals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the order count and total per status, retracting the old values of updated and deleted orders."""
    store = Store(spark, out_dir)
    changes = _filter_replayable_changes(stream_changes(spark, data_dir))
    await_queries(
        maintain_status_totals(
            _read_order_backup(spark, data_dir, run), changes, store, every
        )
    )
    return read_status_totals(store)


def cdc_post_images(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Return every insert, replace and update with its full post-image, which the feed omits for updates."""
    post_images = (
        _replay_order_history(spark, data_dir, run)
        .filter("operation_type <> 'delete'")
        .withColumnRenamed("after", "document")
    )
    return _parse_orders(post_images).select(
        "change_id", "order_id", "operation_type", *_ORDER_FIELDS, "document"
    )


def cdc_pre_images(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Return every update, replace and delete with its pre-image from the feed, falling back to the replayed one."""
    feed_image = F.col("full_document_before_change")
    replayed_image = F.col("before")
    image_source = (
        F.when(feed_image.isNotNull(), "feed")
        .when(replayed_image.isNotNull(), "replay")
        .otherwise("none")
    )
    pre_images = (
        _replay_order_history(spark, data_dir, run, "full_document_before_change")
        .filter("operation_type <> 'insert'")
        .withColumns(
            {
                "image_source": image_source,
                "document": F.coalesce(feed_image, replayed_image),
            }
        )
    )
    return _parse_orders(pre_images).select(
        "change_id", "order_id", "image_source", *_ORDER_FIELDS, "document"
    )


def cdc_gap_check(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Return events that are inconsistent with the replayed state, indicating that an earlier event was lost."""
    is_insert = F.col("operation_type") == "insert"
    feed_image = F.col("full_document_before_change")
    replayed_image = F.col("before")
    problem = (
        F.when(is_insert, F.when(replayed_image.isNotNull(), "already_present"))
        .when(replayed_image.isNull(), "not_present")
        .when(
            ~exact_json.json_equals(F.col("claimed"), F.col("found")), "image_differs"
        )
    )

    def normalize_if_different(image: Column) -> Column:
        return F.when(feed_image != replayed_image, F.to_json(exact_json.parse(image)))

    return (
        _replay_order_history(spark, data_dir, run, "full_document_before_change")
        .withColumns(
            {
                "claimed": normalize_if_different(feed_image),
                "found": normalize_if_different(replayed_image),
            }
        )
        .transform(with_computed, "problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("change_id", F.col("document_id").alias("order_id"), "problem")
    )


def cdc_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field set or removed by an update, with its old and new values as JSON strings."""
    updates = filter_collection_changes(
        read_changes(spark, data_dir), SHOP, ORDERS, ["update"]
    ).dropDuplicates(["change_id"])
    pre_image = F.col("image")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    return (
        updates.withColumn(
            "image", json_read.members(exact_json.parse("full_document_before_change"))
        )
        .select(
            "change_id", "document_id", "image", F.inline(replay.parse_field_writes())
        )
        .withColumns(
            {
                "old_value": F.to_json(pre_image[F.col("member")]),
                "new_value": F.to_json("value"),
            }
        )
        .select(
            "change_id",
            exact_json.unmask_string(F.col("member")).alias("field"),
            F.col("document_id").alias("order_id"),
            F.when(new_value.isNull(), "removed").otherwise("set").alias("action"),
            F.when(
                pre_image.isNotNull(), ~exact_json.json_equals(old_value, new_value)
            ).alias("changed"),
            exact_json.unmask_json(old_value).alias("old_value"),
            exact_json.unmask_json(new_value).alias("new_value"),
        )
    )


def order_status_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Save each order's status history with validity intervals (SCD Type 2)."""
    changes = _filter_replayable_changes(read_changes(spark, data_dir))
    history = replay.build_field_history(
        _read_order_backup(spark, data_dir, run), changes, "status"
    ).selectExpr(
        "document_id AS order_id",
        "int(version) AS version",
        "value AS status",
        "valid_from",
        "valid_to",
    )
    return Store(spark, out_dir).save("status_history", history)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_run: str = EARLIER_RUN,
    new_run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Diff two backups across all collections and save the result as a change log.

    The saved log includes the new values of updated fields; the returned DataFrame lists only their names.
    """
    old_snapshot = read_backup_documents(spark, data_dir, old_run)
    new_snapshot = read_backup_documents(spark, data_dir, new_run)
    change_log = Store(spark, out_dir).save(
        "change_log",
        diff_snapshots(old_snapshot, new_snapshot, [*COLLECTION_KEY, "document_id"]),
    )
    return change_log.withColumn(
        "updated_fields", json_read.member_names(json_read.parse("updated_fields"))
    )
