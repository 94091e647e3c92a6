"""Replaying a change feed over a backup.

Insert and replace store ``full_document`` and delete removes the document. Update sets the top-level members of
``updated_fields`` and then drops ``removed_fields``; an absent document starts as just its ``_id``. A null payload
counts as empty. ``key`` names the columns that identify a document and includes ``document_id``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions import exact_json, json_read
from docloom.functions.json_edit import quote_json_string
from docloom.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    preceding_max,
    preceding_sum,
)
from docloom.operators.stages import with_computed
from docloom.session import materialize

DOCUMENT_KEY = ("document_id",)
_EDITS_TYPE = "array<struct<member: string, change_id: bigint, value: string>>"
_WRITES_TYPE = "array<struct<member: string, value: variant>>"
_EVENT_COLUMNS = ("document_id", "change_id", "operation_type")
_PAYLOAD_COLUMNS = ("full_document", "updated_fields", "removed_fields")


def parse_field_writes() -> Column:
    """What an update does, as one ``(member, value)`` per name. Both are as ``exact_json.parse`` gives them.

    The value is null for a removal.
    """
    names = F.array_distinct(F.array_compact(F.coalesce("removed_fields", F.array())))
    removed = F.transform(names, lambda name: exact_json.mask_string(name))
    updated = F.coalesce(
        F.map_entries(json_read.members(exact_json.parse("updated_fields"))), F.array()
    )
    kept = F.filter(updated, lambda entry: ~F.array_contains(removed, entry.key))
    gone = F.transform(
        removed,
        lambda name: F.struct(
            name.alias("key"), F.lit(None).cast("variant").alias("value")
        ),
    )
    return F.concat(kept, gone).cast(_WRITES_TYPE)


def compact_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Condense the feed to one row per document.

    The row has the last whole-document event (``reset_id``, and ``document``, which is null after a delete) and the
    last write of each member (``edits``; an update of no member leaves one without a name). These are all maxima, so
    copies and arrival order do not matter and a busy document is condensed before the shuffle.
    """
    is_update = F.col("is_update")
    operation = F.col("operation_type")
    stored = F.when(operation != "delete", F.coalesce("full_document", F.lit("{}")))
    return (
        changes.withColumn("is_update", operation == "update")
        .select("*", F.inline_outer(F.when(is_update, parse_field_writes())))
        .withColumn("value", F.when(is_update, F.to_json("value")).otherwise(stored))
        .groupBy(*key, "is_update", "member")
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by("value", "change_id").alias("value"),
        )
        .groupBy(*key)
        .agg(
            F.max(F.when(~is_update, F.col("value"))).alias("document"),
            F.max(F.when(~is_update, F.col("change_id"))).alias("reset_id"),
            F.collect_list(
                F.when(is_update, F.struct("member", "change_id", "value"))
            ).alias("edits"),
        )
    )


def init_replica(documents: DataFrame, key: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
    """Backup documents as a replica that no change has touched.

    A replica row has the current ``document``, null once deleted, and the ``reset_id`` and ``edits`` that made it.
    Those let ``advance`` tell whether a late event still matters.
    """
    no_reset = F.lit(None).cast("bigint")
    no_edits = F.array().cast(_EDITS_TYPE)
    return documents.select(
        *key,
        F.col("doc").alias("document"),
        no_reset.alias("reset_id"),
        no_edits.alias("edits"),
    )


def apply_changes(
    replica: DataFrame, changes: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """The replica after more changes, which may be older than, or copies of, those it has seen."""
    net = compact_changes(changes, key).select(
        *key, F.struct("document", "reset_id", "edits").alias("net")
    )
    reset_id = F.greatest("reset_id", "net.reset_id")
    base = F.when(reset_id.eqNullSafe(F.col("reset_id")), F.col("document")).otherwise(
        F.col("net.document")
    )
    known = F.sort_array(
        F.concat(F.coalesce("edits", F.array()), F.coalesce("net.edits", F.array()))
    )

    def still_counts(edit: Column, place: Column) -> Column:
        following = F.get("known", place + 1)
        is_last_of_member = following.isNull() | ~following.member.eqNullSafe(
            edit.member
        )
        return is_last_of_member & F.coalesce(
            edit.change_id > F.col("reset_id"), F.lit(True)
        )

    return (
        replica.join(net, list(key), "full")
        .select(
            *key, base.alias("base"), reset_id.alias("reset_id"), known.alias("known")
        )
        .withColumn("edits", F.filter("known", still_counts))
        .transform(
            with_computed, "document", _apply_edits(F.col("base"), F.col("edits"))
        )
        .select(*key, "document", "reset_id", "edits")
    )


def _parse_base_fields(document: Column) -> Column:
    bare = F.to_json(F.struct(F.col("document_id").alias("_id")))
    return json_read.members(exact_json.parse(F.coalesce(document, bare)))


def _apply_edits(base: Column, edits: Column) -> Column:
    members = _parse_base_fields(base)
    kept = F.map_filter(
        members, lambda name, _: ~F.array_contains(edits.member, name).eqNullSafe(True)
    )
    written = F.filter(edits, lambda edit: edit.value.isNotNull())
    added = F.map_from_entries(
        F.transform(
            written, lambda edit: F.struct(edit.member, json_read.parse(edit.value))
        )
    )
    return F.when(F.size(edits) == 0, base).otherwise(
        exact_json.write(F.map_concat(kept, added))
    )


def get_live_documents(replica: DataFrame) -> DataFrame:
    """The documents that a replica holds, each with the last event applied to it."""
    last = F.greatest("reset_id", F.array_max("edits.change_id"))
    return (
        replica.filter(F.col("document").isNotNull())
        .withColumn("last_change_id", last)
        .drop("reset_id", "edits")
    )


def with_pre_post_images(
    documents: DataFrame, changes: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Each distinct change of one collection with the replayed document ``before`` and ``after`` it.

    Rows keep their ids, their operation and the columns in ``carry``. The history of a busy document is walked in
    slices, each from the state in which the slices before it end.
    """
    touched = (
        changes.select("document_id").distinct().join(documents, "document_id", "left")
    )
    starts = touched.select("document_id", F.col("doc").alias("full_document"))
    histories = OrderedGroups.of(
        changes.select(*_EVENT_COLUMNS, *_PAYLOAD_COLUMNS, *carry),
        DOCUMENT_KEY,
        ["change_id"],
        has_copies=True,
    )
    if histories.is_sliced:
        starts = starts.unionByName(
            _compute_slice_start_states(histories.rows, starts),
            allowMissingColumns=True,
        )
    return _walk(histories, starts).drop(SLICE_COLUMN)


def _compute_slice_start_states(changes: DataFrame, starts: DataFrame) -> DataFrame:
    """The document at the start of each slice, from replaying just the few events per slice that leave a trace."""
    sliced = changes.filter(F.col(SLICE_COLUMN).isNotNull())
    traces = compact_changes(sliced, [*DOCUMENT_KEY, SLICE_COLUMN]).select(
        F.explode(F.array_append("edits.change_id", F.col("reset_id"))).alias(
            "change_id"
        )
    )
    unsliced = {"part": F.col(SLICE_COLUMN), SLICE_COLUMN: F.lit(None).cast("int")}
    lasting = sliced.join(traces, "change_id", "semi").withColumns(unsliced)
    return (
        _walk(
            OrderedGroups(lasting, DOCUMENT_KEY, ["change_id"], is_sliced=False), starts
        )
        .groupBy("document_id", "part")
        .agg(F.min_by("before", "change_id").alias("full_document"))
        .withColumnRenamed("part", SLICE_COLUMN)
    )


def _walk(histories: OrderedGroups, starts: DataFrame) -> DataFrame:
    """Every slice needs a start row. That has no ``change_id``, so it sorts before the events.

    All JSON is read and printed here. Python only gets the text of each written member, and puts those together.
    """
    rows = histories.transform(
        lambda changes: changes.unionByName(starts, allowMissingColumns=True)
    ).in_order()
    operation = F.col("operation_type")
    whole = F.col("whole")
    stored = F.when(
        operation.isin("insert", "replace"), F.coalesce("full_document", F.lit("{}"))
    )
    writes = F.when(
        F.col("resets"), F.map_entries(_parse_base_fields(whole)).cast(_WRITES_TYPE)
    ).otherwise(parse_field_writes())

    def printed(write: Column) -> Column:
        text = exact_json.unmask_json(
            F.concat(
                quote_json_string(write.member), F.lit(":"), F.to_json(write.value)
            )
        )
        return F.struct(write.member.alias("member"), text.alias("text"))

    steps = (
        rows.withColumn("resets", ~operation.eqNullSafe("update"))
        .withColumn("whole", F.nvl2(operation, stored, "full_document"))
        .withColumn("writes", F.transform(writes, printed))
        .drop(*_PAYLOAD_COLUMNS)
    )
    return steps.mapInArrow(
        _add_images,
        f"{rows.drop(*_PAYLOAD_COLUMNS).schema.toDDL()}, before string, after string",
    )


def _add_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which a batch ends becomes a start row of the next."""
    carried = []
    for batch in batches:
        steps = pa.concat_batches([*carried, batch])
        standing = _latest_field_writes(
            steps["writes"], steps["resets"].to_numpy(False)
        )
        texts = pa.ListArray.from_arrays(
            standing.offsets, standing.values.field("text")
        )
        updated = pc.binary_join_element_wise("{", pc.binary_join(texts, ","), "}", "")
        images = pc.if_else(steps["resets"], steps["whole"], updated)
        ids = steps["change_id"]
        is_new_event = pc.coalesce(pc.not_equal(ids[1:], ids[:-1]), ids[1:].is_valid())
        state = {
            "resets": pa.array([True]),
            "whole": images[-1:],
            "writes": standing[-1:],
        }
        events = steps.drop_columns(list(state))[1:]
        yield events.append_column("before", images[:-1]).append_column(
            "after", images[1:]
        ).filter(is_new_event)
        carried = [
            pa.record_batch(
                [state.get(name, steps[name][-1:]) for name in steps.schema.names],
                steps.schema,
            )
        ]


def _latest_field_writes(writes: pa.ListArray, resets: np.ndarray) -> pa.ListArray:
    """For each step, the last write of every member since the last reset, unless that removed it."""
    flat = writes.flatten()
    steps = pc.list_parent_indices(writes).to_numpy()
    members = flat.field("member").dictionary_encode().indices.to_numpy()
    until = np.append(np.flatnonzero(resets), len(resets))[np.cumsum(resets)[steps]]
    by_member = np.argsort(members, kind="stable")
    earlier, later = np.stack([by_member[:-1], by_member[1:]])[
        :, np.diff(members[by_member]) == 0
    ]
    until[earlier] = np.minimum(until[earlier], steps[later])
    spans = (until - steps) * flat.field("text").is_valid().to_numpy(False)
    standing = np.repeat(np.arange(len(flat)), spans)
    at_step = np.arange(len(standing)) + (steps + spans - np.cumsum(spans))[standing]
    in_order = np.argsort(at_step, kind="stable")
    offsets = np.searchsorted(at_step[in_order], np.arange(len(resets) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, flat.take(standing[in_order]))


def build_field_history(
    documents: DataFrame, changes: DataFrame, member: str
) -> DataFrame:
    """The stretches in which each document exists with one ``value`` of a string member.

    They are numbered by ``version``. ``valid_from`` is null for one that began in the backup, ``valid_to`` for one
    that is still open.
    """

    def transitions(rows: DataFrame) -> DataFrame:
        existed = F.col("previous.exists").eqNullSafe(True)
        exists = F.col("exists")
        old = F.col("last_write.written")
        new = F.when(F.col("writes"), F.col("written")).otherwise(old)
        differing = rows.filter((existed != exists) | ~old.eqNullSafe(new))
        return differing.withColumns({"closes": existed, "opens": exists, "value": new})

    numbered = (
        OrderedGroups.of(
            materialize(_extract_field_events(documents, changes, member)),
            DOCUMENT_KEY,
            ["change_id"],
        )
        .with_earlier(
            previous=preceding_max(F.struct("change_id", "exists")),
            last_write=preceding_max(
                F.when(F.col("writes"), F.struct("change_id", "written"))
            ),
        )
        .transform(transitions)
        .with_earlier(opened=preceding_sum(F.col("opens").cast("int")))
        .result()
    )
    ends = F.array(
        F.when(F.col("closes"), F.col("opened")),
        F.when(F.col("opens"), F.col("opened") + 1),
    )
    is_start = F.col("version") > F.col("opened")
    return (
        numbered.withColumn("version", F.explode(F.array_compact(ends)))
        .groupBy("document_id", "version")
        .agg(
            F.max(F.when(is_start, F.col("value"))).alias("value"),
            F.max(F.when(is_start, F.col("cluster_time"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("cluster_time"))).alias("valid_to"),
        )
    )


def _extract_field_events(
    documents: DataFrame, changes: DataFrame, member: str
) -> DataFrame:
    """For the backup and each event: whether the document then ``exists``, and what it ``writes`` to the member."""
    operation = F.col("operation_type")
    backup = documents.selectExpr(
        "document_id", "'insert' AS operation_type", "doc AS full_document"
    )
    fields = F.when(F.col("write.value").isNotNull(), F.col("updated_fields"))
    source = F.when(operation == "update", fields).when(
        operation != "delete", F.col("full_document")
    )
    written = json_read.members(json_read.parse(source))[member]
    return (
        changes.unionByName(backup, allowMissingColumns=True)
        .withColumn(
            "write",
            F.get(
                F.filter(parse_field_writes(), lambda write: write.member == member), 0
            ),
        )
        .withColumn("written", written)
        .select(
            *("document_id", "change_id", "cluster_time"),
            (operation != "delete").alias("exists"),
            ((operation != "update") | F.col("write").isNotNull()).alias("writes"),
            json_read.string_only(F.col("written")).alias("written"),
        )
        .distinct()
    )
