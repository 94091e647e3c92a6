"""Serialization of change events to and from keyed JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.json_edit import build_json_object, quote_json_string
from docloom.functions.times import epoch_seconds, from_epoch_seconds
from docloom.operators.documents import with_untrusted
from docloom.operators.stages import with_computed

# Change metadata sent as headers, so messages can be counted and routed without parsing the value.
HEADERS = {
    "change_id": "bigint",
    "operation_type": "string",
    "document_id": "string",
    "cluster_time": "timestamp_ntz",
    "payload_bytes": "bigint",
}


def payload_bytes() -> Column:
    """Return the total size in bytes of the documents in a change event."""
    payload = F.concat_ws(
        "", "full_document", "full_document_before_change", "updated_fields"
    )
    return F.octet_length(payload).cast("bigint")


def to_messages(changes: DataFrame) -> DataFrame:
    """Serialize each change event as a message keyed by document ID.

    Stored JSON strings are embedded verbatim, and null fields are omitted.
    """
    key = build_json_object({"_id": quote_json_string(F.col("document_id"))})
    update_description = build_json_object(
        {
            "updatedFields": F.col("updated_fields"),
            "removedFields": F.to_json("removed_fields"),
        }
    )
    # Consumers expect the message fields in this order.
    value = build_json_object(
        {
            "operationType": quote_json_string(F.col("operation_type")),
            "database": quote_json_string(F.col("db")),
            "collection": quote_json_string(F.col("coll")),
            "documentKey": F.when(F.col("document_id").isNotNull(), key),
            "fullDocument": F.col("full_document"),
            "fullDocumentBeforeChange": F.col("full_document_before_change"),
            "updateDescription": F.when(
                F.col("has_update_description"), update_description
            ),
            "clusterTime": epoch_seconds(F.col("cluster_time")).cast("string"),
        }
    )
    headers = F.map_from_arrays(
        F.lit(list(HEADERS)), F.array(*(F.col(name).cast("string") for name in HEADERS))
    )
    changes_with_size = changes.withColumn("payload_bytes", payload_bytes())
    return changes_with_size.select(
        key.alias("key"), value.alias("value"), headers.alias("headers")
    )


def _typed_header(name: str) -> Column:
    return F.col("headers")[name].try_cast(HEADERS[name])


def with_header_columns(messages: DataFrame) -> DataFrame:
    """Add a typed column for each header in ``HEADERS``."""
    return messages.withColumns({name: _typed_header(name) for name in HEADERS})


def from_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, adding the change event columns (documents as variants) and a ``readable`` flag.

    For messages without headers, ``cluster_time`` has only second precision.
    """
    body, key = F.col("_body"), F.col("_key")

    def extract_document(path: str) -> Column:
        return F.when(
            ~json_read.is_null_or_missing(body, path), json_read.get_path(body, path)
        )

    operation = json_read.string_only(body, "$.operationType")
    body_cluster_time = from_epoch_seconds(json_read.number_only(body, "$.clusterTime"))
    return (
        messages.transform(with_untrusted, "_key", "key")
        .transform(with_untrusted, "_body", "value")
        .transform(
            with_computed,
            "readable",
            json_read.members(key).isNotNull() & operation.isNotNull(),
        )
        .select(
            *messages.columns,
            "readable",
            operation.alias("operation_type"),
            json_read.string_only(key, "$._id").alias("document_id"),
            extract_document("$.fullDocument").alias("full_document"),
            extract_document("$.fullDocumentBeforeChange").alias(
                "full_document_before_change"
            ),
            extract_document("$.updateDescription.updatedFields").alias(
                "updated_fields"
            ),
            F.try_variant_get(
                body, "$.updateDescription.removedFields", "array<string>"
            ).alias("removed_fields"),
            F.coalesce(_typed_header("cluster_time"), body_cluster_time).alias(
                "cluster_time"
            ),
        )
    )
