"""Readers that flatten the document store's change feed.

``change_id`` defines event order, and rows with the same ID are duplicates. Rows may arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.sources.tables import read_table, stream_table

# Operations that modify a document. All others are notifications, such as drop or invalidate.
DOCUMENT_OPERATIONS = ("insert", "update", "replace", "delete")


def flatten(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "change_id",
        "operation_type",
        "ns.db",
        "ns.coll",
        "document_key._id AS document_id",
        "full_document",
        "full_document_before_change",
        "update_description IS NOT NULL AS has_update_description",
        "update_description.updated_fields",
        "update_description.removed_fields",
        "cluster_time",
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(read_table(spark, data_dir, "change_events"))


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(stream_table(spark, data_dir, "change_events"))


def filter_collection_changes(
    changes: DataFrame,
    db: str,
    coll: str,
    operations: Sequence[str] = DOCUMENT_OPERATIONS,
) -> DataFrame:
    """Filter changes to one collection and the given operation types."""
    return changes.filter(
        (F.col("db") == db)
        & (F.col("coll") == coll)
        & F.col("operation_type").isin(list(operations))
    )
