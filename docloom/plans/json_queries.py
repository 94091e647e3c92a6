"""Read-only jobs that query schemaless documents in a backup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.shop import ORDERS, SHOP, order_field, order_fields
from docloom.operators.documents import with_body
from docloom.operators.stages import with_computed
from docloom.sources.dumps import (
    COLLECTION_KEY,
    LATEST_RUN,
    read_collection_documents,
    read_backup_documents,
)

# Maximum size of a string returned by scalar extraction.
MAX_TEXT_BYTES = 4000
ORDER_PATHS = (
    "customer",
    "total",
    "note",
    "shipping",
    "shipping.address",
    "shipping.address.zip",
)


def find_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    statuses: Sequence[str] = ("NEW", "PAID"),
    minimum: float = 100,
    run: str = LATEST_RUN,
) -> DataFrame:
    """Return orders with a status in ``statuses``, a total of at least ``minimum`` and no shipping details."""
    body = F.col("body")
    return (
        with_body(read_collection_documents(spark, data_dir, run, SHOP, ORDERS))
        .filter(order_field(body, "status").isin(list(statuses)))
        .filter(order_field(body, "total") >= minimum)
        .filter(json_read.is_null_or_missing(body, "$.shipping"))
        .select(
            F.col("document_id").alias("order_id"),
            *order_fields(body, "customer", "status", "total"),
        )
    )


def json_value_extract(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Extract scalars from nested paths in each order, returning null for values that cannot be cast."""
    orders = read_collection_documents(spark, data_dir, run, SHOP, ORDERS)
    body = F.col("body")
    return with_computed(
        orders, "body", json_read.parse_numbers_as_strings("doc")
    ).select(
        F.col("document_id").alias("order_id"),
        json_read.lenient_text(body, "$.orderId", MAX_TEXT_BYTES).alias("order_number"),
        json_read.lenient_number(body, "$.total").alias("total"),
        json_read.lenient_text(body, "$.shipping.address.city", MAX_TEXT_BYTES).alias(
            "city"
        ),
        json_read.lenient_text(body, "$.lines[0].sku", MAX_TEXT_BYTES).alias(
            "first_sku"
        ),
        json_read.lenient_text(body, "$.note", MAX_TEXT_BYTES).alias("note"),
    )


def json_strict_types(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Extract each impression's offer id, weight and time, returning null unless the JSON type matches exactly."""
    body = F.col("body")
    return with_body(
        read_collection_documents(spark, data_dir, run, "ads", "impressions")
    ).select(
        F.col("document_id").alias("impression_id"),
        json_read.string_only(body, "$.offer.offerId").alias("offer_id"),
        json_read.number_only(body, "$.weight").alias("weight"),
        json_read.datetime_only(body, "$.time").alias("event_time"),
    )


def json_path_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Sequence[str] = ORDER_PATHS,
    run: str = LATEST_RUN,
) -> DataFrame:
    """Count the orders in which each dotted path is present, JSON null or missing."""
    body, path_stats = F.col("body"), []
    for path in paths:
        present_count = F.count_if(json_read.exists(body, f"$.{path}"))
        path_stats.append(
            F.struct(
                F.lit(path).alias("path"),
                F.count("*").alias("documents"),
                present_count.alias("present"),
                F.count_if(json_read.is_json_null(body, f"$.{path}")).alias(
                    "json_null"
                ),
                (F.count("*") - present_count).alias("missing"),
            )
        )
    orders = with_body(read_collection_documents(spark, data_dir, run, SHOP, ORDERS))
    return orders.agg(F.array(*path_stats).alias("tallies")).select(F.inline("tallies"))


def document_schema_profile(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Profile the paths and JSON types in each collection as a basis for defining typed schemas."""
    documents = read_backup_documents(spark, data_dir, run)
    # The documents are already partitioned by id, so the first aggregation needs no shuffle.
    return (
        documents.select(
            *COLLECTION_KEY, "document_id", F.inline(json_read.nodes(F.col("doc")))
        )
        .groupBy(
            *COLLECTION_KEY,
            "document_id",
            "path",
            json_read.json_type(F.col("value")).alias("json_type"),
        )
        .count()
        .groupBy(*COLLECTION_KEY, "path", "json_type")
        .agg(F.count("*").alias("documents"), F.sum("count").alias("occurrences"))
    )
