"""Jobs that apply partial updates to schemaless orders, preserving all other fields.

Jobs that save their result read the orders from ``out_dir`` if present and fall back to the backup otherwise, so
they can be chained on the same directory.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import exact_json, json_edit, json_read
from docloom.functions.shop import ORDERS, SHOP, order_field, order_fields
from docloom.operators.documents import with_body
from docloom.operators.merge import (
    SOURCE,
    match_sources,
    update_first_per_group,
    update_where,
)
from docloom.operators.stages import with_computed
from docloom.session import materialize
from docloom.sources.dumps import LATEST_RUN, read_collection_documents
from docloom.sources.store import Store

PATCHES_COLLECTION = "order_patches"
_STORED_COLUMNS = ("document_id", "line_id", "doc")

log = logging.getLogger(__name__)


def _read_current_orders(store: Store, data_dir: str, run: str) -> DataFrame:
    version = store.current()
    if version.has(ORDERS):
        return version.read(ORDERS).select(*_STORED_COLUMNS)
    return read_collection_documents(store.spark, data_dir, run, SHOP, ORDERS)


def _build_report(orders: DataFrame, *columns: Column | str) -> DataFrame:
    return with_body(orders).select(F.col("document_id").alias("order_id"), *columns)


def json_merge_patch(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Apply each order's patch per RFC 7396: objects merge recursively, null deletes a field, arrays are replaced."""
    patches = read_collection_documents(
        spark, data_dir, run, SHOP, PATCHES_COLLECTION
    ).selectExpr("document_id", "doc AS patch")
    orders = read_collection_documents(spark, data_dir, run, SHOP, ORDERS).join(
        patches, "document_id", "left"
    )
    body = F.col("body")
    return _build_report(
        orders.withColumn("doc", json_edit.merge_patch(F.col("doc"), F.col("patch"))),
        F.col("patch").isNotNull().alias("patched"),
        *order_fields(body, "status", "total", "city"),
        F.sort_array(json_read.member_paths(F.col("doc"), enter_arrays=False)).alias(
            "paths"
        ),
        F.col("doc").alias("document"),
    )


def merge_into_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Shallow-merge the patches into the stored orders. Unmatched patches go to a separate table."""
    store = Store(spark, out_dir)
    orders = materialize(_read_current_orders(store, data_dir, run))
    patches = materialize(
        read_collection_documents(spark, data_dir, run, SHOP, PATCHES_COLLECTION)
    )
    joined_orders = match_sources(
        orders, patches.join(orders, "document_id", "semi"), "document_id"
    )
    merged_doc = exact_json.write(
        json_edit.merge_top_level(
            exact_json.parse("doc"), exact_json.parse(f"{SOURCE}.doc")
        )
    )
    with store.publish() as draft:
        draft.replace("unmatched_patches", patches.join(orders, "document_id", "anti"))
        draft.replace(
            ORDERS,
            update_where(
                joined_orders, F.col(SOURCE).isNotNull(), {"doc": merged_doc}
            ).drop(SOURCE),
        )
    body = F.col("body")
    return _build_report(
        draft.read(ORDERS),
        F.col("matched").alias("merged"),
        *order_fields(body, "status", "total", "city"),
        json_read.member_names(body).alias("members"),
        F.col("doc").alias("document"),
    )


def update_orders_where(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "NEW",
    amount: float = 100,
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Add ``amount`` to the total of every order with the given status and a numeric total, and log the match count."""
    store, body = Store(spark, out_dir), F.col("body")
    should_update = (order_field(body, "status") == status) & order_field(
        body, "total"
    ).isNotNull()
    new_total = json_edit.add_to_number(json_read.get_path(body, "$.total"), amount)
    incremented_doc = exact_json.write(
        json_edit.set_member(exact_json.parse("doc"), ["total"], new_total)
    )
    # Leave totals that overflow a double unchanged, since the sum cannot be serialized.
    updated_doc = F.when(
        F.abs(order_field(body, "total")) < math.inf, incremented_doc
    ).otherwise(F.col("doc"))
    updated_orders = update_where(
        with_body(_read_current_orders(store, data_dir, run)),
        should_update,
        {"doc": updated_doc},
    )
    saved_orders = store.save(ORDERS, updated_orders.drop("body"))
    log.info("updated %d orders", saved_orders.filter("matched").count())
    return _build_report(
        saved_orders,
        F.col("matched").alias("updated"),
        *order_fields(body, "total"),
        F.col("doc").alias("document"),
    )


def update_one_per_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "paid",
    run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Set the status of each customer's first order only. ``modified`` indicates whether the status changed."""
    store, body = Store(spark, out_dir), F.col("body")
    orders = with_body(_read_current_orders(store, data_dir, run)).withColumn(
        "customer", order_field(body, "customer")
    )
    updated_doc = exact_json.write(
        json_edit.set_member(
            exact_json.parse("doc"), ["status"], exact_json.mask_string(status)
        )
    )
    is_modified = F.col("matched") & ~order_field(body, "status").eqNullSafe(status)
    updated_orders = update_first_per_group(
        orders, per="customer", order="line_id", values={"doc": updated_doc}
    )
    saved_orders = store.save(
        ORDERS,
        updated_orders.select(
            *_STORED_COLUMNS, "matched", is_modified.alias("modified")
        ),
    )
    return _build_report(
        saved_orders, *order_fields(body, "customer", "status"), "matched", "modified"
    )


def reshape_orders(
    spark: SparkSession, data_dir: str, *, run: str = LATEST_RUN
) -> DataFrame:
    """Drop ``orderId``, ``note`` and each line's ``_id``, and copy the shipping city to ``meta.delivery.city``."""
    body = F.col("body")
    pruned_body = json_edit.remove_in_elements(
        json_edit.remove_members(body, ["orderId", "note"]), "lines", ["_id"]
    )
    default_city = F.lit("unknown")
    city = F.nvl2(
        "city",
        json_read.get_path(body, "$.shipping.address.city"),
        default_city.cast("variant"),
    )
    return (
        with_body(read_collection_documents(spark, data_dir, run, SHOP, ORDERS))
        .withColumn("city", order_field(body, "city"))
        .transform(with_computed, "body", exact_json.parse("doc"))
        .transform(with_computed, "body", pruned_body)
        .withColumn(
            "document",
            exact_json.write(
                json_edit.set_member(body, ["meta", "delivery", "city"], city)
            ),
        )
        .select(
            F.col("document_id").alias("order_id"),
            F.coalesce("city", default_city).alias("city"),
            F.sort_array(
                F.array_distinct(json_read.member_paths(F.col("document")))
            ).alias("paths"),
            "document",
        )
    )
