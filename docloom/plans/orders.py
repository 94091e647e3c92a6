"""Jobs on the typed order, product and warehouse collections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.json_edit import serialize
from docloom.functions.values import matches
from docloom.operators import enrichment
from docloom.operators.lookup import join_on_key, lookup
from docloom.operators.merge import check_source_keys, get_upsert_rows
from docloom.operators.ordered import with_position
from docloom.session import materialize, resolve_output_folder
from docloom.sources.archives import generate_run_name
from docloom.sources.json_files import PART_BYTES, write_array_document
from docloom.sources.store import Draft, Store
from docloom.sources.tables import read_table, stream_table
from docloom.streaming.orders import maintain_enriched_orders
from docloom.streaming.runner import await_queries


def _read_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name) for name in ("products", "warehouses")
    }


def _read_stored_orders(draft: Draft, data_dir: str) -> DataFrame:
    if not draft.has("orders"):
        draft.replace("orders", read_table(draft.spark, data_dir, "order_docs"))
    return draft.read("orders")


def enrich_orders_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Nest each order's products and warehouses under ``dependencies`` and merge the result into the stored orders.

    ``where`` filters which orders are enriched and written. Existing dependencies are fully overwritten, so the job
    is idempotent.
    """
    catalog = _read_catalog(spark, data_dir)
    with Store(spark, out_dir).publish() as draft:
        if where is None:
            source_orders = (
                draft.read("orders")
                if draft.has("orders")
                else read_table(spark, data_dir, "order_docs")
            )
            merged = draft.replace(
                "orders", enrichment.enrich(source_orders, **catalog)
            )
        else:
            source_orders = _read_stored_orders(draft, data_dir).filter(where)
            merged = draft.upsert(
                "orders", enrichment.enrich(source_orders, **catalog), ["_id"]
            )
        check_source_keys(source_orders, merged, "_id")
    return draft.read("orders")


def enrich_new_orders_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    lookups: Sequence[tuple[str, str]] = enrichment.SQL_LOOKUPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Enrich orders with null ``dependencies`` using SQL stages and upsert them into the stored orders.

    ``lookups`` holds ``(input_name, statement)`` pairs. Each statement reads the previous stage as ``input_name``.
    """
    with Store(spark, out_dir).publish() as draft:
        stored = _read_stored_orders(draft, data_dir)
        enriched = enrichment.enrich_with_statements(
            stored.filter("dependencies IS NULL"),
            _read_catalog(spark, data_dir),
            lookups,
        )
        draft.upsert(
            "orders",
            get_upsert_rows(
                stored, materialize(enriched.select("_id", "dependencies"))
            ),
            ["_id"],
        )
    return draft.read("orders")


def enrich_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order as pretty-printed JSON with its products and warehouses, using JSON null where none match."""
    orders = enrichment.enrich_with_sql_semantics(
        read_table(spark, data_dir, "order_docs"), **_read_catalog(spark, data_dir)
    )
    value = enrichment.build_value_struct("product_id", "region").value
    document = F.struct(F.col("pk").alias("__pk"), value.alias("value"), "dependencies")
    return orders.select(
        F.col("_id").alias("order_id"),
        F.zeroifnull(F.array_size("dependencies.products_v1"))
        .cast("bigint")
        .alias("product_count"),
        F.zeroifnull(F.array_size("dependencies.warehouses_v1"))
        .cast("bigint")
        .alias("warehouse_count"),
        serialize(document, pretty=True).alias("document"),
    )


def enrich_orders_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich orders as they arrive and upsert them into a stored collection."""
    store = Store(spark, out_dir)
    order_stream = stream_table(spark, data_dir, "order_docs")
    await_queries(
        maintain_enriched_orders(
            order_stream, store=store, every=every, **_read_catalog(spark, data_dir)
        )
    )
    return store.read("orders")


def orders_matching_products(
    spark: SparkSession, data_dir: str, *, pattern: str = "^widget"
) -> DataFrame:
    """Return each order with the products in its category whose name matches ``pattern`` (case-insensitive)."""
    matching_products = read_table(spark, data_dir, "products").filter(
        matches(F.col("name"), pattern, ignore_case=True)
    )
    orders = read_table(spark, data_dir, "order_docs").selectExpr(
        "_id AS order_id", "order_number", "category"
    )
    return lookup(
        orders,
        matching_products.select("_id", "name", "category"),
        "category",
        "category",
        "matching_products",
    )


def order_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity: report product ids with zero or multiple matches, and regions with no match."""

    def count_by_key(table: str, field: str, count_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.groupBy(F.col(field).alias("reference_value")).agg(
            F.count("*").alias(count_column)
        )

    def audit_references(kind: str, table: str, field: str) -> DataFrame:
        order_counts = count_by_key("order_docs", field, "order_count")
        match_counts = count_by_key(table, field, "match_count")
        return join_on_key(
            order_counts,
            match_counts,
            "reference_value",
            "reference_value",
            null_matches=True,
        ).select(
            F.lit(kind).alias("reference_kind"),
            "reference_value",
            "order_count",
            F.zeroifnull("match_count").alias("match_count"),
        )

    product_violations = audit_references(
        "product", "products", "value.product_id"
    ).filter("match_count <> 1")
    return product_violations.union(
        audit_references("region", "warehouses", "value.region").filter(
            "match_count = 0"
        )
    )


def dependency_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    part_bytes: int = PART_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Export products and warehouses as one JSON document each, and return the array elements with their positions.

    Each run creates a timestamped folder in ``out_dir``. ``part_bytes`` sets the size of the part each task writes.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/{generate_run_name()}"
    layouts = {
        "products_v1": ("products", "product_id", "description"),
        "warehouses_v1": ("warehouses", "region", "warehouse"),
    }
    products, warehouses = (
        read_table(spark, data_dir, table)
        .selectExpr("_id", f"value.{code} AS code", f"value.{label} AS label")
        .withColumn("member", F.lit(member))
        for member, (table, code, label) in layouts.items()
    )
    entries = materialize(
        with_position(products.union(warehouses), order=["_id"], keys=["member"])
    )
    for member, (_, code, label) in layouts.items():
        element = F.struct(
            F.struct(F.col("code").alias(code), F.col("label").alias(label)).alias(
                "value"
            )
        )
        elements = entries.filter(F.col("member") == member).select(
            "position", serialize(element).alias("element")
        )
        write_array_document(elements, member, folder, part_bytes)
    return entries.select("member", "position", "code", "label")
