"""Enrich orders with nested product and warehouse records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.operators.lookup import lookup
from docloom.operators.stages import set_fields, run_sql_stage, unset_fields

# Both lookups as SQL stages. Each entry is (table name for the previous stage's output, SQL statement).
SQL_LOOKUPS = (
    (
        "orders",
        """
        SELECT o.*, coalesce(p.matches, array()) AS products_v1
        FROM orders o LEFT JOIN (
            SELECT value.product_id, sort_array(collect_list(struct(_id, struct(value) AS element))).element AS matches
            FROM products WHERE value.product_id IN (SELECT DISTINCT value.product_id FROM orders)
            GROUP BY value.product_id
        ) p ON o.value.product_id <=> p.product_id
        """,
    ),
    (
        "orders_with_products",
        """
        SELECT o.*, coalesce(w.matches, array()) AS warehouses_v1
        FROM orders_with_products o LEFT JOIN (
            SELECT value.region, sort_array(collect_list(struct(_id, struct(value) AS element))).element AS matches
            FROM warehouses WHERE value.region IN (SELECT DISTINCT value.region FROM orders_with_products)
            GROUP BY value.region
        ) w ON o.value.region <=> w.region
        """,
    ),
)


def build_value_struct(*fields: str) -> Column:
    """Build a ``{value: {...}}`` struct with every field present, even when ``value`` itself is null."""
    return F.struct(
        F.struct(*(F.col(f"value.{name}").alias(name) for name in fields)).alias(
            "value"
        )
    )


def _nest_dependencies(orders: DataFrame) -> DataFrame:
    lookup_cols = ("products_v1", "warehouses_v1")
    return (
        orders.transform(unset_fields, "dependencies")
        .transform(
            set_fields, {f"dependencies.{name}": F.col(name) for name in lookup_cols}
        )
        .transform(unset_fields, *lookup_cols)
    )


def enrich(orders: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Replace ``dependencies`` using document semantics: null keys match, and no match yields an empty array."""
    element = F.struct("value")
    return (
        orders.transform(
            lookup,
            products,
            "value.product_id",
            "value.product_id",
            "products_v1",
            element,
        )
        .transform(
            lookup, warehouses, "value.region", "value.region", "warehouses_v1", element
        )
        .transform(_nest_dependencies)
    )


def enrich_with_sql_semantics(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Replace ``dependencies`` using SQL semantics: null keys never match, and no match yields null."""
    options = {"null_matches": False, "empty_as_null": True}
    product = build_value_struct("product_id", "description")
    warehouse = build_value_struct("region", "warehouse")
    return (
        orders.transform(
            lookup,
            products,
            "value.product_id",
            "value.product_id",
            "products_v1",
            product,
            **options,
        )
        .transform(
            lookup,
            warehouses,
            "value.region",
            "value.region",
            "warehouses_v1",
            warehouse,
            **options,
        )
        .transform(_nest_dependencies)
    )


def enrich_with_statements(
    orders: DataFrame,
    collections: Mapping[str, DataFrame],
    lookups: Sequence[tuple[str, str]] = SQL_LOOKUPS,
) -> DataFrame:
    """Replace ``dependencies`` using SQL stages, which must add the columns ``products_v1`` and ``warehouses_v1``."""
    for input_name, statement in lookups:
        orders = run_sql_stage(orders, statement, input_name, collections)
    return _nest_dependencies(orders)
