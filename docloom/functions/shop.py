"""Typed field accessors for schemaless shop orders."""

from pyspark.sql import Column

from docloom.functions.json_read import number_only, string_only

SHOP, ORDERS = "shop", "orders"

_FIELDS = {
    "customer": (string_only, "$.customer"),
    "status": (string_only, "$.status"),
    "total": (number_only, "$.total"),
    "city": (string_only, "$.shipping.address.city"),
}


def order_field(order: Column, name: str) -> Column:
    """Extract a field from a parsed order, or null if it does not have the expected JSON type."""
    extract, path = _FIELDS[name]
    return extract(order, path)


def order_fields(order: Column, *names: str) -> list[Column]:
    return [order_field(order, name).alias(name) for name in names]
