"""DuckDB reference queries for the jobs that update schemaless orders."""

from docloom.plans.json_queries_sql import WITH_DOCUMENTS

FIRST_ORDERS_PAID = f"""{WITH_DOCUMENTS}
    SELECT order_id, customer, CASE WHEN is_first THEN 'paid' ELSE status END AS status,
           is_first AS matched, is_first AND o.status IS DISTINCT FROM 'paid' AS modified
    FROM (SELECT *, customer IS NOT NULL AND line_id = min(line_id) OVER (PARTITION BY customer) AS is_first
          FROM shop_orders) o
"""
