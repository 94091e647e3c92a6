"""DuckDB reference queries for the load jobs."""

from docloom.plans.json_queries_sql import WITH_DOCUMENTS

LINE_VALIDATION_RESULTS = f"""{WITH_DOCUMENTS}
    SELECT line_id,
           CASE WHEN json_type(l.body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN document_id IS NULL THEN 'no_id'
                WHEN o.order_id IS NULL THEN 'duplicate'
                ELSE 'loaded' END AS verdict,
           document_id AS order_id, customer, status, total
    FROM lines l LEFT JOIN shop_orders o USING (line_id)
    WHERE backup_run = '20240520_000000' AND db = 'shop' AND coll = 'orders'
"""
