"""DuckDB reference queries for the order enrichment jobs."""


def _dependencies_sql(equality_op: str) -> str:
    return f"""{{
        'products_v1': (SELECT coalesce(list({{'value': p.value}} ORDER BY p._id), [])
                        FROM products p WHERE p.value.product_id {equality_op} o.value.product_id),
        'warehouses_v1': (SELECT coalesce(list({{'value': w.value}} ORDER BY w._id), [])
                          FROM warehouses w WHERE w.value.region {equality_op} o.value.region)
    }}"""


ENRICHED_ORDERS = f"SELECT * REPLACE ({_dependencies_sql('IS NOT DISTINCT FROM')} AS dependencies) FROM order_docs o"

NEW_ORDERS_ENRICHED = f"""
    SELECT * REPLACE ({_dependencies_sql("=")} AS dependencies) FROM order_docs o WHERE o.dependencies IS NULL
    UNION ALL
    SELECT * FROM order_docs WHERE dependencies IS NOT NULL
"""

MATCHING_PRODUCTS = """
    SELECT _id AS order_id, order_number, category,
           (SELECT coalesce(list({'_id': p._id, 'name': p.name, 'category': p.category} ORDER BY p._id), [])
            FROM products p
            WHERE p.category IS NOT DISTINCT FROM o.category AND regexp_matches(p.name, '^widget', 'i')
           ) AS matching_products
    FROM order_docs o
"""

REFERENCE_AUDIT = """
    WITH used AS (
        SELECT 'product' AS reference_kind, value.product_id AS reference_value FROM order_docs
        UNION ALL SELECT 'region', value.region FROM order_docs
    ), known AS (
        SELECT 'product' AS kind, value.product_id AS code FROM products
        UNION ALL SELECT 'region', value.region FROM warehouses
    )
    SELECT * FROM (
        SELECT reference_kind, reference_value, count(*) AS order_count,
               (SELECT count(*) FROM known WHERE kind = reference_kind AND code IS NOT DISTINCT FROM reference_value)
                   AS match_count
        FROM used GROUP BY reference_kind, reference_value
    ) WHERE match_count = 0 OR (reference_kind = 'product' AND match_count > 1)
"""

DEPENDENCY_ENTRIES = """
    SELECT 'products_v1' AS member, row_number() OVER (ORDER BY _id) AS position,
           value.product_id AS code, value.description AS label
    FROM products
    UNION ALL
    SELECT 'warehouses_v1', row_number() OVER (ORDER BY _id), value.region, value.warehouse FROM warehouses
"""
