"""DuckDB reference queries for the jobs that read schemaless documents."""


def json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN json_extract_string(body, '{path}') END"


def json_number_sql(path: str) -> str:
    is_number = f"json_type(body, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract_string(body, '{path}')::DOUBLE END"


WITH_DOCUMENTS = f"""
    WITH lines AS (
        SELECT *, {json_string_sql("$._id")} AS document_id
        FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc END AS body FROM dump_lines)
    ), docs AS (
        SELECT * FROM lines WHERE document_id IS NOT NULL
        QUALIFY line_id = min(line_id) OVER (PARTITION BY backup_run, db, coll, document_id)
    ), latest AS (
        SELECT * FROM docs WHERE backup_run = '20240520_000000'
    ), shop_orders AS (
        SELECT line_id, document_id AS order_id, body,
               {json_string_sql("$.customer")} AS customer, {json_string_sql("$.status")} AS status, {json_number_sql("$.total")} AS total
        FROM latest WHERE db = 'shop' AND coll = 'orders'
    )
"""

UNSHIPPED_ORDERS = f"""{WITH_DOCUMENTS}
    SELECT order_id, customer, status, total FROM shop_orders
    WHERE status IN ('NEW', 'PAID') AND total >= 100 AND coalesce(json_type(body, '$.shipping'), 'NULL') = 'NULL'
"""

STRICT_IMPRESSIONS = rf"""{WITH_DOCUMENTS}
    SELECT document_id AS impression_id, {json_string_sql("$.offer.offerId")} AS offer_id, {json_number_sql("$.weight")} AS weight,
           CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?Z')
                THEN try_cast(stamp AS TIMESTAMP) END AS event_time
    FROM (SELECT *, {json_string_sql('$.time."$date"')} AS stamp FROM latest WHERE db = 'ads' AND coll = 'impressions')
"""

PATH_PRESENCE = WITH_DOCUMENTS + " UNION ALL ".join(
    f"""
    SELECT '{path}' AS path, count(*) AS documents, count(kind) AS present,
           count(*) FILTER (kind = 'NULL') AS json_null, count(*) - count(kind) AS missing
    FROM (SELECT json_type(body, '$.{path}') AS kind FROM shop_orders)
    """
    for path in (
        "customer",
        "total",
        "note",
        "shipping",
        "shipping.address",
        "shipping.address.zip",
    )
)
