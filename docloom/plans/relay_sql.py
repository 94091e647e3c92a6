"""DuckDB reference queries for the jobs that watch and relay the change feed."""

ORDER_CHANGES = """
    SELECT *, document_key._id AS order_id, update_description.updated_fields, update_description.removed_fields,
           coalesce('{"_id":' || to_json(order_id) || '}', '{}') AS message_key
    FROM change_events
    WHERE ns.db = 'shop' AND ns.coll = 'orders' AND operation_type IN ('insert', 'update', 'replace', 'delete')
"""

WATCHED_CHANGES = f"""
    SELECT change_id, operation_type, order_id, full_document, full_document_before_change,
           updated_fields, removed_fields, cluster_time
    FROM ({ORDER_CHANGES}) WHERE operation_type <> 'replace'
"""

MESSAGES = f"""
    SELECT message_key,
           concat(
               '{{"operationType":"', operation_type, '","database":"shop","collection":"orders"',
               CASE WHEN order_id IS NOT NULL THEN ',"documentKey":' || message_key END,
               ',"fullDocument":' || full_document,
               ',"fullDocumentBeforeChange":' || full_document_before_change,
               CASE WHEN update_description IS NOT NULL THEN concat(
                   ',"updateDescription":{{',
                   concat_ws(',', '"updatedFields":' || updated_fields, '"removedFields":' || to_json(removed_fields)),
                   '}}'
               ) END,
               ',"clusterTime":', floor(epoch(cluster_time))::BIGINT, '}}'
           ) AS message_value
    FROM ({ORDER_CHANGES})
"""

DISTINCT_EVENTS = f"SELECT DISTINCT change_id, message_key, operation_type, cluster_time FROM ({ORDER_CHANGES})"

LOG_ENTRIES = f"""
    SELECT change_id,
           unnest(['change_seen', CASE WHEN payload_bytes > 4096 THEN 'publish_error' ELSE 'published' END])
               AS entry_type,
           operation_type, order_id, payload_bytes
    FROM (SELECT *, strlen(concat(full_document, full_document_before_change, updated_fields)) AS payload_bytes
          FROM ({ORDER_CHANGES}))
"""

CONSUMER_METRICS = f"""
    SELECT unnest(['inventory', 'analytics', 'email', 'audit']) AS consumer, *
    FROM (SELECT operation_type, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
                 count(DISTINCT order_id) AS documents, max(change_id) AS last_change_id
          FROM ({ORDER_CHANGES}) GROUP BY ALL)
"""

TIMELINE = f"""
    SELECT (row_number() OVER (ORDER BY change_id DESC))::INT AS position, *
    FROM (SELECT DISTINCT change_id, operation_type, order_id, cluster_time FROM ({ORDER_CHANGES}))
    QUALIFY position <= 80
"""

HOURLY_ACTIVITY = """
    SELECT date_trunc('hour', cluster_time) AS hour_start, ns.db, ns.coll, operation_type,
           count(DISTINCT change_id) AS changes, count(*) - count(DISTINCT change_id) AS redeliveries,
           count(DISTINCT change_id) FILTER (full_document_before_change IS NOT NULL) AS with_pre_image
    FROM change_events GROUP BY ALL
"""
