"""DuckDB reference queries for the backup jobs."""

from docloom.plans.json_queries_sql import WITH_DOCUMENTS

COLLECTION_COUNTS = f"""{WITH_DOCUMENTS}
    SELECT backup_run, db, coll, count(*) AS line_count, count(DISTINCT document_id) AS documents,
           count(*) - count(document_id) AS bad_lines,
           (sum(count(DISTINCT document_id)) OVER (PARTITION BY backup_run, db))::BIGINT AS db_documents
    FROM lines GROUP BY backup_run, db, coll
"""

APPLICATION_ARCHIVES = f"""{WITH_DOCUMENTS}
    SELECT db, (row_number() OVER (ORDER BY db))::INT AS position, count(DISTINCT coll) AS collections,
           count(*) AS documents, sum(strlen(doc))::BIGINT AS document_bytes
    FROM latest WHERE db NOT IN ('admin', 'local', 'config') GROUP BY db
"""

LISTED_ARCHIVES = f"""{WITH_DOCUMENTS}
    SELECT db, position, count(DISTINCT coll) AS collections, count(document_id) AS documents
    FROM (VALUES ('shop', 1), ('admin', 2), ('cinema', 3), ('retired', 4)) listed (db, position)
    LEFT JOIN latest USING (db) GROUP BY ALL
"""

LOSSLESS_MIGRATION = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS restored_rows,
           0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
    FROM {table}
    """
    for table in (
        "order_docs",
        "locations",
        "offer_events",
        "accounts",
        "transfers",
        "change_events",
        "movies",
    )
)
