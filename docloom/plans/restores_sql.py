"""DuckDB reference queries for the restore jobs."""

from docloom.plans.json_queries_sql import WITH_DOCUMENTS

RESTORE_OVER_OLDER = f"""{WITH_DOCUMENTS}, presence AS (
        SELECT db, coll, document_id,
               bool_or(backup_run = '20240513_000000') AS in_old, bool_or(backup_run = '20240520_000000') AS in_new
        FROM docs WHERE db NOT IN ('admin', 'local', 'config') GROUP BY ALL
    ), counts AS (
        SELECT db, coll, count(*) FILTER (in_old) AS older, count(*) FILTER (in_new) AS newer,
               count(*) FILTER (in_old AND in_new) AS shared
        FROM presence WHERE in_old OR in_new GROUP BY ALL
    )
    SELECT false AS drop_existing, db, coll, older AS documents_before, newer - shared AS inserted, shared AS rejected,
           older + newer - shared AS documents_after
    FROM counts
    UNION ALL
    SELECT true, db, coll, older, newer, 0, CASE WHEN newer > 0 THEN newer ELSE older END FROM counts
"""
