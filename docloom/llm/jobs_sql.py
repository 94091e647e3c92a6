"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_BASE_CTES = r"""
    numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, coalesce(doc_id, 9223372036854775807) AS id,
               coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               string_split(coalesce(text, ''), chr(10)) AS lines
        FROM documents
    ),
    words AS (SELECT row, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered),
    lines AS (SELECT row, id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered)"""

REPEATED_PASSAGES = f"""
    WITH {_BASE_CTES},
    passages AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    starts AS (
        SELECT row, place, word, passage IS NOT NULL AND (
            id > min(id) OVER (PARTITION BY passage) OR place > min(place) OVER (PARTITION BY passage, row)
        ) AS is_later
        FROM passages
    ),
    marked AS (SELECT *, bool_or(is_later) OVER (PARTITION BY row ORDER BY place ROWS 19 PRECEDING) AS goes FROM starts)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM numbered LEFT JOIN marked USING (row) GROUP BY row, doc_id"""

SHARED_LINES = rf"""
    WITH {_BASE_CTES},
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ),
    marked AS (SELECT *, length(key) >= 10 AND id > min(id) OVER (PARTITION BY key) AS goes FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM numbered JOIN marked USING (row) GROUP BY row, doc_id"""

TEXT_STATISTICS = rf"""
    WITH {_BASE_CTES},
    passages AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 8 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    ),
    starts AS (SELECT *, count(passage) OVER (PARTITION BY row, passage) > 1 AS twice FROM passages),
    marked AS (SELECT *, bool_or(twice) OVER (PARTITION BY row ORDER BY place ROWS 7 PRECEDING) AS repeats FROM starts),
    by_word AS (
        SELECT row, doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
               coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
               count(word) FILTER (repeats) AS n_repeat_words
        FROM numbered LEFT JOIN marked USING (row) GROUP BY row, doc_id
    ),
    by_line AS (
        SELECT row, count(*) - count(DISTINCT line) AS copies
        FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
    )
    SELECT doc_id, n_words, word_chars, n_symbols, coalesce(copies, 0) AS n_dup_lines, n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM by_word LEFT JOIN by_line USING (row)"""
