"""DuckDB reference queries for the text search jobs."""

import string


def _tokenize_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}]+')"


def _map_to_ascii_sql(term_expr: str) -> str:
    """Build SQL that maps a term pair's ``letters`` to ASCII, because DuckDB computes edit distance in bytes."""
    return f"translate({term_expr}, letters, '{string.ascii_letters}{string.digits}')"


WITH_INDEX = f"""
    WITH texts AS (
        SELECT _id AS movie_id, 'title' AS field, title AS text FROM movies
        UNION ALL SELECT _id, 'plot', plot FROM movies
        UNION ALL SELECT _id, 'fullplot', fullplot FROM movies
        UNION ALL SELECT _id, 'genres', unnest(genres) FROM movies
    ), postings AS (
        SELECT field, term, movie_id, count(*) AS term_frequency
        FROM (SELECT movie_id, field, unnest({_tokenize_sql("text")}) AS term FROM texts) GROUP BY ALL
    ), dictionary AS (
        SELECT field, term, count(*) AS document_frequency, sum(term_frequency)::BIGINT AS occurrences
        FROM postings GROUP BY ALL
    ), request_terms AS (
        SELECT request_id, kind, search_path AS field, fuzzy IS TRUE AS is_fuzzy,
               match_criteria IS NOT DISTINCT FROM 'all' AS match_all, len(terms) AS wanted, unnest(terms) AS query_term
        FROM (SELECT *, list_distinct({_tokenize_sql("query_text")}) AS terms FROM search_requests)
    ), near AS (
        SELECT *, levenshtein({_map_to_ascii_sql("query_term")}, {_map_to_ascii_sql("term")}) AS edits
        FROM (SELECT *, array_to_string(list_distinct(string_split(query_term || term, '')), '') AS letters
              FROM request_terms JOIN dictionary USING (field)
              WHERE kind = 'text' AND field <> 'genres'
                AND (query_term = term OR (is_fuzzy AND abs(length(query_term) - length(term)) <= 2)))
        WHERE edits <= 2
    )
"""


def _matches(condition: str) -> str:
    return f"""{WITH_INDEX}
        SELECT request_id, movie_id, title, year, plot, count(DISTINCT query_term)::INT AS matched_terms
        FROM near JOIN postings USING (field, term) JOIN movies ON _id = movie_id WHERE {condition}
        GROUP BY request_id, movie_id, title, year, plot, match_all, wanted
        HAVING NOT match_all OR matched_terms = wanted
    """


ANY_TERM_MATCHES = _matches("NOT is_fuzzy AND NOT match_all")
ALL_TERMS_MATCHES = _matches("NOT is_fuzzy AND match_all")
FUZZY_ANY_TERM_MATCHES = _matches("is_fuzzy AND NOT match_all")
FUZZY_ALL_TERMS_MATCHES = _matches("is_fuzzy AND match_all")

BEST_MATCHES = f"""{WITH_INDEX}, lengths AS (
        SELECT field, movie_id, sum(term_frequency) AS length,
               count(*) OVER (PARTITION BY field) AS n, avg(sum(term_frequency)) OVER (PARTITION BY field) AS mean
        FROM postings GROUP BY field, movie_id
    ), scored AS (
        SELECT request_id, movie_id,
               sum(ln(1 + (n - document_frequency + 0.5) / (document_frequency + 0.5))
                   * 2.2 * term_frequency / (term_frequency + 1.2 * (0.25 + 0.75 * length / mean))) AS score
        FROM near JOIN postings USING (field, term) JOIN lengths USING (field, movie_id) WHERE NOT is_fuzzy
        GROUP BY request_id, movie_id, match_all, wanted HAVING NOT match_all OR count(*) = wanted
    )
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, movie_id))::INT AS rank,
           movie_id, score
    FROM scored QUALIFY rank <= 10
"""

TERM_EXPANSIONS = f"""{WITH_INDEX}
    SELECT request_id, query_term, term, edits::INT AS edits, document_frequency FROM near WHERE is_fuzzy
"""

POSTINGS = f"{WITH_INDEX} SELECT postings.*, document_frequency FROM postings JOIN dictionary USING (field, term)"

DICTIONARY = f"{WITH_INDEX} SELECT * FROM dictionary"

MOVIES_IN_GENRES = """
    SELECT _id AS movie_id, title, year, genres,
           list_sort(list_intersect(genres, ['Action', 'Adventure', 'Sci-Fi'])) AS matched_genres
    FROM movies WHERE len(matched_genres) > 0
"""
