"""DuckDB reference queries for the exact vector searches, using brute-force scoring of every request-movie pair."""

from docloom.plans.embeddings_sql import vector_validation_sql
from docloom.plans.text_search_sql import WITH_INDEX

_WITH_SCORES = f"""{WITH_INDEX}, asked AS MATERIALIZED (
        SELECT request_id, kind, vector
        FROM (SELECT *, CASE WHEN json_valid(query_vector) AND NOT contains(query_vector, '"')
                             THEN try_cast(query_vector AS DOUBLE[]) END AS vector
              FROM search_requests)
        WHERE {vector_validation_sql("vector")} = 'ok'
    ), usable AS MATERIALIZED (
        SELECT _id AS movie_id, title, year, plot_embedding::DOUBLE[] AS embedding
        FROM movies WHERE {vector_validation_sql("plot_embedding")} = 'ok'
    ), scores AS (
        SELECT request_id, kind, movie_id, title, year, list_cosine_similarity(vector, embedding) AS score
        FROM asked, usable
    )
"""
_RANK_EXPR = "(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, movie_id))::INT AS rank"

TEN_NEAREST = f"""{_WITH_SCORES}
    SELECT request_id, {_RANK_EXPR}, movie_id, score, 1 - score AS cosine_distance, title, year
    FROM scores WHERE kind = 'vector' QUALIFY rank <= 10
"""

FIVE_NEAREST = f"""{_WITH_SCORES}
    SELECT request_id, {_RANK_EXPR}, movie_id, score, title FROM scores WHERE kind = 'vector' QUALIFY rank <= 5
"""

HYBRID_NEAREST = f"""{_WITH_SCORES}, candidates AS (
        SELECT request_id, movie_id, count(*)::INT AS matched_terms
        FROM request_terms JOIN postings ON query_term = term AND postings.field = 'plot'
        WHERE kind = 'hybrid' GROUP BY ALL
    )
    SELECT request_id, {_RANK_EXPR}, movie_id, score, matched_terms, title
    FROM scores JOIN candidates USING (request_id, movie_id) QUALIFY rank <= 10
"""
