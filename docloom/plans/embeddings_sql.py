"""DuckDB reference queries for the vector validation jobs."""


def vector_validation_sql(vector: str) -> str:
    return f"""
        CASE WHEN {vector} IS NULL THEN 'missing'
             WHEN len({vector}) <> 384 THEN 'wrong_length'
             WHEN len([x FOR x IN {vector} IF isfinite(x)]) < 384 THEN 'bad_value'
             WHEN len([x FOR x IN {vector} IF x <> 0]) = 0 THEN 'zero'
             ELSE 'ok' END
    """


EMBEDDING_COVERAGE = """
    SELECT count(*) AS total_documents, count(*) FILTER (has) AS with_embedding, count(*) FILTER (should) AS embeddable,
           count(*) FILTER (should AND NOT has) AS missing_embedding,
           count(*) FILTER (has AND NOT should) AS unexpected_embedding
    FROM (SELECT plot_embedding IS NOT NULL AS has, coalesce(strlen(plot), 0) BETWEEN 1 AND 4000 AS should FROM movies)
"""

VECTOR_VALIDATION_RESULTS = f"""
    SELECT _id AS movie_id, {vector_validation_sql("plot_embedding")} AS verdict, len(plot_embedding)::INT AS dimensions,
           CASE WHEN verdict IN ('ok', 'zero') THEN sqrt(list_sum([x::DOUBLE * x FOR x IN plot_embedding])) END AS norm
    FROM movies
"""
