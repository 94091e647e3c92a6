"""Jobs that generate, validate and serialize embeddings for movie plots and search prompts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import vectors
from docloom.functions.embedding import (
    TextModel,
    embed,
    embed_document_text,
    is_embeddable,
    word_hash_model,
)
from docloom.functions.json_edit import serialize
from docloom.session import resolve_output_folder
from docloom.sources.store import Store
from docloom.sources.tables import read_table, stream_table
from docloom.streaming.runner import run_append_stream

PROMPT_KINDS = ("vector", "hybrid")

log = logging.getLogger(__name__)


def with_plot_embedding(movies: DataFrame, model: TextModel) -> DataFrame:
    """Recompute ``plot_embedding``, setting it to null where the plot is missing, empty or too long."""
    return movies.withColumn(
        "plot_embedding", embed_document_text(F.col("plot"), model)
    )


def _select_embeddings(movies: DataFrame) -> DataFrame:
    return movies.selectExpr(
        "_id AS movie_id",
        "array_size(plot_embedding) AS dimensions",
        "plot_embedding AS embedding",
    )


def _compute_coverage(movies: DataFrame) -> DataFrame:
    has_embedding = F.col("plot_embedding").isNotNull()
    has_embeddable_plot = is_embeddable(F.col("plot"))
    return movies.agg(
        F.count("*").alias("total_documents"),
        F.count_if(has_embedding).alias("with_embedding"),
        F.count_if(has_embeddable_plot).alias("embeddable"),
        F.count_if(has_embeddable_plot & ~has_embedding).alias("missing_embedding"),
        F.count_if(~has_embeddable_plot & has_embedding).alias("unexpected_embedding"),
    )


def embed_plots(
    spark: SparkSession,
    data_dir: str,
    *,
    model: TextModel = word_hash_model,
    out_dir: str | None = None,
) -> DataFrame:
    """Embed the plots, overwrite the stored movies, and log coverage counts and a sample document."""
    saved_movies = Store(spark, out_dir).save(
        "movies", with_plot_embedding(read_table(spark, data_dir, "movies"), model)
    )
    coverage = _compute_coverage(saved_movies).first()
    log.info(
        "%d of %d documents have an embedding",
        coverage.with_embedding,
        coverage.total_documents,
    )
    for (example,) in (
        saved_movies.filter("plot_embedding IS NOT NULL")
        .select(serialize(F.struct("*"), pretty=True))
        .take(1)
    ):
        log.info("an embedded document: %s", example)
    return _select_embeddings(saved_movies)


def embed_plots_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: TextModel = word_hash_model,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Embed the plots in a stream of movies and append the movies to a stored collection."""
    embedded_movies = with_plot_embedding(
        stream_table(spark, data_dir, "movies"), model
    )
    return _select_embeddings(
        run_append_stream(
            embedded_movies, f"{resolve_output_folder(spark, out_dir)}/movies", every
        )
    )


def embed_prompts(
    spark: SparkSession, data_dir: str, *, model: TextModel = word_hash_model
) -> DataFrame:
    """Embed each search prompt as a JSON query vector, using the same model as for the plots."""
    prompts = read_table(spark, data_dir, "search_requests").filter(
        F.col("kind").isin(*PROMPT_KINDS)
    )
    vector = F.col("vector")
    return prompts.withColumn("vector", embed(F.col("query_text"), model)).select(
        "request_id",
        F.array_size(vector).alias("dimensions"),
        vectors.vector_text(vector).alias("vector_text"),
    )


def embedding_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of actual and expected embedding counts in the source movies."""
    return _compute_coverage(read_table(spark, data_dir, "movies"))


def vector_check(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = vectors.DIMENSIONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate every stored vector against the index definition and quarantine invalid ones with the reason."""
    vector = F.col("plot_embedding")
    validation_results = read_table(spark, data_dir, "movies").select(
        F.col("_id").alias("movie_id"),
        vectors.verdict(vector, dimensions).alias("verdict"),
        vector,
    )
    Store(spark, out_dir).save(
        "quarantine", validation_results.filter(F.col("verdict") != "ok")
    )
    norm = F.when(F.col("verdict").isin("ok", "zero"), vectors.norm(vector))
    return validation_results.select(
        "movie_id",
        "verdict",
        F.array_size(vector).alias("dimensions"),
        norm.alias("norm"),
    )


def vector_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored vector to JSON and parse it back to the same float32 values."""
    return (
        read_table(spark, data_dir, "movies")
        .withColumn("vector_text", vectors.vector_text(F.col("plot_embedding")))
        .withColumn("parsed", vectors.parse_vector(F.col("vector_text"), "float"))
        .selectExpr(
            "_id AS movie_id",
            "array_size(parsed) AS dimensions",
            "parsed",
            "vector_text",
        )
    )
