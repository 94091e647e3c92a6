"""Jobs that search movies by the cosine similarity of their plot embeddings.

Movies and requests without a valid vector are excluded. Approximate searches use the index in ``index_dir``, building
it first if it is missing or the movie files have changed since it was built. ``probes`` is the number of index cells
scanned per query, and defaults to the value calibrated for the index.
"""

import operator
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.functions import vectors
from docloom.functions.embedding import TextModel, embed, is_embeddable
from docloom.functions.values import has_any
from docloom.operators import text_search
from docloom.operators.lookup import join_on_key, collect_ordered_list
from docloom.operators.nearest import exact_nearest, nearest_among_candidates
from docloom.operators.stages import with_computed
from docloom.operators.vector_index import (
    VectorIndex,
    build_vector_index,
    approx_knn_self_join,
    refresh_vector_index,
)
from docloom.operators.word_model import (
    embed_with_word_vectors,
    learn_word_vectors,
    explode_words,
)
from docloom.plans.embeddings import PROMPT_KINDS
from docloom.plans.text_search import get_movie_index
from docloom.session import materialize, run_concurrently, vector_batches
from docloom.sources.store import Draft, Store, Version
from docloom.sources.tables import (
    read_table,
    create_small_df,
    stream_table,
    get_table_fingerprint,
)
from docloom.streaming.runner import await_queries
from docloom.streaming.search import maintain_top_k_matches

PLOT_INDEX = "plot_vectors"
PROMPT_INDEX = "embedded_plots"
PLOT_INDEX_DEFINITION = {
    "kind": "vector",
    "similarity": "cosine",
    "path": "plot_embedding",
    "dimensions": vectors.DIMENSIONS,
}
_WORD_VECTORS_TABLE = f"{PROMPT_INDEX}.words"
_DETAIL_COLUMNS = ("title", "year", "genres", "fullplot")


def _to_index_items(movies: DataFrame, *columns: str) -> DataFrame:
    valid_movies = movies.filter(vectors.is_valid_vector(F.col("plot_embedding")))
    return valid_movies.selectExpr(
        "_id AS item_id", "plot_embedding AS vector", *columns
    )


def _read_queries_with_validation(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests").filter(
        F.col("kind") == kind
    )
    return with_computed(
        requests, "vector", vectors.parse_vector(F.col("query_vector"))
    ).select(
        F.col("request_id").alias("query_id"),
        "query_text",
        "vector",
        vectors.verdict(F.col("vector")).alias("verdict"),
    )


def _read_valid_queries(
    spark: SparkSession, data_dir: str, kind: str = "vector"
) -> DataFrame:
    return _read_queries_with_validation(spark, data_dir, kind).filter(
        F.col("verdict") == "ok"
    )


def _join_movies(matches: DataFrame, data_dir: str) -> DataFrame:
    """Enrich matches with movie columns. Only the small top-k result is joined to the wide movie rows."""
    with vector_batches(matches.sparkSession):
        top_matches = materialize(matches)
    joined = join_on_key(
        top_matches,
        read_table(matches.sparkSession, data_dir, "movies"),
        "item_id",
        "_id",
        "inner",
    )
    return joined.withColumnsRenamed({"query_id": "request_id", "item_id": "movie_id"})


def _is_index_current(version: Version, name: str, source: str) -> bool:
    return version.notes.get("index_sources", {}).get(name) == source


def _record_index_source(draft: Draft, name: str, source: str | None) -> None:
    draft.notes.setdefault("index_sources", {})[name] = source


def _run_approximate_search(
    spark: SparkSession,
    data_dir: str,
    k: int,
    probes: int | None,
    index_dir: str | None,
) -> DataFrame:
    """Search the plot index, building it first if it is missing or stale.

    An up-to-date index is never written to, so any number of searches can share it.
    """
    store = Store(spark, index_dir)
    fingerprint = get_table_fingerprint(spark, data_dir, "movies")
    if _is_index_current(version := store.current(), PLOT_INDEX, fingerprint):
        index = VectorIndex.load(version, PLOT_INDEX)
    else:
        settings = version.notes.get("indexes", {}).get(PLOT_INDEX, {})
        index = index_movies(
            read_table(spark, data_dir, "movies"), store, fingerprint, **settings
        )
    return index.search(_read_valid_queries(spark, data_dir), k, probes)


def _find_nearest_movies(
    spark: SparkSession,
    data_dir: str,
    k: int,
    probes: int | None,
    index_dir: str | None,
) -> DataFrame:
    matches = _join_movies(
        _run_approximate_search(spark, data_dir, k, probes, index_dir), data_dir
    )
    return matches.select("request_id", "rank", "movie_id", "score", *_DETAIL_COLUMNS)


def index_movies(
    movies: DataFrame, store: Store, source: str | None = None, **settings
) -> VectorIndex:
    """Build and store a vector index over ``movies``. ``settings`` overrides ``vector_index.DEFAULT_SETTINGS``."""
    with store.publish() as draft:
        _record_index_source(draft, PLOT_INDEX, source)
        return build_vector_index(
            draft, PLOT_INDEX, _to_index_items(movies), PLOT_INDEX_DEFINITION | settings
        )


def refresh_movie_index(
    store: Store, upserts: DataFrame, deleted_ids: DataFrame, source: str | None = None
) -> None:
    """Upsert new or re-embedded movies into the stored index and apply deletes by ``_id``, as one version.

    Movies whose vector is no longer valid are removed from the index. Pass the ``get_table_fingerprint`` result for
    the updated table as ``source`` so that the search jobs treat the index as up to date.
    """
    invalid_ids = upserts.filter(
        ~vectors.is_valid_vector(F.col("plot_embedding"))
    ).select("_id")
    with store.publish() as draft:
        _record_index_source(draft, PLOT_INDEX, source)
        refresh_vector_index(
            draft,
            PLOT_INDEX,
            _to_index_items(upserts),
            invalid_ids.union(deleted_ids[["_id"]]).toDF("item_id"),
        )


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    *,
    name: str = PLOT_INDEX,
    k: int = 5,
    probes: int | None = None,
) -> DataFrame:
    """Return the nearest movies for each query vector, using a stored index as is, e.g. after a refresh or restore."""
    matches = VectorIndex.load(Store(spark, index_dir).current(), name).search(
        _read_valid_queries(spark, data_dir), k, probes
    )
    return _join_movies(matches, data_dir).select(
        "request_id", "rank", "movie_id", "score", "title", "year"
    )


def vector_index_train(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: int | None = 64,
    probes: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Cluster the plot vectors into cells, store the index, and return each movie's cell assignment."""
    movies = read_table(spark, data_dir, "movies")
    fingerprint = get_table_fingerprint(spark, data_dir, "movies")
    index = index_movies(
        movies, Store(spark, index_dir), fingerprint, cells=cells, probes=probes
    )
    return index.vectors.selectExpr("item_id AS movie_id", "cell_id", "similarity")


def vector_search_exact(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the exact ``k`` nearest movies for each query vector."""
    matches = exact_nearest(
        _to_index_items(read_table(spark, data_dir, "movies")),
        _read_valid_queries(spark, data_dir),
        k,
    )
    return _join_movies(matches, data_dir).selectExpr(
        "request_id",
        "rank",
        "movie_id",
        "score",
        "1 - score AS cosine_distance",
        "title",
        "year",
    )


def vector_search_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    probes: int | None = None,
    index_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest movies for each query vector, using the index. The scores are exact.

    Requests without a valid vector are written to ``rejected_requests`` in ``out_dir``, with the rejection reason.
    """
    rejected = _read_queries_with_validation(spark, data_dir, "vector").filter(
        F.col("verdict") != "ok"
    )
    store = Store(spark, out_dir)
    report = rejected.selectExpr("query_id AS request_id", "verdict")
    tasks = (
        lambda: _find_nearest_movies(spark, data_dir, k, probes, index_dir),
        lambda: store.save("rejected_requests", report),
    )
    return run_concurrently(spark, operator.call, tasks)[0]


def vector_search_genre_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    genres: Sequence[str] = ("Action", "Adventure", "Sci-Fi"),
    probes: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Post-filter each query's ``k`` nearest movies by genre, without reranking or replacing the dropped rows."""
    return _find_nearest_movies(spark, data_dir, k, probes, index_dir).filter(
        has_any(F.col("genres"), genres)
    )


def vector_search_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    probes: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest movies, numbered from newest to oldest."""
    position = F.row_number().over(
        Window.partitionBy("request_id").orderBy(F.desc_nulls_last("year"), "rank")
    )
    matches = _find_nearest_movies(spark, data_dir, k, probes, index_dir)
    return matches.select(
        "request_id", position.alias("position"), "movie_id", "score", *_DETAIL_COLUMNS
    )


def vector_search_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    probes: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Compute recall@k of the approximate search against the exact search for each request."""

    def collect_ranked_ids(matches: DataFrame, name: str) -> DataFrame:
        return matches.groupBy("query_id").agg(
            collect_ordered_list(F.col("item_id"), "rank").alias(name)
        )

    def ids_or_empty(name: str) -> Column:
        return F.coalesce(name, F.array()).alias(name)

    queries = _read_valid_queries(spark, data_dir)
    exact_matches = exact_nearest(
        _to_index_items(read_table(spark, data_dir, "movies")), queries, k
    )
    recall = F.array_size(F.array_intersect("exact_ids", "approx_ids")) / F.array_size(
        "exact_ids"
    )
    return (
        queries.join(collect_ranked_ids(exact_matches, "exact_ids"), "query_id", "left")
        .join(
            collect_ranked_ids(
                _run_approximate_search(spark, data_dir, k, probes, index_dir),
                "approx_ids",
            ),
            "query_id",
            "left",
        )
        .withColumnRenamed("query_id", "request_id")
        .select(
            "request_id",
            ids_or_empty("exact_ids"),
            ids_or_empty("approx_ids"),
            F.coalesce(recall, F.lit(1.0)).alias("recall"),
        )
    )


def vector_search_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the exact ``k`` nearest movies for each stored query vector over a stream of movies."""
    store = Store(spark, out_dir)
    item_stream = _to_index_items(stream_table(spark, data_dir, "movies"), "title")
    await_queries(
        maintain_top_k_matches(
            item_stream, _read_valid_queries(spark, data_dir), k, store, every
        )
    )
    return store.read("matches").selectExpr(
        "query_id AS request_id", "rank", "item_id AS movie_id", "score", "title"
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    cells: int | None = None,
    probes: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each movie, excluding the movie itself."""
    definition = PLOT_INDEX_DEFINITION | {"cells": cells, "probes": probes}
    neighbours = approx_knn_self_join(
        _to_index_items(read_table(spark, data_dir, "movies")),
        k,
        Store(spark, index_dir),
        definition,
    )
    return neighbours.withColumnRenamed("item_id", "movie_id")


def hybrid_search(
    spark: SparkSession, data_dir: str, *, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Return each request's ``k`` nearest movies among those whose plot matches a query term.

    ``index_dir`` points to a text index, not a vector index.
    """
    queries = _read_valid_queries(spark, data_dir, "hybrid")
    searches = queries.selectExpr(
        "query_id request_id", "'plot' field", "query_text text", "false match_all"
    )
    text_matches = text_search.search(
        get_movie_index(spark, data_dir, index_dir, ["plot"]), searches
    )
    candidates = materialize(
        text_matches.withColumnsRenamed({"request_id": "query_id", "doc_id": "item_id"})
    )
    top_matches = nearest_among_candidates(
        _to_index_items(read_table(spark, data_dir, "movies")), queries, candidates, k
    )
    results = _join_movies(
        top_matches.join(candidates, ["query_id", "item_id"]), data_dir
    )
    return results.select(
        "request_id", "rank", "movie_id", "score", "matched_terms", "title"
    )


def semantic_prompt_search(
    spark: SparkSession,
    data_dir: str,
    *,
    prompts: Sequence[str] = (),
    k: int = 5,
    model: TextModel | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Embed and index the plots, then embed each prompt and return its nearest movies.

    If ``prompts`` is empty, the stored requests are used. If no ``model`` is given, one is trained on word
    co-occurrence in the plots. The trained model and the index are stored in ``index_dir``, so a later call with the
    same movies and model only needs to embed its prompts.
    """
    with Store(spark, index_dir).publish() as draft:
        index = _get_prompt_index(draft, data_dir, model)
    if prompts:
        requests = create_small_df(
            spark,
            list(enumerate(prompts, start=1)),
            "request_id bigint, query_text string",
        )
    else:
        requests = read_table(spark, data_dir, "search_requests").filter(
            F.col("kind").isin(*PROMPT_KINDS)
        )
    texts = requests.filter("query_text != ''").selectExpr(
        "request_id AS id", "query_text AS text"
    )
    matches = _join_movies(
        index.search(_embed_texts(draft, texts, model).toDF("query_id", "vector"), k),
        data_dir,
    )
    return matches.select(
        "request_id", "rank", "movie_id", "score", "title", "year", "genres", "plot"
    )


def _get_prompt_index(
    draft: Draft, data_dir: str, model: TextModel | None
) -> VectorIndex:
    """Load the prompt index, or build it if it is missing or the movies or model have changed.

    A caller-supplied model is fingerprinted by its embedding of a single sample text.
    """
    sample_embedding = (
        np.zeros(vectors.DIMENSIONS)
        if model is None
        else np.asarray(model(["a short example"]), float)[0]
    )
    fingerprint = f"{get_table_fingerprint(draft.spark, data_dir, 'movies')}, model {zlib.crc32(sample_embedding.round(3).tobytes())}"
    if _is_index_current(draft, PROMPT_INDEX, fingerprint):
        return VectorIndex.load(draft, PROMPT_INDEX)
    _record_index_source(draft, PROMPT_INDEX, fingerprint)
    movies = read_table(draft.spark, data_dir, "movies")
    plots = movies.filter(is_embeddable(F.col("plot"))).selectExpr(
        "_id AS id", "plot AS text"
    )
    if model is None:
        draft.replace(
            _WORD_VECTORS_TABLE, learn_word_vectors(plots), bucket_by=["word"]
        )
    items = materialize(_embed_texts(draft, plots, model).toDF("item_id", "vector"))
    return build_vector_index(
        draft, PROMPT_INDEX, items, {"dimensions": len(sample_embedding)}
    )


def _embed_texts(draft: Draft, texts: DataFrame, model: TextModel | None) -> DataFrame:
    if model is None:
        return embed_with_word_vectors(
            texts, draft.read(_WORD_VECTORS_TABLE, near=explode_words(texts))
        )
    return texts.select("id", embed(F.col("text"), model))
