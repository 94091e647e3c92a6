"""Tests for exact and approximate vector search, checked against brute-force scoring."""

import json
import math
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.functions.embedding import word_hash_model
from docloom.functions.matrices import (
    sum_by_label,
    to_normalized_matrix,
    normalize_rows,
)
from docloom.operators.matrix_sums import sum_matrix
from docloom.operators.nearest import (
    exact_nearest,
    nearest_among_candidates,
    nearest_in_tiles,
)
from docloom.operators.vector_index import VectorIndex, build_vector_index
from docloom.operators.word_model import embed_with_word_vectors, learn_word_vectors
from docloom.plans import vector_search, vector_search_sql
from docloom.session import materialize
from docloom.sources.store import Store
from docloom.sources.tables import read_table, create_small_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.streams import run_with_restart
from tests.support.tables import run_duckdb_query, read_table_rows, write_tables

JOBS_WITH_SQL = {
    vector_search.vector_search_exact: vector_search_sql.TEN_NEAREST,
    vector_search.hybrid_search: vector_search_sql.HYBRID_NEAREST,
}


def normalize_valid_vectors(vectors):
    def is_valid_vector(vector):
        has_valid_shape = isinstance(vector, list) and len(vector) == 384
        return (
            has_valid_shape
            and all(isinstance(x, int | float) and math.isfinite(x) for x in vector)
            and any(vector)
        )

    return {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if is_valid_vector(vector)
    }


def load_movie_vectors(data_dir):
    return normalize_valid_vectors(
        {
            movie["_id"]: movie["plot_embedding"]
            for movie in read_table_rows(data_dir, "movies")
        }
    )


def load_query_vectors(data_dir):
    def try_parse_json(text):
        try:
            return json.loads(text or "")
        except ValueError:
            return None

    requests = read_table_rows(data_dir, "search_requests")
    return normalize_valid_vectors(
        {
            row["request_id"]: try_parse_json(row["query_vector"])
            for row in requests
            if row["kind"] == "vector"
        }
    )


def rank_by_similarity(query, movies):
    return sorted(
        movies,
        key=lambda movie_id: (-round(float(query @ movies[movie_id]), 6), movie_id),
    )


def group_rows(df, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(collect_rows(df), key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def check_and_count_true_neighbours(rows, id_column, query, movies, k):
    """Assert exact scores and ranking for one query's rows, and return how many are in its true top ``k``."""
    result_ids = [row[id_column] for row in rows]
    assert [row["rank"] for row in rows] == list(range(1, k + 1))
    assert result_ids == rank_by_similarity(
        query, {movie_id: movies[movie_id] for movie_id in result_ids}
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [query @ movies[movie_id] for movie_id in result_ids], abs=1e-12
    )
    kth_score = np.sort(np.array(list(movies.values())) @ query)[-k]
    return sum(round(row["score"], 6) >= round(kth_score, 6) for row in rows)


def make_random_vectors_df(spark, id_column, count, seed):
    vectors = np.random.default_rng(seed).normal(size=(count, 24))
    return create_small_df(
        spark,
        list(enumerate(vectors.tolist())),
        f"{id_column} int, vector array<double>",
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_streaming_search_matches_reference_sql(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, vector_search.vector_search_stream, data_dir, "movies", tmp_path
    )
    assert_same_rows(result, run_duckdb_query(data_dir, vector_search_sql.FIVE_NEAREST))


def test_index_assigns_nearest_centres_and_has_converged(spark, data_dir, out_dir):
    movies = load_movie_vectors(data_dir)
    result = collect_rows(
        vector_search.vector_index_train(spark, data_dir, index_dir=out_dir)
    )
    centres = VectorIndex.load(
        Store(spark, out_dir).current(), vector_search.PLOT_INDEX
    ).centres
    assert sorted(row["movie_id"] for row in result) == sorted(movies)
    points = np.array([movies[row["movie_id"]] for row in result])
    cells = np.array([row["cell_id"] for row in result])
    similarity = np.array([row["similarity"] for row in result])
    assert similarity == pytest.approx((points * centres[cells]).sum(axis=1), abs=1e-9)
    assert similarity == pytest.approx((points @ centres.T).max(axis=1), abs=1e-5)
    assert len(np.unique(np.column_stack([points, cells]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    assert (
        64
        >= len(centres)
        >= len(set(cells))
        >= min(64, len(np.unique(points, axis=0))) / 2
    )
    cell_sums = np.array([points[cells == cell].sum(axis=0) for cell in set(cells)])
    assert (points @ (cell_sums.T / np.linalg.norm(cell_sums, axis=1))).max(
        axis=1
    ).mean() - similarity.mean() < 0.01


def test_search_jobs_reuse_stored_index(spark, data_dir, out_dir, tmp_path):
    movies = load_movie_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    exact_ids = {
        request_id: rank_by_similarity(query, movies)[:10]
        for request_id, query in queries.items()
    }

    report_dir = str(tmp_path / "report")
    approx_df = vector_search.vector_search_approx(
        spark, data_dir, index_dir=out_dir, out_dir=report_dir
    )
    neighbours = group_rows(approx_df, "request_id", "rank")
    assert neighbours.keys() == queries.keys()
    hits = sum(
        check_and_count_true_neighbours(
            rows, "movie_id", queries[request_id], movies, 5
        )
        for request_id, rows in neighbours.items()
    )
    assert hits >= 0.9 * 5 * len(queries)
    request_ids = {
        row["request_id"]
        for row in read_table_rows(data_dir, "search_requests")
        if row["kind"] == "vector"
    }
    rejected = collect_rows(Store(spark, report_dir).read("rejected_requests"))
    assert {row["request_id"] for row in rejected} == request_ids - queries.keys()

    by_year = group_rows(
        vector_search.vector_search_by_year(spark, data_dir, index_dir=out_dir),
        "request_id",
        "position",
    )
    for request_id, rows in neighbours.items():
        newest_first = sorted(
            rows, key=lambda row: (row["year"] is None, -(row["year"] or 0))
        )
        assert [row["movie_id"] for row in by_year[request_id]] == [
            row["movie_id"] for row in newest_first
        ]

    recalls = collect_rows(
        vector_search.vector_search_recall(spark, data_dir, index_dir=out_dir)
    )
    assert {row["request_id"]: row["exact_ids"] for row in recalls} == exact_ids
    assert all(
        row["recall"] == len(set(row["exact_ids"]) & set(row["approx_ids"])) / 10
        for row in recalls
    )
    assert np.mean([row["recall"] for row in recalls]) >= 0.9

    genres = {
        movie["_id"]: set(movie["genres"] or ())
        for movie in read_table_rows(data_dir, "movies")
    }
    expected = [
        {"request_id": row["request_id"], "rank": rank, "movie_id": movie}
        for row in recalls
        for rank, movie in enumerate(row["approx_ids"], start=1)
        if genres[movie] & {"Action", "Adventure", "Sci-Fi"}
    ]
    filtered_df = vector_search.vector_search_genre_filter(
        spark, data_dir, index_dir=out_dir
    )
    assert_same_rows(filtered_df.select("request_id", "rank", "movie_id"), expected)
    assert Store(spark, out_dir).current().number == 1


def test_index_is_rebuilt_for_different_source_data(spark, odd_dir, tmp_path, out_dir):
    subset_tables = {
        "movies": read_table_rows(odd_dir, "movies")[::2],
        "search_requests": read_table_rows(odd_dir, "search_requests"),
    }
    vector_search.vector_index_train(spark, odd_dir, index_dir=out_dir)
    result_df = vector_search.vector_search_approx(
        spark, write_tables(tmp_path, **subset_tables), index_dir=out_dir
    )
    assert result_df.count() == 5 * len(load_query_vectors(odd_dir))


def test_index_refresh_applies_inserts_updates_and_deletes(spark, data_dir, out_dir):
    store = Store(spark, out_dir)
    movies_df = read_table(spark, data_dir, "movies")
    movies = load_movie_vectors(data_dir)
    new_ids, negated_ids, nulled_ids, deleted_ids = (
        sorted(movies)[start::7] for start in range(4)
    )
    initial_index = vector_search.index_movies(
        movies_df.filter(~movies_df._id.isin(new_ids)), store
    )
    vector = F.when(
        movies_df._id.isin(negated_ids),
        F.transform("plot_embedding", lambda value: -value),
    )
    updates_df = movies_df.filter(
        movies_df._id.isin(negated_ids + nulled_ids)
    ).withColumn("plot_embedding", vector)
    for _ in range(2):
        upserts_df = updates_df.union(movies_df.filter(movies_df._id.isin(new_ids)))
        vector_search.refresh_movie_index(
            store, upserts_df, movies_df.filter(movies_df._id.isin(deleted_ids))
        )
    expected_vectors = {
        key: -movies[key] if key in negated_ids else movies[key]
        for key in movies.keys() - {*nulled_ids, *deleted_ids}
    }
    index = VectorIndex.load(store.current(), vector_search.PLOT_INDEX)
    queries = load_query_vectors(data_dir)
    assert sorted(
        row.item_id for row in index.vectors.select("item_id").collect()
    ) == sorted(expected_vectors)
    assert index.sizes.sum() == len(expected_vectors) and set(
        initial_index.vectors.inputFiles()
    ) < set(index.vectors.inputFiles())
    neighbours = group_rows(
        vector_search.search_stored_index(spark, data_dir, out_dir),
        "request_id",
        "rank",
    )
    hits = sum(
        check_and_count_true_neighbours(
            rows, "movie_id", queries[request_id], expected_vectors, 5
        )
        for request_id, rows in neighbours.items()
    )
    assert hits >= 0.9 * 5 * len(queries)


def test_similar_movies(spark, data_dir):
    movies = load_movie_vectors(data_dir)
    result = group_rows(
        vector_search.similar_movies(spark, data_dir), "movie_id", "rank"
    )
    assert result.keys() == movies.keys()
    hits = 0
    for movie_id, rows in result.items():
        candidates = {
            other_id: vector
            for other_id, vector in movies.items()
            if other_id != movie_id
        }
        hits += check_and_count_true_neighbours(
            rows, "neighbour_id", movies[movie_id], candidates, 5
        )
    assert hits >= 0.9 * 5 * len(movies)


def test_sum_matrix_aggregates_across_partitions(spark):
    def sum_by_remainder(batch, divisor):
        ids = batch["id"].to_numpy()
        return sum_by_label(ids % divisor, np.column_stack([ids, np.ones(len(ids))]))

    total = sum_matrix(spark.range(6000, numPartitions=4), sum_by_remainder, 2, (3, 2))
    assert total.tolist() == [
        [sum(range(0, 6000, 2)), 3000],
        [sum(range(1, 6000, 2)), 3000],
        [0, 0],
    ]


def test_tiled_search_matches_single_scan(spark):
    items_df = make_random_vectors_df(spark, "item_id", 200, 1)
    queries_df = make_random_vectors_df(spark, "query_id", 30, 2)
    expected = collect_rows(exact_nearest(items_df, queries_df, 4))
    assert_same_rows(exact_nearest(items_df, queries_df, 4, max_broadcast=29), expected)
    single_cell_inputs = items_df.selectExpr(
        "*", "0 AS cell_id"
    ), queries_df.selectExpr("*", "array(0) AS cells")
    assert_same_rows(nearest_in_tiles(*single_cell_inputs, 4, tile_rows=7), expected)
    all_pairs_df = spark.range(6000).selectExpr(
        "int(id % 30) AS query_id", "int(id div 30) AS item_id"
    )
    assert_same_rows(
        nearest_among_candidates(items_df, queries_df, all_pairs_df, 4, tile_rows=13),
        expected,
    )


def test_index_probes_more_cells_to_maintain_recall_on_unclustered_vectors(
    spark, out_dir
):
    items_df = make_random_vectors_df(spark, "item_id", 3000, 3)
    queries_df = make_random_vectors_df(spark, "query_id", 100, 4)
    with Store(spark, out_dir).publish() as draft:
        index = build_vector_index(draft, "noise", items_df, {"dimensions": 24})
    assert math.isqrt(len(index.centres)) < index.probes < len(index.centres)
    assert (
        index.search(queries_df, 10)
        .join(exact_nearest(items_df, queries_df, 10), ["query_id", "item_id"])
        .count()
        >= 900
    )


def test_centres_of_large_cells_fit_full_dataset(spark, out_dir):
    items_df = make_random_vectors_df(spark, "item_id", 7000, 6)
    with Store(spark, out_dir).publish() as draft:
        index = build_vector_index(
            draft, "noise", items_df, {"dimensions": 24, "cells": 2}
        )
    indexed_vectors = index.vectors.toArrow()
    points = to_normalized_matrix(indexed_vectors["vector"])
    _, cell_sums = sum_by_label(indexed_vectors["cell_id"].to_numpy(), points)
    assert index.sizes.sum() == len(indexed_vectors) == 7000
    assert (points @ normalize_rows(cell_sums).T).max(axis=1).mean() - np.mean(
        indexed_vectors["similarity"].to_numpy()
    ) < 0.01


def test_learned_model_has_higher_precision_than_word_hash_model(spark):
    """Use the dataset's precomputed embeddings, which neither model sees, as ground truth for topic relevance."""
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    movies = load_movie_vectors(data_dir)
    queries = load_query_vectors(data_dir)

    def compute_precision(**options):
        result = vector_search.semantic_prompt_search(spark, data_dir, **options)[
            "request_id", "movie_id"
        ].collect()
        valid_pairs = [
            (request_id, movie_id)
            for request_id, movie_id in result
            if request_id in queries and movie_id in movies
        ]
        return np.mean(
            [
                queries[request_id] @ movies[movie_id] > 0.3
                for request_id, movie_id in valid_pairs
            ]
        )

    assert compute_precision() > max(
        0.5, 1.5 * compute_precision(model=word_hash_model)
    )


def test_prompt_search_returns_movies_on_same_topic(spark, tmp_path, out_dir):
    topic_words = [
        [f"{topic}{i}" for i in range(12)]
        for topic in ("sea", "space", "court", "farm")
    ]
    rng = np.random.default_rng(5)
    movies = [
        {"_id": f"{i % 4}-{i}", "plot": " ".join(rng.choice(topic_words[i % 4], 6))}
        for i in range(80)
    ]
    prompts = [
        {"request_id": i, "kind": "vector", "query_text": " ".join(topic_words[i][:3])}
        for i in range(4)
    ]
    source = write_tables(
        tmp_path,
        movies=movies,
        search_requests=[*prompts, {"request_id": 9, "kind": "vector"}],
    )
    result = collect_rows(
        vector_search.semantic_prompt_search(spark, source, index_dir=out_dir)
    )
    assert len(result) == 20
    assert all(row["movie_id"].startswith(f"{row['request_id']}-") for row in result)
    rerun_df = vector_search.semantic_prompt_search(
        spark, source, prompts=["space3 unheard", "?"], index_dir=out_dir
    )
    assert (
        rerun_df.count(),
        rerun_df.filter("request_id = 1 AND movie_id LIKE '1-%'").count(),
    ) == (10, 5)
    assert Store(spark, out_dir).current().number == 1


def test_learns_vectors_for_rare_words_in_large_vocabulary(spark):
    rows = [
        (
            doc_id,
            " ".join(
                [f"topic{doc_id % 2}", *(f"w{doc_id}x{word}" for word in range(9))]
            ),
        )
        for doc_id in range(4_000)
    ]
    word_vectors_df = materialize(
        learn_word_vectors(create_small_df(spark, rows, "id int, text string"))
    )
    assert word_vectors_df.count() == 36_002
    prompts_df = create_small_df(
        spark, list(enumerate(["w3999x1", "w3999x8", "w3998x8"])), "id int, text string"
    )
    anchor, positive, negative = to_normalized_matrix(
        embed_with_word_vectors(prompts_df, word_vectors_df)
        .sort("id")
        .toArrow()["vector"]
    )
    assert anchor @ positive > 0.5 > 0.2 > anchor @ negative
