"""Tests that the working memory of vector jobs stays bounded regardless of the number of vectors per task."""

import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from docloom.functions.matrices import normalize_rows, to_vector_column
from docloom.functions.vectors import DIMENSIONS
from docloom.operators import clustering, nearest
from docloom.operators.vector_index import VectorIndex
from docloom.plans import vector_search
from docloom.sources.store import Store
from tests.support.tables import settings, write_tables

# Matches Spark's default Arrow batch size.
NUM_MOVIES = 10_000
NUM_REQUESTS = 20
BATCH_BYTES = NUM_MOVIES * DIMENSIONS * 4
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(50, DIMENSIONS))
    return (
        centres[np.arange(count) % 50] + rng.normal(scale=0.3, size=(count, DIMENSIONS))
    ).astype(np.float32)


@pytest.fixture(scope="module")
def full_batch(spark, tmp_path_factory):
    """Write synthetic movies and search requests, one file per table."""
    vectors = list(enumerate(make_clustered_vectors(NUM_MOVIES)))
    movies = [
        {"_id": f"m{i}", "genres": ["Action"], "plot_embedding": vector}
        for i, vector in vectors
    ]
    serialized_vectors = [
        (i, json.dumps(vector.tolist())) for i, vector in vectors[:NUM_REQUESTS]
    ]
    requests = [
        {"request_id": i, "kind": "vector", "query_vector": text}
        for i, text in serialized_vectors
    ]
    return write_tables(
        tmp_path_factory.mktemp("full_batch"), movies=movies, search_requests=requests
    )


@pytest.fixture
def largest_task(spark, tmp_path, monkeypatch):
    """Return a callable that reports the peak memory in bytes of any ``mapInArrow`` task, excluding its input."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_memory_tracing(batches):
            input_batches = list(batches)
            # A new worker imports pandas and Arrow's kernels lazily. Warm up so they don't count as working memory.
            pa.array(np.arange(1)).take([0])
            arrow_baseline = pa.total_allocated_bytes()
            arrow_peak = 0
            tracemalloc.start()
            try:
                for batch in func(iter(input_batches)):
                    arrow_peak = max(
                        arrow_peak, pa.total_allocated_bytes() - arrow_baseline
                    )
                    yield batch
                (
                    tmp_path / f"{tracemalloc.get_traced_memory()[1] + arrow_peak}.peak"
                ).touch()
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, run_with_memory_tracing, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return lambda: max(int(file.stem) for file in tmp_path.glob("*.peak"))


@pytest.fixture
def largest_input(spark, tmp_path, monkeypatch):
    """Return a callable that reports the size in bytes of the largest ``mapInArrow`` input batch."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (tmp_path / f"{batch.nbytes}.input").touch()
        return batch

    def traced_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return lambda: max(int(file.stem) for file in tmp_path.glob("*.input"))


def test_similar_movies_does_not_copy_full_batch(spark, full_batch, largest_task):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert vector_search.similar_movies(spark, full_batch).count() == 5 * NUM_MOVIES
    assert largest_task() < BATCH_BYTES


def test_full_tile_scoring_uses_bounded_memory_and_breaks_cross_block_ties_by_id():
    query_vectors = make_clustered_vectors(600)
    item_vectors = query_vectors[np.arange(nearest.TILE_ROWS) % len(query_vectors)]
    ids = np.random.default_rng(2).permutation(len(item_vectors))
    items = pa.table({"item_id": ids, "vector": to_vector_column(item_vectors)})
    queries = pa.table(
        {
            "query_id": np.arange(len(query_vectors)),
            "vector": to_vector_column(query_vectors),
        }
    )
    tracemalloc.start()
    try:
        top_pairs = nearest._top_k_pairs(items, queries, 20)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    scores = (
        normalize_rows(query_vectors) @ normalize_rows(item_vectors[np.argsort(ids)]).T
    )
    expected = np.argsort(-scores.round(6), axis=1, kind="stable")[:, :20]
    query_ids, item_ids, top_scores = (
        column.to_numpy() for column in top_pairs.columns
    )
    assert np.array_equal(np.sort(item_ids.reshape(-1, 20)), np.sort(expected))
    assert top_scores == pytest.approx(scores[query_ids, item_ids], abs=1e-12)
    assert peak_bytes < BATCH_BYTES


def test_indexed_search_does_not_copy_full_batch(spark, full_batch, largest_task):
    assert (
        vector_search.vector_search_genre_filter(spark, full_batch).count()
        == 10 * NUM_REQUESTS
    )
    assert largest_task() < BATCH_BYTES


def test_training_assigns_all_vectors_without_copying_full_batch(
    spark, full_batch, out_dir, largest_task
):
    assignments = vector_search.vector_index_train(
        spark, full_batch, index_dir=out_dir
    ).toArrow()
    movie_indices = [
        int(movie_id.removeprefix("m"))
        for movie_id in assignments["movie_id"].to_pylist()
    ]
    centres = VectorIndex.load(
        Store(spark, out_dir).current(), vector_search.PLOT_INDEX
    ).centres
    similarity = (
        normalize_rows(make_clustered_vectors(NUM_MOVIES)[movie_indices]) @ centres.T
    )
    assert sorted(movie_indices) == list(range(NUM_MOVIES))
    assert np.array_equal(assignments["cell_id"].to_numpy(), similarity.argmax(axis=1))
    assert assignments["similarity"].to_numpy() == pytest.approx(
        similarity.max(axis=1), abs=1e-9
    )
    assert largest_task() < BATCH_BYTES


def test_exact_search_scores_all_blocks_without_copying_full_batch(
    spark, full_batch, largest_task
):
    result = (
        vector_search.vector_search_exact(spark, full_batch)
        .orderBy("request_id", "rank")
        .collect()
    )
    points = normalize_rows(make_clustered_vectors(NUM_MOVIES))
    ids = np.array([f"m{i}" for i in range(NUM_MOVIES)])
    expected = [
        ids[np.lexsort([ids, -(points @ query).round(6)])[:10]]
        for query in points[:NUM_REQUESTS]
    ]
    assert [row.movie_id for row in result] == np.ravel(expected).tolist()
    assert largest_task() < BATCH_BYTES


def test_search_uses_small_batches_and_preserves_session_config(
    spark, full_batch, out_dir, request
):
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    vector_search.vector_index_train(
        spark, full_batch, cells=1, probes=1, index_dir=out_dir
    )
    largest_input = request.getfixturevalue("largest_input")
    assert (
        vector_search.vector_search_genre_filter(
            spark, full_batch, index_dir=out_dir
        ).count()
        == 10 * NUM_REQUESTS
    )
    assert largest_input() < BATCH_BYTES / 8
    assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == original_batch_size


def test_nearest_centre_search_uses_bounded_memory_and_breaks_ties_by_lowest_index():
    points = normalize_rows(make_clustered_vectors(1000))
    centres = np.tile(points, (5, 1))
    tracemalloc.start()
    try:
        labels = clustering.find_nearest_centres(points, centres)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(labels, np.arange(len(points)))
    assert peak_bytes < 2 * points.nbytes


def test_scan_prunes_lower_ranked_pairs_but_keeps_ties_from_later_batches(
    spark, monkeypatch
):
    # The first 20 items tie at six decimals. The last of them have the lowest raw scores but win the tie-break on id.
    rows = [(1000 - i, [1.0, i * 1e-5 if i < 20 else float(i)]) for i in range(200)]
    items_df = spark.createDataFrame(
        rows, "item_id int, vector array<double>"
    ).coalesce(1)
    queries_df = spark.createDataFrame(
        [(1, [1.0, 0.0])], "query_id int, vector array<double>"
    )
    with settings(spark, {ARROW_BATCH_SIZE_KEY: 10}):
        result = (
            nearest.exact_nearest(items_df, queries_df, 3).orderBy("rank").collect()
        )
        assert [row.item_id for row in result] == [981, 982, 983]
        monkeypatch.setattr(nearest, "best_scores", lambda pairs_df, *_: pairs_df)
        assert nearest.exact_nearest(items_df, queries_df, 3).count() == 6


@pytest.mark.parametrize(
    ("configured", "most_rows"), [(NUM_MOVIES, 1024), (0, 1024), (300, 300)]
)
def test_training_caps_batch_size_for_any_session_config(
    spark, full_batch, largest_input, configured, most_rows
):
    with settings(spark, {ARROW_BATCH_SIZE_KEY: configured}):
        assert vector_search.vector_index_train(spark, full_batch).count() == NUM_MOVIES
        assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == str(configured)
    assert largest_input() < 1.1 * most_rows * DIMENSIONS * 4


def test_centres_are_independent_of_batch_size(spark):
    vectors_df = spark.createDataFrame(
        pa.table({"vector": to_vector_column(make_clustered_vectors(1000))})
    ).coalesce(1)
    single_batch_centres = clustering.fit_centres(vectors_df, 16, DIMENSIONS)
    with settings(spark, {ARROW_BATCH_SIZE_KEY: 7}):
        assert clustering.fit_centres(vectors_df, 16, DIMENSIONS) == pytest.approx(
            single_batch_centres, abs=1e-6
        )
