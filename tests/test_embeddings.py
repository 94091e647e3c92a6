"""Tests for embedding generation, validation and serialization."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.functions.embedding import word_hash_model
from docloom.functions.matrices import normalize_rows
from docloom.functions.vectors import parse_vector
from docloom.plans import embeddings, embeddings_sql
from docloom.sources.store import Store
from docloom.sources.tables import create_small_df
from tests.support.compare import assert_same_rows, only, collect_rows
from tests.support.streams import run_with_restart
from tests.support.tables import run_duckdb_query, read_table_rows, write_tables


def model_vector(text):
    return normalize_rows(word_hash_model([text]))[0].astype(np.float32).tolist()


def embedded_plots(data_dir):
    for movie in read_table_rows(data_dir, "movies"):
        vector = (
            model_vector(movie["plot"])
            if 0 < len((movie["plot"] or "").encode()) <= 4000
            else None
        )
        yield {
            "movie_id": movie["_id"],
            "dimensions": vector and 384,
            "embedding": vector,
        }


def test_word_hash_embeddings_have_unit_norm_and_reflect_word_overlap():
    texts = [
        "a thief robs the night train",
        "The thief robs a day train!",
        "two sisters open their bakery",
        "?",
    ]
    anchor, similar, unrelated, punctuation_only = map(
        np.array, map(model_vector, texts)
    )
    assert [
        np.linalg.norm(vector) for vector in (anchor, punctuation_only)
    ] == pytest.approx([1, 1], abs=1e-6)
    assert anchor @ similar > 0.7 > 0.2 > abs(anchor @ unrelated)


def test_embed_plots_preserves_all_movies_and_columns(spark, data_dir, out_dir):
    assert_same_rows(
        embeddings.embed_plots(spark, data_dir, out_dir=out_dir),
        embedded_plots(data_dir),
    )
    stored_movies = Store(spark, out_dir).read("movies").drop("plot_embedding")
    assert_same_rows(
        stored_movies, only(read_table_rows(data_dir, "movies"), *stored_movies.columns)
    )


def test_streaming_embeddings_match_reference_after_restart(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, embeddings.embed_plots_stream, data_dir, "movies", tmp_path
    )
    assert_same_rows(result, embedded_plots(data_dir))


def test_embed_plots_accepts_custom_model(spark, tmp_path):
    source = write_tables(tmp_path, movies=[{"_id": "1", "plot": "abcd"}])
    result = embeddings.embed_plots(
        spark, source, model=lambda texts: [[len(text), 3] for text in texts]
    )
    assert result.first().embedding == pytest.approx([0.8, 0.6])


def test_prompt_embeddings_are_consistent_with_plot_embeddings(spark, data_dir):
    requests = read_table_rows(data_dir, "search_requests")
    prompts = {
        row["request_id"]: row["query_text"]
        for row in requests
        if row["kind"] in ("vector", "hybrid")
    }
    result = collect_rows(embeddings.embed_prompts(spark, data_dir))
    assert sorted(row["request_id"] for row in result) == sorted(prompts)
    for row in result:
        if prompt := prompts[row["request_id"]]:
            assert row["dimensions"] == 384
            assert np.float32(json.loads(row["vector_text"])).tolist() == model_vector(
                prompt
            )
        else:
            assert row["dimensions"] is None and row["vector_text"] is None


def test_embedding_coverage_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, embeddings_sql.EMBEDDING_COVERAGE)
    assert_same_rows(embeddings.embedding_validation(spark, data_dir), expected)


def test_invalid_vectors_are_quarantined(spark, data_dir, out_dir):
    expected = run_duckdb_query(data_dir, embeddings_sql.VECTOR_VALIDATION_RESULTS)
    assert_same_rows(
        embeddings.vector_check(spark, data_dir, out_dir=out_dir), expected
    )
    rejected = only(
        (row for row in expected if row["verdict"] != "ok"), "movie_id", "verdict"
    )
    assert_same_rows(
        Store(spark, out_dir).read("quarantine").select("movie_id", "verdict"), rejected
    )


def test_vector_text_round_trip_preserves_finite_values(spark, data_dir):
    stored_vectors = {
        movie["_id"]: movie["plot_embedding"]
        for movie in read_table_rows(data_dir, "movies")
    }
    result = collect_rows(embeddings.vector_text_round_trip(spark, data_dir))
    assert len(result) == len(stored_vectors)
    for row in result:
        vector = stored_vectors[row["movie_id"]]
        if vector is None:
            assert (row["dimensions"], row["parsed"], row["vector_text"]) == (
                None,
                None,
                None,
            )
        else:
            expected = [
                value if value is not None and math.isfinite(value) else None
                for value in vector
            ]
            assert (row["dimensions"], row["parsed"]) == (len(vector), expected)
            assert [
                value and float(np.float32(value))
                for value in json.loads(row["vector_text"])
            ] == expected


def test_parse_vector_accepts_only_numeric_json_arrays(spark):
    # The invalid inputs are synthetic test data.
    invalid_texts = ["", "[1,", "[1,]", "[1] x", "[1][2]", "{}", "1"]
    invalid_texts += ['["1"]', '["NaN"]', "[NaN]", "[true]", "[[1]]", "[{}]"]
    expected = {
        " [-2.5E-002, 3] ": [-0.025, 3.0],
        "[]": [],
        **dict.fromkeys(invalid_texts),
    }
    texts = create_small_df(spark, [(text,) for text in expected], "text string")
    assert dict(texts.select("text", parse_vector(F.col("text"))).collect()) == expected


def test_embed_plots_logs_counts_and_sample_document(spark, tmp_path, caplog):
    with caplog.at_level("INFO", embeddings.__name__):
        embeddings.embed_plots(
            spark,
            write_tables(
                tmp_path, movies=[{"_id": "a"}, {"_id": "b", "plot": "A storm."}]
            ),
        )
    counts_record, sample_record = (
        record for record in caplog.records if record.name == embeddings.__name__
    )
    assert counts_record.getMessage() == "1 of 2 documents have an embedding"
    logged_doc = json.loads(sample_record.args[0])
    assert (logged_doc["_id"], len(logged_doc["plot_embedding"])) == ("b", 384)
