import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.llm import jobs, jobs_sql
from docloom.llm.columns import words
from docloom.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm.corpus import documents, collect_row_counts, run_duckdb_query


def test_report_matches_reference_sql(spark, corpus_dir, docs):
    assert collect_row_counts(
        jobs.repeated_passage_report(spark, corpus_dir)
    ) == run_duckdb_query(docs, jobs_sql.REPEATED_PASSAGES)


@pytest.mark.parametrize(
    "sketch", [{}, {"sketch_depth": 1, "counters_per_window": 0.01}]
)
def test_result_is_independent_of_block_shard_and_sketch_size(odd_docs, sketch):
    deduped_df = remove_repeated_passages(
        odd_docs, shard_bytes=20_000, block_bytes=2_000, **sketch
    )
    actual_df = deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        jobs.sha256(F.array_join(words(deduped_df["text"]), " ")),
    )
    assert collect_row_counts(actual_df) == run_duckdb_query(
        odd_docs, jobs_sql.REPEATED_PASSAGES
    )


def test_removes_repeated_passages_and_keeps_first_occurrence(spark):
    texts = {
        1: " a b\nc d ",
        2: "x a\tb  c y",
        3: "b c y z",
        4: "p q r p q r p",
        5: "A b c",
        6: None,
        None: "b c d e",
    }
    deduped_df = remove_repeated_passages(documents(spark, texts.items()), window=3)
    expected = {
        1: " a b\nc d ",
        2: "x y",
        3: "z",
        4: "p q r ",
        5: "A b c",
        6: "",
        None: "e",
    }
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    probes = rng.integers(0, 200_000, 50_000, np.uint32)
    counts = rng.integers(1, 3, 50_000, np.uint8)
    exact_counts = np.bincount(probes, counts)[probes]
    estimates = count_min_estimates(probes, counts, depth=3, width=200_000)
    assert (estimates >= exact_counts).all() and (
        estimates > exact_counts
    ).mean() < 0.02
