from collections import Counter

import pytest
from pyspark.sql import functions as F

from docloom.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    estimate_similarity,
)
from docloom.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    collect_row_counts,
    split_words,
)

TERMS_SCHEMA = "doc_id bigint, side int, term string, weight double"


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    cases = [
        ([1, 1, 0], [0, 1, 1]),
        ([10, 1, 3], [2, 1, 7]),
        ([0.02, 0.5], [0.3, 0.45]),
        ([5000, 1], [1000, 1]),
    ]
    num_trials = 300
    rows = [
        (case * num_trials + trial, side, f"term {trial} {i}", weight)
        for case, weight_vectors in enumerate(cases)
        for trial in range(num_trials)
        for side, weights in enumerate(weight_vectors)
        for i, weight in enumerate(weights)
    ]
    fingerprints = fingerprint_terms(
        create_small_df(spark, rows, TERMS_SCHEMA), ["doc_id", "side"]
    )
    pairs = fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    collision_rates = pairs.groupBy(F.floor(F.col("doc_id") / num_trials)).agg(
        F.avg(estimate_similarity(F.col("one"), F.col("other")))
    )
    expected = {
        case: sum(map(min, *weight_vectors)) / sum(map(max, *weight_vectors))
        for case, weight_vectors in enumerate(cases)
    }
    assert dict(collision_rates.collect()) == pytest.approx(expected, abs=0.02)


def test_text_fingerprint_matches_word_count_fingerprint(spark):
    texts = list(enumerate(text for _, text, _ in make_edge_case_documents()))
    word_counts = [
        (doc_id, 0, word, count)
        for doc_id, text in texts
        for word, count in Counter(split_words(text)).items()
    ]
    invalid_terms = [
        (doc_id, 0, *term)
        for doc_id, _ in texts
        for term in [(None, 1), ("a", None), ("b", float("nan"))]
    ]
    actual = collect_row_counts(fingerprint_texts(documents(spark, texts)))
    assert actual == collect_row_counts(
        fingerprint_terms(
            create_small_df(spark, word_counts + invalid_terms, TERMS_SCHEMA)
        )
    )
    assert {
        fingerprint
        for doc_id, fingerprint in actual
        if not split_words(texts[doc_id][1])
    } == {"0" * 8 * NUM_SAMPLES}


def test_preserves_rows_and_gives_identical_texts_the_same_fingerprint(docs):
    rows = collect_row_counts(
        fingerprint_texts(
            docs.withColumn("terms", F.lit(1)), ["doc_id", "text", "terms"], samples=4
        )
    )
    assert Counter(row[:2] for row in rows.elements()) == collect_row_counts(
        docs, "doc_id", "text"
    )
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})


def test_plan_shuffles_only_signatures_and_has_no_python_udfs(odd_docs):
    plan = fingerprint_texts(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert "Python" not in plan and "Arrow" not in plan
