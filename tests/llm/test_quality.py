import os
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from docloom.llm import jobs, jobs_sql, quality
from docloom.llm.boosting import fit_forest
from docloom.llm.tables import read_corpus_table, read_labels
from tests.llm.corpus import collect_row_counts, run_duckdb_query


def test_text_statistics_match_reference_sql(spark, corpus_dir, docs):
    report_df = jobs.quality_report(spark, corpus_dir)
    assert collect_row_counts(
        report_df.drop("kept", "quality_score")
    ) == run_duckdb_query(docs, jobs_sql.TEXT_STATISTICS)
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_held_out_predictions_match_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), max_labelled=1_000
    )
    scored_df = quality.score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_falls_back_to_base_rules_without_labels(spark, odd_docs, tmp_path, caplog):
    model = quality.train_quality_model(odd_docs, read_labels(spark, str(tmp_path)))
    assert "has no labels" in caplog.text
    assert set(
        collect_row_counts(
            quality.score_quality(odd_docs, model), "base_failed", "kept"
        )
    ) == {(True, False), (False, True)}


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(0, 6, (3_000, 3))
    labels = (
        np.sin(2 * features).sum(axis=1) + (features[:, 0] - features[:, 1]) / 3 > 0
    ).astype(float)
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])

    def get_slope_signs(forest, feature: int) -> set:
        sweeps = np.repeat(features[:40, None], 100, axis=1)
        sweeps[:, :, feature] = np.linspace(-1, 7, 100)
        scores = forest.log_odds(sweeps.reshape(-1, 3)).reshape(40, 100)
        return set(np.sign(np.diff(scores).round(9)).ravel()) - {0}

    assert [get_slope_signs(constrained, feature) for feature in range(3)] == [
        {1},
        {-1},
        {1, -1},
    ]
    assert get_slope_signs(unconstrained, 0) == {1, -1}
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.93
