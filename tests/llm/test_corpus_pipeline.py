import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docloom.llm.tables import read_corpus_table
from docloom.session import materialize
from tests.llm.corpus import documents, collect_row_counts, read_table_rows


def test_stages_filter_and_deduplicate_documents(spark, corpus_dirs):
    input_dir = corpus_dirs["given"]
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(input_dir, "labels")
        if label["quality"]
    }
    clean_texts = [
        row["text"]
        for row in read_table_rows(input_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2_000
    ]
    lines = [" ".join(text.split()) for text in clean_texts[:3]]
    # Add synthetic low-quality and duplicate documents.
    texts = [
        *lines,
        "too short",
        "### ".join(clean_texts[3].split()),
        lines[0].replace(" ", "  "),
        f"{lines[1]}\n{clean_texts[4]}",
    ]
    docs = documents(
        spark, [(doc_id, text, "only") for doc_id, text in enumerate(texts)]
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())
        assert docs.filter("n_chars != length(text)").isEmpty()
    assert (
        stage_outputs["quality_rules"].keys()
        == stage_outputs["line_dedup"].keys()
        == {0, 1, 2, 5, 6}
    )
    assert stage_outputs["line_dedup"][6] == clean_texts[4]
    assert (
        stage_outputs["simhash_near_dedup"].keys()
        == stage_outputs["mix_sources"].keys()
        == {0, 1, 2, 6}
    )


def test_pipeline_tokenizes_input_documents_end_to_end(spark, corpus_dir, docs):
    row_counts = collect_row_counts(
        corpus_pipeline.run(spark, corpus_dir).filter("n_tokens > 0"),
        "doc_id",
        "ids_sha256",
    )
    assert {(doc_id,) for doc_id, _ in row_counts} <= collect_row_counts(
        docs, "doc_id"
    ).keys()
    assert max(row_counts.values(), default=0) in ((0,) if docs.isEmpty() else (2, 3))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, corpus_dirs, odd_docs, name, stage
):
    result = stage(
        spark, odd_docs.withColumn("kept", F.lit("clashes")), corpus_dirs["odd"]
    )
    assert len(result.collect()) > 40
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert (
            result.dtypes
            == read_corpus_table(spark, corpus_dirs["odd"], "documents").dtypes
        )
