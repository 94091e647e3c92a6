"""Corpus fixtures for operator comparison tests: edge-case rows, empty tables and the provided dataset."""

import os
from pathlib import Path

import pytest

from docloom.llm.tables import SCHEMAS, read_corpus_table, resolve_tokenizer_path
from docloom.sources.tables import create_small_df
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def corpus_dirs(spark, tmp_path_factory):
    paths = {"given": str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))}
    edge_case_labels = [
        (None, 1, 0),
        (-500, 1, 0),
        (-500, 0, None),
        (-100, None, None),
        (-93, 1, 0),
        (-93, 1, 0),
    ]
    for name, rows, labels in (
        ("odd", make_edge_case_documents(), edge_case_labels),
        ("empty", [], []),
    ):
        path = paths[name] = str(tmp_path_factory.mktemp(name))
        documents(spark, rows).write.parquet(f"{path}/documents.parquet")
        create_small_df(spark, labels, SCHEMAS["labels"]).write.parquet(
            f"{path}/labels.parquet"
        )
    return paths


@pytest.fixture(params=["odd", "empty", "given"])
def corpus_dir(request, corpus_dirs):
    return corpus_dirs[request.param]


@pytest.fixture
def docs(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents")


@pytest.fixture
def odd_docs(spark, corpus_dirs):
    return read_corpus_table(spark, corpus_dirs["odd"], "documents")


@pytest.fixture
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def byte_tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")
