"""Test that operators pass through extra input columns, even when their names collide with internal columns."""

import pytest
from pyspark.sql import functions as F

from docloom.llm import (
    bpe,
    jobs,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    token_files,
)
from docloom.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text, collect_row_counts

INTERNAL_COLUMN_NAMES = "id c0 rows block shard computed row_key Copy times size words key root fingerprint a.b".split()
OUTPUT_COLUMN_NAMES = ["N_WORDS", "n_lines", "kept", "token_ids"]
OPERATORS = {
    "quality": lambda docs: quality.score_quality(
        docs, quality.train_quality_model(docs, docs.withColumn("quality", F.lit(1)))
    ),
    "lines": line_dedup.remove_shared_lines,
    "passages": substring_dedup.remove_repeated_passages,
    "near duplicates": simhash.drop_near_duplicates,
    "mix": lambda docs: mixing.mix_sources(docs, jobs.cycling_weights).documents(docs),
    "bpe": lambda docs: bpe.encode(docs, resolve_tokenizer_path(jobs.WORD_TOKENIZER)),
}


@pytest.fixture
def plain(spark):
    return documents(
        spark, [(i, generate_text(i % 4, 40), f"source {i % 2}") for i in range(6)]
    )


def add_extra_columns(docs):
    return docs.select(
        "*",
        *(
            F.array(F.lit(name)).alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_or_are_replaced(plain, name):
    expected = OPERATORS[name](plain)
    actual = OPERATORS[name](add_extra_columns(plain))
    assert collect_row_counts(actual, *expected.columns) == collect_row_counts(expected)
    assert all(
        row[column] == [column]
        for row in actual.collect()
        for column in INTERNAL_COLUMN_NAMES
    )


def test_block_processing_preserves_columns_of_any_type(plain):
    sql_exprs = (
        "timestamp'2024-06-01 12:00'",
        "1.50",
        "NULL",
        "map('k', array(1))",
        "struct(date'2024-01-01')",
    )
    input_df = plain.selectExpr(
        "*", *(f"{expr} AS extra{i}" for i, expr in enumerate(sql_exprs))
    )
    result_df = line_dedup.remove_shared_lines(input_df).drop(
        "text", "n_lines", "n_dropped"
    )
    assert sorted(result_df.collect()) == sorted(input_df.drop("text").collect())


def test_token_files_ignore_extra_columns(spark, plain, word_tokenizer, out_dir):
    token_files.write_token_files(
        add_extra_columns(plain), out_dir, word_tokenizer, end_id=1
    )
    assert collect_row_counts(
        token_files.read_token_files(spark, out_dir), "doc_id"
    ) == collect_row_counts(plain, "doc_id")
