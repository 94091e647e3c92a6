"""Pipeline from raw documents to token IDs: quality filtering, line dedup, near-duplicate removal, mixing and BPE.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
of the corpus tables. All but the last return the ``documents`` schema. Extra columns are dropped, and empty input
produces empty output. The first stage drops null and empty texts and the third drops duplicate rows; other edge
cases follow the behavior of the stage's operator in ``docloom.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm import bpe, jobs, line_dedup, mixing, quality, simhash
from docloom.llm.tables import read_corpus_table, read_labels, resolve_tokenizer_path
from docloom.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by a tree model trained on the labelled corpus."""
    corpus_df = read_corpus_table(spark, sf_dir, "documents")
    labels_df = read_labels(spark, sf_dir)
    scored_df = quality.score_quality(
        docs.select(DOCUMENT_COLUMNS), quality.train_quality_model(corpus_df, labels_df)
    )
    return scored_df.filter("kept").select(DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document. Documents left empty are retained."""
    deduped_df = line_dedup.remove_shared_lines(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance 2 or less)."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears 0 to 3 times."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, jobs.cycling_weights, max_epochs=3).documents(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token IDs, with digests of the IDs and of the decoded text."""
    encoded_df = bpe.round_trip(
        docs.select(DOCUMENT_COLUMNS), resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    return encoded_df.select(
        "doc_id", "n_tokens", *jobs.bpe_digests(), "source", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
