"""Jobs that run each operator on a full corpus with standard parameters, reporting hashes instead of long texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm import (
    bpe,
    html_extraction,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    token_files,
)
from docloom.llm.columns import words
from docloom.llm.tables import read_corpus_table, read_labels, resolve_tokenizer_path
from docloom.session import materialize, resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a hash of the remaining words."""
    deduped = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), window=20
    )
    normalized_text = F.array_join(words(F.col("text")), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha256(normalized_text).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on labels derived from article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = materialize(
        html_extraction.label_by_markup(
            html_extraction.sample_training_pages(pages.select("html"))
        )
    )
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(labelled)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document in a mix with ``cycling_weights`` and at most three epochs."""
    return mixing.mix_sources(
        _read_documents(spark, data_dir), cycling_weights, max_epochs=3
    ).usage()


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and report each document's offset and checksum."""
    folder = resolve_output_folder(spark, out_dir)
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), folder, tokenizer_file, END_ID
    )
    written = token_files.read_token_files(spark, folder)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and predicted quality, using a model trained on the labelled documents."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = quality.train_quality_model(docs, read_labels(spark, data_dir))
    return quality.score_quality(docs, model).drop("text")


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report each one's dropped line count and a hash of the remaining text."""
    deduped = line_dedup.remove_shared_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def bpe_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return tokenized.select("doc_id", "n_tokens", *bpe_digests())


def bpe_digests() -> list[Column]:
    return [
        sha256("token_ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    ]


def cycling_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign the weights 1, 2, 3 to sources in round-robin order."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
