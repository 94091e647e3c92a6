"""Word embeddings trained on the collection itself, for semantic search without a pretrained model.

Each word starts as a random vector and is then replaced by the mean of the texts it occurs in, so words with similar
contexts get similar vectors. This is reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010). The model is
a table with one row per word, and texts are embedded by joining with it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions.embedding import hash_to_sign_vectors
from docloom.functions.matrices import (
    as_matrix,
    sum_rows_by_group,
    normalize_rows,
    to_vector_column,
)
from docloom.functions.text import terms
from docloom.operators.lookup import join_on_key
from docloom.session import materialize

_TEXT_BATCH_SIZE = 1024
_NUM_SALTS = 64
_WORD_SUMS_SCHEMA = "word string, weight double, vector array<float>"
# Out-of-vocabulary words carry no signal, but a tiny weight gives a text with no known words a non-zero vector.
_UNKNOWN_WORD_WEIGHT = 1e-6


def learn_word_vectors(texts: DataFrame) -> DataFrame:
    """Learn an IDF-scaled ``vector`` for each ``word``. Input rows need a unique ``id`` and a non-null ``text``."""
    occurrences = texts.select("id", F.explode(_words()).alias("word"))
    idf_weights = materialize(
        occurrences.groupBy("word").agg(
            F.ln((texts.count() + 1) / F.count("*")).alias("weight")
        )
    )
    by_text = join_on_key(occurrences, idf_weights, "word", "word", "inner").groupBy(
        "id"
    )
    word_lists = by_text.agg(
        F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("uses")
    )
    # Sort so that the partial sums are deterministic across task retries.
    partial_sums = word_lists.sortWithinPartitions("id").mapInArrow(
        _context_sums, _WORD_SUMS_SCHEMA
    )
    # Common words have a partial sum in every batch, so use a salted two-stage aggregation to handle the skew.
    salted_sums = _sum_by_word(
        partial_sums.repartition(
            "word", F.pmod(F.xxhash64("vector"), F.lit(_NUM_SALTS))
        )
    )
    return _sum_by_word(salted_sums.repartition("word")).mapInArrow(
        _compute_word_vectors, "word string, vector array<float>"
    )


def embed_with_word_vectors(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Embed each non-null ``text`` as the L2-normalized sum of its word vectors, returning ``id`` and ``vector``.

    Texts are processed in blocks, so a word vector is shuffled once per block rather than once per text.
    """
    num_blocks = math.ceil((texts.count() + 1) / _TEXT_BATCH_SIZE)
    tokenized = texts.select(
        "id",
        _words().alias("words"),
        F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block"),
    )
    block_words = tokenized.select(
        F.col("block").alias("for_block"), F.explode("words").alias("word")
    ).distinct()
    vectors_by_block = join_on_key(block_words, word_vectors, "word", "word").groupBy(
        "for_block"
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, vector array<float>"
    return (
        tokenized.groupBy("block")
        .cogroup(vectors_by_block)
        .applyInArrow(_embed_block, schema)
    )


def explode_words(texts: DataFrame) -> DataFrame:
    return texts.select(F.explode(_words()).alias("word"))


def _words() -> Column:
    """Tokenize ``text`` into distinct words, falling back to the whole text if it has no letters or digits."""
    return F.coalesce(
        F.nullif(F.array_distinct(terms("text")), F.array().cast("array<string>")),
        F.array("text"),
    )


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Embed each batch of texts using random word vectors, then sum, per word, the embeddings of texts containing it."""
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            word_lists = batch["uses"].slice(start, _TEXT_BATCH_SIZE)
            words = word_lists.flatten().field("word").dictionary_encode()
            text_indices = pc.list_parent_indices(word_lists).to_numpy()
            word_indices = words.indices.to_numpy()
            weights = np.zeros(len(words.dictionary))
            weights[word_indices] = word_lists.flatten().field("weight")
            initial_vectors = (
                hash_to_sign_vectors(words.dictionary.to_pylist()) * weights[:, None]
            )
            sums = sum_rows_by_group(
                normalize_rows(
                    sum_rows_by_group(initial_vectors, word_indices, text_indices)
                ),
                text_indices,
                word_indices,
            )
            yield _to_sums_batch(words.dictionary, weights, sums)


def _sum_by_word(partial_sums: DataFrame) -> DataFrame:
    """Sum the vectors by word within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            words = rows["word"].dictionary_encode()
            word_indices = words.indices.to_numpy()
            sums = sum_rows_by_group(
                as_matrix(rows["vector"]), np.arange(len(rows)), word_indices
            )
            aggregated = _to_sums_batch(
                words.dictionary,
                rows["weight"].take(np.unique(word_indices, return_index=True)[1]),
                sums,
            )
            yield aggregated[:-1]
            carryover = [aggregated[-1:].cast(batch.schema)]
        yield from carryover

    return partial_sums.sortWithinPartitions("word").mapInArrow(
        sum_partition, _WORD_SUMS_SCHEMA
    )


def _to_sums_batch(words: pa.Array, weights, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "word": words,
            "weight": weights,
            "vector": to_vector_column(sums.astype(np.float32)),
        }
    )


def _compute_word_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = normalize_rows(
            as_matrix(batch["vector"])
            + normalize_rows(hash_to_sign_vectors(batch["word"].to_pylist()))
        )
        vectors = (unit_vectors * batch["weight"].to_numpy()[:, None]).astype(
            np.float32
        )
        yield pa.record_batch(
            {"word": batch["word"], "vector": to_vector_column(vectors)}
        )


def _embed_block(texts: pa.Table, words: pa.Table) -> pa.Table:
    is_known = words["vector"].is_valid()
    known = words.filter(is_known)
    unknown = words.filter(pc.invert(is_known))
    oov_vectors = _UNKNOWN_WORD_WEIGHT * hash_to_sign_vectors(
        unknown["word"].to_pylist()
    )
    matrix = np.vstack(
        [as_matrix(known["vector"]).reshape(-1, oov_vectors.shape[1]), oov_vectors]
    )
    word_lists = texts["words"].combine_chunks()
    word_indices = pc.index_in(
        word_lists.flatten(), pa.concat_tables([known, unknown])["word"]
    ).to_numpy()
    vectors = normalize_rows(
        sum_rows_by_group(
            matrix, word_indices, pc.list_parent_indices(word_lists).to_numpy()
        )
    )
    return pa.table(
        {"id": texts["id"], "vector": to_vector_column(vectors.astype(np.float32))}
    )
