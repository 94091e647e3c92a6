"""Text embeddings with a pluggable model."""

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from docloom.functions.matrices import (
    sum_rows_by_group,
    normalize_rows,
    to_vector_column,
)
from docloom.functions.vectors import DIMENSIONS

# A model maps texts to a matrix with one row per text. It is sent to the executors, so it must be picklable.
TextModel = Callable[[Sequence[str]], np.ndarray]

# Maximum size of document text to embed. Longer text gets a null embedding instead of being truncated.
MAX_TEXT_BYTES = 4000


def hash_to_sign_vectors(words: Sequence[str]) -> np.ndarray:
    """Map each word to a deterministic pseudorandom vector of 1 and -1 derived from its hash bits."""
    digests = b"".join(
        hashlib.blake2b(word.encode(), digest_size=DIMENSIONS // 8).digest()
        for word in words
    )
    return (
        np.unpackbits(np.frombuffer(digests, np.uint8))
        .view(np.int8)
        .reshape(-1, DIMENSIONS)
        * 2
        - 1
    )


def word_hash_model(texts: Sequence[str]) -> np.ndarray:
    """Embed texts as hashed bags of words. This placeholder needs no model file and captures only word overlap.

    Each distinct word in the batch is hashed once. A text without letters or digits is treated as a single word.
    """
    raw_texts = pa.array(texts, pa.string())
    normalized = pc.utf8_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(raw_texts), r"[^\pL\pN ]+", " ")
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), raw_texts, normalized)
    )
    words = word_lists.flatten().dictionary_encode()
    pairs = pc.unique(
        pc.list_parent_indices(word_lists).to_numpy() << 32 | words.indices.to_numpy()
    ).to_numpy()
    return sum_rows_by_group(
        hash_to_sign_vectors(words.dictionary.to_pylist()),
        pairs & 0xFFFFFFFF,
        pairs >> 32,
    )


def is_embeddable(text: Column, max_bytes: int = MAX_TEXT_BYTES) -> Column:
    return F.zeroifnull(F.octet_length(text)).between(1, max_bytes)


def embed(text: Column, model: TextModel = word_hash_model) -> Column:
    """Return the L2-normalized embedding of the text, or null for null or empty text."""

    @F.arrow_udf("array<float>")
    def embed_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        if len(encoded.dictionary) == 0:
            return pa.nulls(len(texts), pa.list_(pa.float32()))
        vectors = normalize_rows(np.asarray(model(encoded.dictionary.to_pylist())))
        return to_vector_column(vectors.astype(np.float32)).take(encoded.indices)

    return embed_batch(F.when(text != "", text))


def embed_document_text(text: Column, model: TextModel = word_hash_model) -> Column:
    """Like ``embed``, but also return null for text larger than ``MAX_TEXT_BYTES``."""
    return embed(F.when(is_embeddable(text), text), model)
