"""Byte-pair encoding and decoding of documents with the vocabulary and merges of a ``tokenizer.json``.

The ids equal those of the ``tokenizers`` library without added special tokens, truncation or padding. Of that library
only the normalizer and the pre-tokenizer run, so that its Unicode tables apply. Nothing is shuffled.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docloom.llm.batches import broadcast_cached, with_computed_columns
from docloom.llm.bpe_prefixes import PrefixEncoder
from docloom.llm.columns import sanitize_text
from docloom.llm.pieces import Pieces
from docloom.llm.token_ids import (
    BYTE_TO_CHAR,
    ID_LIST_TYPE,
    TextEncoder,
    WordEncoder,
    supports_word_encoding,
    pack_ids,
    read_tokenizer,
    unpack_ids,
)

_ENCODED_SCHEMA = "n_tokens bigint, token_ids binary"
_DECODED_SCHEMA = "decoded string"
_SLICE_BYTES = 4 << 20
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Null or empty text produces no tokens. A special token string in the text is encoded as that token. Each row is
    encoded independently and in full, so duplicate rows are allowed and empty input gives empty output. Other columns
    may be null and pass through, unless their name collides with an output column.
    """
    codec = broadcast_cached(docs.sparkSession, Codec(read_tokenizer(tokenizer_file)))
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: codec().encode(texts),
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens and dropping unknown ids. Null gives empty text."""
    codec = broadcast_cached(df.sparkSession, Codec(read_tokenizer(tokenizer_file)))
    return with_computed_columns(
        df,
        F.coalesce("token_ids", F.lit(b"")),
        lambda ids: codec().decode(ids),
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, to show where tokenization is lossy."""
    codec = broadcast_cached(docs.sparkSession, Codec(read_tokenizer(tokenizer_file)))

    def encode_and_decode(texts: pa.Array) -> dict:
        encoded = codec().encode(texts)
        return encoded | codec().decode(encoded["token_ids"])

    return with_computed_columns(
        docs,
        sanitize_text(),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        _SLICE_BYTES,
    )


class Codec:
    """Encodes and decodes Arrow batches. Rejects tokenizers with unsupported options that would change the ids."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_options(config)
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._specials = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._letters = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._last_letters = {
            token[0]: token_id
            for token, token_id in vocabulary.items()
            if token[1:] == word_suffix
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._prefixes = PrefixEncoder(
            [*self._letters.values(), *self._last_letters.values()], merges
        )
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        if supports_word_encoding(config):
            self._texts = WordEncoder(self._encode_strings, self._encode_letters)
        else:
            self._texts = TextEncoder(self._encode_strings)

    def encode(self, texts: pa.Array) -> dict:
        ids, offsets = self._texts(texts)
        return {"n_tokens": np.diff(offsets), "token_ids": pack_ids(ids, offsets)}

    def decode(self, packed: pa.Array) -> dict:
        ids, offsets = unpack_ids(packed)
        token_strings = self._names.take(np.minimum(ids, len(self._names) - 1))
        tokens = Pieces(token_strings, offsets).without(
            token_strings.is_null().to_numpy(False)
        )
        if self._decoder is None:
            return {"decoded": tokens.joined(" ")}
        tokens_per_row = np.split(tokens.items.to_numpy(False), tokens.offsets[1:-1])
        return {
            "decoded": [
                self._decoder.decode(token_strings.tolist())
                for token_strings in tokens_per_row
            ]
        }

    def _encode_strings(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array([self._encode_string(text) for text in texts], ID_LIST_TYPE)

    def _encode_string(self, text: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(text):
            if part in self._specials:
                ids.append(self._specials[part])
            elif part:
                for piece in self._pieces(part):
                    ids += self._encode_piece(piece)
        return ids

    def _encode_letters(self, words: Sequence[str]) -> pa.ListArray:
        pieces = (
            " ".join(words)
            .encode()
            .decode("latin-1")
            .translate(BYTE_TO_CHAR)
            .split(BYTE_TO_CHAR[ord(" ")])
        )
        return pa.array(list(map(self._encode_piece, pieces)), ID_LIST_TYPE)

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode one pre-tokenized piece, skipping out-of-vocabulary characters."""
        symbols = [
            *map(self._letters.get, piece[:-1]),
            self._last_letters.get(piece[-1:]),
        ]
        return self._prefixes.encode(
            [symbol for symbol in symbols if symbol is not None]
        )

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return (
            [text]
            if self._splitter is None
            else [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
        )


def _check_options(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE":
        raise ValueError(f"a {model['type']} tokenizer has no byte-pair merges")
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + (
        ("normalized",) if config["normalizer"] else ()
    )
    unsupported = {option for option in _UNSUPPORTED_OPTIONS if model.get(option)}
    unsupported |= {
        option
        for token in config["added_tokens"]
        for option in token_options
        if token[option]
    }
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
