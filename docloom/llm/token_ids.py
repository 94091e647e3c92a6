"""Batch tokenization. In a DataFrame, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers."""

import json
import re
import string
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docloom.llm.batches import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    pack_segments,
    iter_slices,
)
from docloom.llm.pieces import Pieces

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())
Encoder = Callable[[Sequence[str]], pa.ListArray]

_CACHE_BYTES = 32 << 20
_CALL_BYTES = 128 << 10
_WORDS_PER_CALL = 128

# A byte-level vocabulary maps printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_CHAR = {
    byte: chr(code_point) for code_point, byte in enumerate(_NON_PRINTABLE_BYTES, 0x100)
}

# Pipeline of a tokenizer that lowercases text, then keeps only letter runs, single digits and punctuation runs.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# A plain word is Latin-1 letters plus optional trailing punctuation. The normalizers above only lowercase it.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"


def read_tokenizer(path: str) -> dict:
    """The settings in a ``tokenizer.json``, without truncation and padding."""
    return json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack_segments(ids.astype(ID_TYPE, copy=False), offsets)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("token ids take four bytes each")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def supports_word_encoding(config: dict) -> bool:
    """Return whether this tokenizer is known to produce the same ids when a text is encoded word by word."""
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL]}
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch(r"<\S*[a-z]\S*", token["content"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes batches of texts, one text at a time."""

    def __init__(self, encode: Encoder):
        self._encode = encode

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        ids, offsets = flatten_lists(_encode_in_batches(texts, self._encode))
        return ids.to_numpy(), offsets


class WordEncoder:
    """Like ``TextEncoder``, but encodes each distinct word once and stores the result in a bounded cache.

    The letters of a plain word are lowercased and passed to ``encode_letters``; everything else goes to ``encode``.
    This lets ``Word,`` and ``word.`` share a cache entry, and most words skip the normalizer.
    """

    def __init__(
        self, encode: Encoder, encode_letters: Encoder, cache_bytes: int = _CACHE_BYTES
    ):
        self._letters = WordCache(encode_letters, cache_bytes)
        self._others = WordCache(encode, cache_bytes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Pieces.words(texts.cast(pa.string()))
        dict_encoded = words.items.dictionary_encode()
        unique_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD)
        prefixes = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)), ""
        ).dictionary_encode()
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(unique_words, _LETTERS), unique_words
        ).dictionary_encode()
        part_ids = pa.concat_arrays(
            [
                self._letters.ids_of(prefixes.dictionary),
                self._others.ids_of(suffixes.dictionary),
            ]
        )
        part_indices = np.column_stack(
            [prefixes.indices, suffixes.indices.to_numpy() + len(prefixes.dictionary)]
        )
        word_ids, bounds = flatten_lists(part_ids.take(part_indices.ravel()))
        ids, offsets = flatten_lists(
            pa.ListArray.from_arrays(bounds[::2].astype(np.int32), word_ids).take(
                dict_encoded.indices
            )
        )
        return ids.to_numpy(), offsets[words.offsets]


def build_library_encoder(config: dict) -> TextEncoder | WordEncoder:
    """Build an encoder backed by the ``tokenizers`` library. No special tokens are added."""
    tokenizer = Tokenizer.from_str(json.dumps(config))

    def encode(texts: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
            ID_LIST_TYPE,
        )

    if not supports_word_encoding(config):
        return TextEncoder(encode)
    whitespace_split = {
        "type": "Sequence",
        "pretokenizers": [{"type": "WhitespaceSplit"}, _BYTE_LEVEL],
    }
    word_tokenizer = Tokenizer.from_str(
        json.dumps(config | {"normalizer": None, "pre_tokenizer": whitespace_split})
    )
    model = config["model"]
    word_end_ids = np.array(
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(model["end_of_word_suffix"])
        ]
    )

    def encode_letters(words: Sequence[str]) -> pa.ListArray:
        """Encode many words per call to amortize call overhead, then split the ids on end-of-word tokens."""
        lines = (
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encodings = (
            word_tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        bounds = np.flatnonzero(np.append(True, np.isin(ids, word_end_ids)))
        return pa.ListArray.from_arrays(
            bounds[lengths_to_offsets(list(map(bool, words)))].astype(np.int32), ids
        )

    return WordEncoder(encode, encode_letters)


class WordCache:
    """Memory-bounded cache of token ids by word. Only cache misses are passed to ``encode``."""

    def __init__(self, encode: Encoder, max_bytes: int = _CACHE_BYTES):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, unique_words)
            .fill_null(len(unique_words))
            .to_numpy()
        )
        cache_indices = np.full(len(unique_words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, _encode_in_batches(unique_words.take(misses), self._encode)]
        )
        self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
        return self._ids.take(cache_indices[:-1])


def _encode_in_batches(strings: pa.Array, encode: Encoder) -> pa.ListArray:
    batches = (
        encode(strings[row_slice].to_numpy(False).tolist())
        for row_slice in iter_slices(strings, _CALL_BYTES)
    )
    return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *batches])
