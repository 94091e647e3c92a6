"""A chat template whose output can be parsed back losslessly."""

import json
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docloom.llm.batches import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    pack_segments,
)
from docloom.llm.pieces import Pieces
from docloom.llm.token_ids import BYTE_TO_CHAR, ID_TYPE, WordCache, read_tokenizer

LOSS_ROLE = "assistant"

# Start and end tokens for each built-in role. Other roles use the format ROLE_START role ROLE_END text TURN_END.
TURN_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    LOSS_ROLE: ("<s>", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_TOKENS = (
    *(token for delimiters in TURN_DELIMITERS.values() for token in delimiters),
    ROLE_START,
    ROLE_END,
    TURN_END,
)

_CONTROL_TOKEN_PATTERN = "|".join(map(re.escape, CONTROL_TOKENS))
_NEEDS_ESCAPE = re.compile(
    "|".join(
        [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in CONTROL_TOKENS
            ),
        ]
    )
)
_ESCAPED = re.compile(r"\\(.)")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_CHAR_TO_BYTE = {ord(char): byte for byte, char in BYTE_TO_CHAR.items()}
_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in TURN_DELIMITERS.items()
}

# Character class of each UTF-8 byte. Non-ASCII whitespace starts with one of four lead bytes.
_SPACE, _PERHAPS_SPACE, _LETTER, _SIGN, _BEYOND_ASCII = range(5)
_BYTE_CLASSES = np.repeat(np.uint8([_SIGN, _BEYOND_ASCII]), 128)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = _PERHAPS_SPACE


def escape(text: str) -> str:
    """Double each backslash, and escape each control token by inserting one after its first character."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation."""
    parts = re.split(f"({_CONTROL_TOKEN_PATTERN})", formatted)
    for before, token, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if token == ROLE_END:
            yield unescape(before), unescape(after)
        elif token in _ROLE_BY_START_TOKEN:
            yield _ROLE_BY_START_TOKEN[token], unescape(after)


class ChatTokenizer:
    """A lossless byte-level tokenizer, extended with reserved ids for ``CONTROL_TOKENS`` that no text can produce."""

    def __init__(self, tokenizer_file: str):
        config = read_tokenizer(tokenizer_file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if config["normalizer"] or not pre_tokenizer.items() >= _BYTE_LEVEL.items():
            raise ValueError(
                "chat formatting needs a byte-level tokenizer that leaves its text unchanged"
            )
        first_unused_id = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(t["id"] for t in config["added_tokens"]),
            ]
        )
        self.control_ids = {
            token: token_id
            for token_id, token in enumerate(CONTROL_TOKENS, first_unused_id)
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config | {"added_tokens": []}))
        id_to_token = {
            token_id: token
            for token, token_id in (
                *config["model"]["vocab"].items(),
                *self.control_ids.items(),
            )
        }
        latin1_tokens = (
            id_to_token.get(token_id, "").translate(_CHAR_TO_BYTE)
            for token_id in range(max(id_to_token) + 1)
        )
        self._spellings = pa.array(
            [token.encode("latin-1", "replace") for token in latin1_tokens],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._known = WordCache(self._encode_pieces)

    def encode_turns(self, turns: Sequence[tuple[str, str]]) -> list[np.ndarray]:
        """Encode each (role, text) turn. Built-in roles get exactly one delimiter id on each side of the text."""
        roles = [role for role, _ in turns]
        texts = [text for _, text in turns]
        custom_roles = list(set(roles) - TURN_DELIMITERS.keys())
        control_ids = self.control_ids
        encoded = self._encode([*custom_roles, *texts])
        delimiter_ids = {
            role: ([control_ids[start]], [control_ids[end]])
            for role, (start, end) in TURN_DELIMITERS.items()
        }
        for role, ids in zip(custom_roles, encoded):
            delimiter_ids[role] = [
                control_ids[ROLE_START],
                *ids,
                control_ids[ROLE_END],
            ], [control_ids[TURN_END]]
        return [
            np.concatenate([prefix, ids, suffix], dtype=np.int32)
            for (prefix, suffix), ids in zip(
                map(delimiter_ids.get, roles), encoded[len(custom_roles) :]
            )
        ]

    def encode_turn(self, role: str, text: str) -> list[int]:
        return self.encode_turns([(role, text)])[0].tolist()

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to formatted text without unescaping it."""
        return (
            flatten_bytes(self._spellings.take(np.asarray(ids, np.int32)))[0]
            .tobytes()
            .decode(errors="replace")
        )

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        pieces = _split_at_token_boundaries(pa.array(map(escape, texts), pa.string()))
        dict_encoded = pieces.items.dictionary_encode()
        ids, offsets = flatten_lists(
            self._known.ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return np.split(ids.to_numpy(), offsets[pieces.offsets[1:-1]])

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.ListArray:
        """Encode all pieces in one call to amortize the call overhead, then split the ids by byte offset."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = lengths_to_offsets(self._lengths[ids])
        piece_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        if token_offsets[-1] != piece_offsets[-1]:
            raise ValueError(
                "chat formatting needs a byte-level tokenizer that has a token for every byte"
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, piece_offsets).astype(np.int32), ids
        )


def _split_at_token_boundaries(texts: pa.Array) -> Pieces:
    """Split where the byte-level regex always does: after a run of letters, and before the space preceding a word.

    Only ASCII letters and whitespace are recognized. A missed boundary only affects performance, because the tokenizer
    then splits there itself.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (
        byte_classes[1:] > _PERHAPS_SPACE
    )
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _SIGN)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Pieces(
        pack_segments(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )
