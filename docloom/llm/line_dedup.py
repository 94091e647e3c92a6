"""Deduplicate lines across documents using a sharded index instead of a line-level join.

Each index shard is a single row holding a minimal perfect hash of its distinct line hashes and the arrays it indexes.
Documents are never exploded: each block of documents probes the index with packed hashes and drops lines based on the
responses.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docloom.llm.blocks import (
    RESPONSE_SCHEMA,
    BLOCK_BYTES,
    LARGE_ROW_WRITE_OPTIONS,
    Block,
    Blocks,
    ShardRouter,
    message_schema,
    received,
    build_responses,
)
from docloom.llm.columns import MAX_DOC_ID
from docloom.llm.perfect_hash import PerfectHash
from docloom.llm.pieces import Pieces, factorize_rows, hash_strings_128, min_per_group
from docloom.session import materialize

MAX_COUNT = 255
SHARD_BYTES = 32 << 20
_INDEX_SCHEMA = "shard int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, owners binary"


@dataclass(frozen=True)
class LineIndex:
    """Index of each line's document frequency and smallest ``doc_id``. Empty shards have no row in ``shards``."""

    shards: DataFrame
    shard_count: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 10, shard_bytes: int = SHARD_BYTES
) -> LineIndex:
    """Build a line index of a corpus that later batches can be deduplicated against."""
    return _index(Blocks.of(docs.select("doc_id", "text")), min_chars, shard_bytes)


def remove_shared_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    index: LineIndex | None = None,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` rows, keeping them only for the smallest ``doc_id``.

    Lines are split on ``\\n`` and compared by a 128-bit hash of their key: the line with ASCII whitespace trimmed and
    A-Z lowercased. Lines whose key has fewer than ``min_chars`` code points are always kept. If ``index`` is given,
    document frequencies come from the indexed corpus instead of ``docs``, and unseen lines have a false positive rate
    of one in four billion.

    Returns every row, with ``text`` replaced by its remaining lines, plus ``n_lines`` and ``n_dropped``. Null text
    counts as one empty line, and null ids sort last. Rows with the same id are not deduplicated against each other, so
    duplicate rows get identical results. Empty input produces empty output. Other columns pass through, unless an
    output column has the same name. ``shard_bytes`` is the amount of text per index shard and never affects the result.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be from 2 to {MAX_COUNT}")
    blocks = Blocks.of(docs, block_bytes)
    index = index or _index(blocks, min_chars, shard_bytes)
    build_keys = partial(
        _LineKeys, min_chars=max(min_chars, index.min_chars), shards=index.shard_count
    )

    def probe_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        high, low = _unpack_hashes(messages)
        if not len(shard):
            return build_responses(messages, np.full(len(high), MAX_DOC_ID))
        counts, owners = lookup_hashes(shard.to_pylist()[0], high, low)
        return build_responses(
            messages, np.where(counts >= min_documents, owners, MAX_DOC_ID)
        )

    def drop_duplicate_lines(block: Block, block_responses: pa.Table) -> dict:
        keys = build_keys(block)
        lines = keys.lines
        deduped = keys.lines.without(keys.owned_elsewhere(block_responses))
        return {
            "text": deduped.joined("\n"),
            "n_lines": lines.counts(),
            "n_dropped": lines.counts() - deduped.counts(),
        }

    probes = blocks.ask(
        lambda block: build_keys(block).probes(), message_schema("high", "low")
    )
    responses = (
        index.shards.groupBy("shard")
        .cogroup(probes.groupBy("shard"))
        .applyInArrow(probe_shard, RESPONSE_SCHEMA)
    )
    return blocks.rewrite(
        responses, drop_duplicate_lines, "text string, n_lines bigint, n_dropped bigint"
    )


def _index(blocks: Blocks, min_chars: int, shard_bytes: int) -> LineIndex:
    shard_count = blocks.shard_count(shard_bytes)
    schema = message_schema("high", "low", "counts", "ids")
    partial_counts = blocks.ask(
        lambda block: _LineKeys(block, min_chars, shard_count).tallies(), schema
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, _INDEX_SCHEMA),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    return LineIndex(shards, shard_count, min_chars)


def build_index_arrays(
    high: np.ndarray, low: np.ndarray, counts: np.ndarray, owners: np.ndarray
) -> dict:
    """Build a shard from distinct hashes, using 5.5 bytes per hash plus the smallest id for shared lines only."""
    perfect_hash = PerfectHash.of(high, low)
    slot_order = np.empty(len(high), np.int64)
    slot_order[perfect_hash.slots(high, low)] = np.arange(len(high))
    counts = np.minimum(counts[slot_order], MAX_COUNT).astype(np.uint8)
    return {
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.words.tobytes(),
        "fingerprints": low[slot_order].astype("<u4").tobytes(),
        "counts": counts.tobytes(),
        "owners": owners[slot_order][counts > 1].astype("<i8").tobytes(),
    }


def lookup_hashes(
    shard: dict, high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's count (0 on a fingerprint mismatch) and smallest id (valid only if the count exceeds 1)."""
    slots = PerfectHash(
        np.frombuffer(shard["bits"], "<u8"), shard["level_sizes"]
    ).slots(high, low)
    is_known = (slots >= 0) & (
        np.frombuffer(shard["fingerprints"], "<u4")[slots] == low.astype(np.uint32)
    )
    counts = np.frombuffer(shard["counts"], np.uint8)
    owners = np.full(len(counts), MAX_DOC_ID)
    owners[counts > 1] = np.frombuffer(shard["owners"], "<i8")
    return counts[slots] * is_known, owners[slots]


class _LineKeys:
    """A block's lines, with hashes for those that meet the minimum length."""

    def __init__(self, block: Block, min_chars: int, shards: int):
        self.lines = Pieces.lines(block.texts)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines.items))
        self._places = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self._rows = self.lines.rows()[self._places]
        self._ids = block.ids[self._rows]
        self._high, self._low = hash_strings_128(keys.take(self._places))
        self._numbers, self._firsts = factorize_rows(self._high, self._low)
        self._route = ShardRouter(block, self._high[self._firsts], shards)

    def tallies(self) -> pa.Table:
        """Return each distinct hash with its document frequency and smallest id within the block."""
        once_per_row = factorize_rows(self._numbers, self._rows)[1]
        return self._route.messages(
            high=self._high[self._firsts],
            low=self._low[self._firsts],
            counts=np.minimum(
                np.bincount(self._numbers[once_per_row]), MAX_COUNT
            ).astype(np.uint8),
            ids=min_per_group(self._numbers, self._firsts, self._ids),
        )

    def probes(self) -> pa.Table:
        return self._route.messages(
            high=self._high[self._firsts], low=self._low[self._firsts]
        )

    def owned_elsewhere(self, responses: pa.Table) -> np.ndarray:
        is_duplicate = np.zeros(len(self.lines.items), bool)
        is_duplicate[self._places] = (
            self._route.answers(responses, np.int64)[self._numbers] < self._ids
        )
        return is_duplicate


def _unpack_hashes(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return received(messages, "high", np.uint64), received(messages, "low", np.uint64)


def _build_shard(tallies: pa.Table) -> pa.Table:
    high, low = _unpack_hashes(tallies)
    group_ids, first_indices = factorize_rows(high, low)
    counts = np.bincount(group_ids, received(tallies, "counts", np.uint8))
    owners = min_per_group(group_ids, first_indices, received(tallies, "ids", np.int64))
    arrays = build_index_arrays(high[first_indices], low[first_indices], counts, owners)
    return pa.Table.from_pylist([arrays]).add_column(0, "shard", tallies["shard"][:1])
