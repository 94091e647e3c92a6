"""Substring deduplication, with a count-min sketch prefilter so that most windows skip exact matching.

1. Each block builds a sketch of its windows. Sketches are shuffled in sparse form and merged per shard, so the merged
   sketch scales with the corpus and never has to fit on one machine. Each block gets back which of its windows have
   an estimated count of two or more. A count-min sketch never underestimates, so no duplicate is missed.
2. Only these candidate windows are grouped exactly, to find the first document containing each.
3. Each block removes the words covered by later occurrences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.batches import count_true_per_segment
from docloom.llm.blocks import (
    RESPONSE_SCHEMA,
    BLOCK_BYTES,
    Block,
    Blocks,
    ShardRouter,
    message_schema,
    received,
    build_responses,
)
from docloom.llm.pieces import (
    Pieces,
    factorize_rows,
    hash_strings_128,
    mix_hashes,
    min_per_group,
    window_hashes,
    remove_words,
)
from docloom.session import materialize


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    sketch_depth: int = 3,
    counters_per_window: float = 4.0,
    shard_bytes: int = 16 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id``, or at a lower offset in the same text. Duplicates are
    detected on the original input, before any removal. Words are removed with their trailing whitespace, and the
    rest of ``text`` is unchanged.

    Returns every row, with ``n_words`` and ``n_removed`` added. Null texts become empty and null ids sort last.
    Rows that share an id are not deduplicated against each other, so duplicate rows get identical results. Empty
    input gives empty output. Other columns pass through, unless their names collide with an output column.

    The sketch has ``sketch_depth`` rows of ``counters_per_window`` counters per window, and one shard per
    ``shard_bytes`` of text. These sizes only affect performance, never the result. The exact pass identifies windows
    by their shard plus 96 additional hash bits.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = Blocks.of(docs, block_bytes)
    shards = blocks.shard_count(shard_bytes)

    def build_sketch(block: Block) -> pa.Table:
        return _Windows(block, window, shards).sparse_sketch()

    def merge_sketches(messages: pa.Table) -> pa.Table:
        probes = received(messages, "probes", np.uint32)
        counts = received(messages, "counts", np.uint8)
        width = max(1, round(counters_per_window * len(probes)))
        return build_responses(
            messages, count_min_estimates(probes, counts, sketch_depth, width) > 1
        )

    def emit_candidates(block: Block, estimates: pa.Table) -> pa.Table:
        return _CandidateWindows(_Windows(block, window, shards), estimates).claims()

    def remove_duplicates(block: Block, block_responses: pa.Table) -> dict:
        windows = _Windows(block, window, shards)
        candidates = _CandidateWindows(
            windows, block_responses.filter(pc.invert(block_responses["exact"]))
        )
        duplicate_starts = candidates.later_starts(
            block_responses.filter(block_responses["exact"])
        )
        words = windows.words
        drop_mask = windows.words.covered(duplicate_starts, window)
        counts = {
            "n_words": words.counts(),
            "n_removed": count_true_per_segment(drop_mask, words.offsets),
        }
        return counts | {"text": remove_words(block.texts, drop_mask)}

    sketches = blocks.ask(build_sketch, message_schema("probes", "counts"))
    estimates = materialize(
        sketches.groupBy("shard").applyInArrow(merge_sketches, RESPONSE_SCHEMA)
    )
    candidate_messages = blocks.hear(
        estimates, emit_candidates, message_schema("probes", "checks", "ids")
    )
    duplicate_flags = candidate_messages.groupBy("shard").applyInArrow(
        _flag_duplicate_windows, RESPONSE_SCHEMA
    )
    responses = estimates.withColumn("exact", F.lit(False)).unionByName(
        duplicate_flags.withColumn("exact", F.lit(True))
    )
    return blocks.rewrite(
        responses, remove_duplicates, "text string, n_words bigint, n_removed bigint"
    )


def count_min_estimates(
    probes: np.ndarray, counts: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Merge sparse counts into a ``depth`` x ``width`` count-min sketch and return each probe's estimated count."""
    estimates = np.full(len(probes), np.iinfo(np.uint32).max, np.uint32)
    counts = counts.astype(np.uint32)
    for row in range(depth):
        buckets = (mix_hashes(probes + np.uint64(row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


class _Windows:
    """All sliding windows of a block. A key's high 32 bits select its shard, and the low 32 its sketch counters."""

    def __init__(self, block: Block, width: int, shards: int):
        self.block = block
        self.width = width
        self.shards = shards
        self.words = Pieces.words(block.texts)
        self.starts = self.words.window_starts(width)
        word_keys, self.word_checks = hash_strings_128(self.words.items)
        self.keys = window_hashes(word_keys, width)[self.starts]
        self._numbers, self._firsts = factorize_rows(self.keys)
        self._route = ShardRouter(block, self.keys[self._firsts], shards)

    def sparse_sketch(self) -> pa.Table:
        """Return the block's sketch in sparse form. Counts are capped at two, which is enough to detect duplicates."""
        counts = np.minimum(np.bincount(self._numbers), 2).astype(np.uint8)
        return self._route.messages(
            probes=self.keys[self._firsts].astype(np.uint32), counts=counts
        )

    def may_repeat(self, estimates: pa.Table) -> np.ndarray:
        return self._route.answers(estimates, bool)[self._numbers]


class _CandidateWindows:
    """The windows of a block whose estimated count in the merged sketch is greater than one."""

    def __init__(self, windows: _Windows, estimates: pa.Table):
        is_candidate = windows.may_repeat(estimates)
        self._starts = windows.starts[is_candidate]
        self._keys = windows.keys[is_candidate]
        self._checks = window_hashes(windows.word_checks, windows.width)[self._starts]
        self._rows = windows.words.rows()[self._starts]
        self._ids = windows.block.ids[self._rows]
        self._numbers, self._firsts = factorize_rows(self._keys, self._checks)
        self._claimants = min_per_group(self._numbers, self._firsts, self._ids)
        self._route = ShardRouter(
            windows.block, self._keys[self._firsts], windows.shards
        )

    def claims(self) -> pa.Table:
        """Build shard messages pairing each distinct window with its smallest document id in this block."""
        probes = self._keys[self._firsts].astype(np.uint32)
        return self._route.messages(
            probes=probes, checks=self._checks[self._firsts], ids=self._claimants
        )

    def later_starts(self, duplicate_flags: pa.Table) -> np.ndarray:
        """Return the start indices of windows that duplicate an earlier occurrence."""
        is_duplicate = np.ones(len(self._starts), bool)
        is_duplicate[factorize_rows(self._numbers, self._rows)[1]] = False
        is_duplicate |= self._ids > self._claimants[self._numbers]
        is_duplicate |= self._route.answers(duplicate_flags, bool)[self._numbers]
        return self._starts[is_duplicate]


def _flag_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Flag each candidate window that also occurs in a document with a smaller id."""
    ids = received(messages, "ids", np.int64)
    group_ids, first_indices = factorize_rows(
        received(messages, "checks", np.uint64), received(messages, "probes", np.uint32)
    )
    return build_responses(
        messages, ids > min_per_group(group_ids, first_indices, ids)[group_ids]
    )
