"""Format conversations as prefix trees, so that a model processes shared turns only once.

Conversations are sorted by their turn hashes. This gives the depth-first order of the prefix tree, so each
conversation only needs to be compared with the previous one. The sort uses range partitioning, which spreads a very
common prefix, or many duplicates of one conversation, across as many tasks as needed. A conversation with a unique
first turn cannot share a prefix, so it skips this sort and is packed in the partition where its turns were grouped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.llm.batches import (
    flatten_lists,
    join_segments,
    broadcast_cached,
    iter_slices,
)
from docloom.llm.chat_template import LOSS_ROLE, ChatTokenizer, parse_turns, unescape
from docloom.llm.columns import sanitize_text

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<start: int, stop: int, parent: int, attends: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: bigint, last_node: int>>"""
_CONVERSATION_SCHEMA = "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string"


def format_chat_trees(
    turns: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
) -> DataFrame:
    """Pack conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, into training sequences.

    Each sequence holds a prefix tree with one node per turn, in depth-first order under an empty root:

    - ``token_ids`` holds each node's tokens once, and ``position_ids`` each token's position within its conversations.
    - ``loss_weights`` is the number of conversations that share a token of assistant text, and 0 for other tokens.
    - ``nodes`` gives each node's span, its ``parent`` (-1 for none), and its ancestors' spans in ``attends``. A token
      attends to those spans and to the earlier tokens of its own node.
    - ``conversations`` gives the last node of each conversation.

    A sequence is flushed before it would exceed ``max_tokens`` or ``max_conversations``, and the next one repeats the
    shared turns. An oversized conversation is never truncated: it gets its own sequence and must fit in task memory.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows become repeated turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input produces no
    sequences, and other columns are ignored.
    """
    tokenizer = broadcast_cached(turns.sparkSession, ChatTokenizer(tokenizer_file))
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def pack_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for conv_id, conv_turns, tokens in _encode_conversations(batches, tokenizer()):
            num_new_tokens = sum(map(len, tokens[len(tree.shared_with(conv_turns)) :]))
            if tree.ends and (
                num_new_tokens
                and tree.size + num_new_tokens > max_tokens
                or len(tree.ends) >= max_conversations
            ):
                yield tree.to_batch(schema)
                tree = _PrefixTree()
            tree.add(conv_id, conv_turns, tokens)
        if tree.ends:
            yield tree.to_batch(schema)

    # A non-null join key lets both joins and the subsequent groupBy reuse a single shuffle of the turns.
    join_key = F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key")
    keyed_turns = turns.select(
        join_key,
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    unshared_keys = _find_unique_first_turn_keys(keyed_turns).hint("shuffle_hash")
    unshared, shareable = (
        _group_conversations(keyed_turns.join(unshared_keys, "key", how))
        for how in ("semi", "anti")
    )
    sort_keys = F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"])), F.col(
        "conv_id"
    )
    merged = (
        shareable.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_sequences, TREE_SCHEMA)
    )
    return merged.union(
        unshared.sortWithinPartitions("conv_id").mapInArrow(pack_sequences, TREE_SCHEMA)
    )


def read_chat_trees(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Reconstruct each conversation as the model sees it, by following the attention spans of its last node.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``, the unescaped text
    selected by the loss mask.
    """
    tokenizer = broadcast_cached(trees.sparkSession, ChatTokenizer(tokenizer_file))
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_SCHEMA))

    def decode_conversation(
        conv_id: int | None, node: dict, ids: np.ndarray, weights: np.ndarray
    ) -> dict:
        indices = np.concatenate(
            [
                np.arange(span["start"], span["stop"])
                for span in [*node["attends"], node]
            ]
        )
        formatted = tokenizer().decode(ids[indices])
        loss_text = unescape(tokenizer().decode(ids[indices[weights[indices] > 0]]))
        return dict(
            zip(
                schema.names,
                (conv_id, formatted, list(parse_turns(formatted)), loss_text),
            )
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, weights, nodes, conversations in zip(*batch.columns):
                arrays = ids.values.to_numpy(), weights.values.to_numpy()
                rows = [
                    decode_conversation(
                        conv["conv_id"], nodes[conv["last_node"]].as_py(), *arrays
                    )
                    for conv in conversations.as_py()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.select(
        "token_ids", "loss_weights", "nodes", "conversations"
    ).mapInArrow(decode_batches, _CONVERSATION_SCHEMA)


def _find_unique_first_turn_keys(keyed_turns: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation with an unambiguous first turn that starts no other conversation.

    Turn hashes are shuffled instead of the text.
    """
    turn_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("turn"))
    hashed = keyed_turns.select(
        "key", "turn", F.xxhash64("role", "text").alias("opening")
    )
    first_turns = hashed.withColumn("rank", F.rank().over(turn_window)).where(
        "rank = 1"
    )
    grouped = first_turns.withColumn("tied", F.count("*").over(turn_window)).groupBy(
        "opening"
    )
    counts = grouped.agg(
        F.sum("tied").alias("claims"), F.min("key.conv_id").alias("conv_id")
    )
    return counts.where("claims = 1").select(F.struct("conv_id").alias("key"))


def _group_conversations(keyed_turns: DataFrame) -> DataFrame:
    turn = F.struct(F.isnull("turn").alias("last"), "turn", "role", "text")
    sorted_turns = F.transform(
        F.sort_array(F.collect_list(turn)), lambda x: x.dropFields("last", "turn")
    )
    return (
        keyed_turns.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .select("key.conv_id", "turns")
    )


@dataclass
class _Node:
    turn: tuple[str, str]
    tokens: np.ndarray
    number: int
    start: int
    parent: int = -1
    position: int = 0
    attends: list[tuple[int, int]] = field(default_factory=list)
    conversations: int = 0

    @property
    def stop(self) -> int:
        return self.start + len(self.tokens)

    def hang_under(self, parent: "_Node") -> None:
        self.parent, self.position = parent.number, parent.position + len(parent.tokens)
        if parent.attends and parent.attends[-1][1] == parent.start:
            self.attends = [*parent.attends[:-1], (parent.attends[-1][0], parent.stop)]
        else:
            self.attends = [*parent.attends, (parent.start, parent.stop)]


class _PrefixTree:
    """Builds one sequence. Conversations arrive in depth-first order, so only the most recent path can be shared."""

    def __init__(self):
        self.size = 0
        self.ends: list[tuple[int | None, int]] = []
        self._nodes: list[_Node] = []
        self._path: list[_Node] = []

    def shared_with(self, turns: list[tuple[str, str]]) -> list[_Node]:
        mismatch_depths = (
            depth
            for depth, (node, turn) in enumerate(zip(self._path, turns))
            if node.turn != turn
        )
        return self._path[: next(mismatch_depths, len(turns))]

    def add(
        self,
        conv_id: int | None,
        turns: list[tuple[str, str]],
        tokens: list[np.ndarray],
    ) -> None:
        self._path = self.shared_with(turns)
        for depth in range(len(self._path), len(turns)):
            node = _Node(
                turns[depth], tokens[depth], number=len(self._nodes), start=self.size
            )
            if self._path:
                node.hang_under(self._path[-1])
            self._path.append(node)
            self._nodes.append(node)
            self.size = node.stop
        for node in self._path:
            node.conversations += 1
        self.ends.append((conv_id, self._path[-1].number))

    def to_batch(self, schema: pa.Schema) -> pa.RecordBatch:
        ids, positions, weights = np.zeros((3, self.size), np.int32)
        for node in self._nodes:
            ids[node.start : node.stop] = node.tokens
            positions[node.start : node.stop] = node.position + np.arange(
                len(node.tokens)
            )
            if node.turn[0] == LOSS_ROLE:
                weights[node.start + 1 : node.stop - 1] = node.conversations
        nodes = [
            (node.start, node.stop, node.parent, node.attends) for node in self._nodes
        ]
        return pa.record_batch(
            [[ids], [positions], [weights], [nodes], [self.ends]], schema=schema
        )


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer
) -> Iterator[tuple]:
    """Yield each conversation's id, turns and per-turn tokens. Turns are encoded in chunks of a few megabytes."""
    for batch in batches:
        turns, offsets = flatten_lists(batch["turns"])
        for row_slice in iter_slices(join_segments(turns.field("text"), offsets, "")):
            chunk_turns, chunk_offsets = flatten_lists(batch["turns"][row_slice])
            role_text_pairs = list(
                zip(
                    *(
                        chunk_turns.field(name).to_numpy(False)
                        for name in ("role", "text")
                    )
                )
            )
            tokens = tokenizer.encode_turns(role_text_pairs)
            for conv_id, start, stop in zip(
                batch["conv_id"][row_slice].to_pylist(),
                chunk_offsets,
                chunk_offsets[1:],
            ):
                yield conv_id, role_text_pairs[start:stop], tokens[start:stop]
