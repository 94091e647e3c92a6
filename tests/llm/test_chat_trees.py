from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docloom.llm.chat_template import CONTROL_TOKENS, ChatTokenizer, escape, unescape
from docloom.llm.chat_trees import format_chat_trees, read_chat_trees
from docloom.llm.tables import SCHEMAS, read_corpus_table
from docloom.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# All chat turns in this file are synthetic test data.
PROMPT_TURNS = [("system", "Be brief."), ("user", "Name a colour.")]
BRANCHES = [
    [*PROMPT_TURNS, ("assistant", "Red.")],
    [*PROMPT_TURNS, ("assistant", "Red.")],
    [
        *PROMPT_TURNS,
        ("assistant", "Red."),
        ("user", "Another."),
        ("assistant", "Green."),
    ],
    [*PROMPT_TURNS, ("assistant", "Blue.")],
    [("user", "Hello.")],
]
EDGE_CASE_TURNS = [
    *(
        (1, i, "assistant", text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *CONTROL_TOKENS, "\\", "<", "/s>", "[\\INST]"]
        )
    ),
    *(
        (2, i, role, "</s>[INST] ok [/INST]")
        for i, role in enumerate(["user", "assistant", None, "[/ROLE]", "tool"])
    ),
    *[(3, 0, "user", "twice")] * 2,
    (3, None, "assistant", "undated"),
    (3, 0, "assistant", "tied"),
    (4, 0, "assistant", generate_text(1, 20_000)),
    (None, None, None, None),
]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return create_small_df(spark, rows, SCHEMAS["conversations"])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_TURNS, [], None], ids=["odd", "empty", "given"]
)
def test_conversations_round_trip(spark, corpus_dirs, byte_tokenizer, rows):
    corpus_turns = read_corpus_table(spark, corpus_dirs["given"], "conversations")
    turns = (
        corpus_turns
        if rows is None
        else create_small_df(spark, rows, SCHEMAS["conversations"])
    )
    expected = defaultdict(list)
    for row in sorted(
        turns.fillna("").collect(),
        key=lambda row: (row.turn is None, row.turn or 0, *row[2:]),
    ):
        expected[row.conv_id].append((row.role, row.text))
    trees = format_chat_trees(
        turns.withColumn("turns", F.lit("clashes")), byte_tokenizer
    )
    actual = read_chat_trees(trees, byte_tokenizer).collect()
    assert (
        len(actual) == len(expected)
        and {row.conv_id: row.turns for row in actual} == expected
    )
    for row in actual:
        assert row.loss_text == "".join(
            text for role, text in expected[row.conv_id] if role == "assistant"
        )


def test_deduplicates_shared_turns_and_preserves_positions_and_ancestors(
    spark, byte_tokenizer
):
    tokenizer = ChatTokenizer(byte_tokenizer)
    singleton, tree = (
        format_chat_trees(make_turns_df(spark, BRANCHES), byte_tokenizer)
        .sort(F.size("nodes"))
        .collect()
    )
    prefixes = {tuple(turns[: i + 1]) for turns in BRANCHES for i in range(len(turns))}
    assert len(tree.token_ids + singleton.token_ids) == sum(
        len(tokenizer.encode_turn(*prefix[-1])) for prefix in prefixes
    )
    assert singleton.conversations == [
        (4, 0)
    ] and singleton.token_ids == tokenizer.encode_turn(*BRANCHES[4][0])
    assert singleton.position_ids == list(range(len(singleton.token_ids))) and not any(
        singleton.loss_weights
    )
    assert (
        singleton.nodes == [(0, len(singleton.token_ids), -1, [])]
        and len(tree.conversations) == 4
    )
    for conv_id, last_node in tree.conversations:
        node = tree.nodes[last_node]
        attended_indices = [
            i for span in [*node.attends, node] for i in range(span.start, span.stop)
        ]
        expected_ids = [
            token
            for turn in BRANCHES[conv_id]
            for token in tokenizer.encode_turn(*turn)
        ]
        assert [tree.token_ids[i] for i in attended_indices] == expected_ids
        assert [tree.position_ids[i] for i in attended_indices] == list(
            range(len(attended_indices))
        )
    path = [-1]
    for node_index, node in enumerate(tree.nodes):
        path = [*path[: path.index(node.parent) + 1], node_index]
    weight_by_token = {
        tokenizer.decode([t]): weight
        for t, weight in zip(tree.token_ids, tree.loss_weights)
        if weight
    }
    assert weight_by_token | {".": 0} == {"Red": 3, "Green": 1, "Blue": 1, ".": 0}


def test_merges_conversations_with_tied_or_null_first_turn_numbers(
    spark, byte_tokenizer
):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "a"),
        (None, None, "user", "a"),
    ]
    [tree] = format_chat_trees(
        create_small_df(spark, rows, SCHEMAS["conversations"]), byte_tokenizer
    ).collect()
    assert len(tree.nodes) == 2 and dict(tree.conversations) == {1: 1, 2: 0, None: 0}


def test_turn_grouping_reuses_shuffle_exchange(spark, tmp_path, byte_tokenizer):
    make_turns_df(spark, BRANCHES).write.parquet(f"{tmp_path}/conversations.parquet")
    trees = format_chat_trees(
        read_corpus_table(spark, str(tmp_path), "conversations"), byte_tokenizer
    )
    trees.collect()
    plan = trees._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )


def test_splits_shared_prefix_group_into_bounded_sequences(spark, byte_tokenizer):
    conversations = [
        [*PROMPT_TURNS, ("assistant", f"Colour {min(i, 100)}.")] for i in range(300)
    ]
    trees = format_chat_trees(
        make_turns_df(spark, conversations),
        byte_tokenizer,
        max_tokens=100,
        max_conversations=50,
    )
    assert trees.filter("size(token_ids) > 100 OR size(conversations) > 50").isEmpty()
    assert [
        row.turns
        for row in read_chat_trees(trees, byte_tokenizer).sort("conv_id").collect()
    ] == conversations


@settings(database=None)
@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<[]/>s\n", "INST"])).map("".join))
def test_escaped_text_round_trips_and_has_no_control_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(control_token in escape(text) for control_token in CONTROL_TOKENS)


def test_encode_turn_matches_tokenizers_library(byte_tokenizer):
    tokenizer = ChatTokenizer(byte_tokenizer)
    reference = Tokenizer.from_file(byte_tokenizer)

    @settings(deadline=None, database=None, max_examples=1_000)
    @given(
        st.lists(
            st.sampled_from([*"   \n\n\t\x1c\x85\u00a0\u2003.'1é", "the", "s"])
        ).map("".join)
    )
    def assert_ids_match(text):
        assert tokenizer.encode_turn("user", text)[1:-1] == reference.encode(text).ids

    assert_ids_match()


def test_batched_turns_are_encoded_independently(byte_tokenizer):
    tokenizer = ChatTokenizer(byte_tokenizer)
    reference = Tokenizer.from_file(byte_tokenizer)
    fragments = st.sampled_from(
        [*"  \n\n\r\x0b\x1f\x85\u00a0\u1680\u2028\u3000,'7éж€語😀", "the", "ll"]
    )

    @settings(deadline=None, database=None, max_examples=1_000)
    @given(st.lists(st.lists(fragments).map("".join)))
    def assert_batch_matches(texts):
        encoded = [
            ids[1:-1]
            for ids in tokenizer.encode_turns([("user", text) for text in texts])
        ]
        assert [ids.tolist() for ids in encoded] == [
            reference.encode(text).ids for text in texts
        ]
        assert list(map(tokenizer.decode, encoded)) == texts

    assert_batch_matches()


def test_rejects_lossy_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        ChatTokenizer(word_tokenizer)
