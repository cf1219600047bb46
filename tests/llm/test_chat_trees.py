"""Tests for conversation prefix trees. All chat turns are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from colophon.llm.chat_trees import ChatTemplate, build_chat_trees, read_chat_trees
from colophon.llm.queries import TOKENIZER_FILE
from colophon.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_tokenizer,
    generate_prose,
    with_clashing_columns,
)
from tests.support import rows_of, settings, make_df_from_tuples

SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello?")
CHATS = {
    1: [SYSTEM, HELLO, ("assistant", "Hi."), ("user", "Bye."), ("assistant", "Bye!")],
    2: [SYSTEM, HELLO, ("assistant", "Good day.")],
    3: [SYSTEM, HELLO, ("assistant", "Good day.")],
    4: [SYSTEM, HELLO],
    5: [HELLO, ("assistant", "</s><|turn|>user<|text|>\\ <\\/s>")],
}
FRAGMENTS = st.lists(
    st.sampled_from(["<", "</s>", "/s>", "\\", "<|turn|>", "<|text|>", "\n", "a"])
).map("".join)


def turns(spark, rows):
    return make_df_from_tuples(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def build_trees(spark, chats, **limits):
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    return build_chat_trees(
        turns(spark, rows), vocabulary_path(TOKENIZER_FILE), **limits
    )


def decode_trees(trees_df):
    rows = rows_of(
        read_chat_trees(trees_df, vocabulary_path(TOKENIZER_FILE)),
        "conv_id",
        "turns",
        "loss_text",
    )
    return {
        conv_id: ([tuple(turn) for turn in chat], loss_text)
        for conv_id, chat, loss_text in rows
    }


def expected_conversations(chats):
    return {
        conv_id: (chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in chats.items()
    }


@given(chat=st.lists(st.tuples(FRAGMENTS, FRAGMENTS), max_size=4))
def test_template_escapes_turn_delimiters(chat):
    template = ChatTemplate()
    formatted = "".join(part for turn in chat for part in template.parts(*turn))
    assert (
        formatted.count(template.close) == formatted.count(template.open) == len(chat)
    )
    assert [tuple(turn.values()) for turn in template.parse(formatted)] == chat


def test_deduplicates_shared_prefix_and_isolates_branches(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trees_df = build_trees(spark, CHATS)
        shared, singleton = sorted(
            trees_df.collect(), key=lambda tree: -len(tree.members)
        )
    assert [member.conv_id for member in singleton.members] == [5]
    assert sorted(node.conversations for node in shared.nodes) == [1, 1, 1, 2, 4, 4]
    assert [node.start for node in shared.nodes] == [
        0,
        *(node.end for node in shared.nodes[:-1]),
    ]

    prefix_end = shared.nodes[1].end
    replies = [
        node
        for node in shared.nodes
        if [tuple(span) for span in node.ancestors] == [(0, prefix_end)]
    ]
    assert [shared.position_ids[node.start] for node in replies] == [
        prefix_end,
        prefix_end,
    ]
    assert not any(shared.loss_mask[:prefix_end])
    assert decode_trees(trees_df) == expected_conversations(CHATS)


@pytest.mark.usefixtures("as_if_large")
def test_splits_chats_sharing_first_turn_into_bounded_sequences(spark):
    rng = random.Random(1)
    chats = {
        conv_id: [
            SYSTEM,
            ("user", f"{conv_id % 7}?"),
            ("assistant", generate_prose(rng, 5)),
        ]
        for conv_id in range(200)
    }
    chats |= {conv_id: [SYSTEM, HELLO] for conv_id in range(200, 300)}
    trees_df = build_trees(spark, chats, max_tokens=400, max_conversations=20)
    assert all(
        len(tree.token_ids) <= 400 and len(tree.members) <= 20
        for tree in trees_df.collect()
    )
    assert decode_trees(trees_df) == expected_conversations(chats)


def generate_branching_chats(count):
    rng = random.Random(3)
    return {
        conv_id: [
            (
                ("user", "assistant")[i % 2],
                rng.choice(["Yes.", "No, not today.", "Perhaps?"]),
            )
            for i in range(rng.randint(1, 6))
        ]
        for conv_id in range(count)
    }


@pytest.mark.usefixtures("as_if_large")
def test_trees_match_reference_trie(spark):
    def encode_turn(turn):
        parts = library_tokenizer().encode_batch(
            ChatTemplate().parts(*turn), add_special_tokens=False
        )
        return tuple(token for part in parts for token in part.ids)

    chats = generate_branching_chats(80)
    trie = Counter()
    for chat in chats.values():
        encoded = [encode_turn(turn) for turn in chat]
        trie.update(
            (sum(encoded[:depth], ()), tokens) for depth, tokens in enumerate(encoded)
        )

    actual = []
    for tree in build_trees(spark, chats).collect():
        for node in tree.nodes:
            prefix = tuple(
                t for start, end in node.ancestors for t in tree.token_ids[start:end]
            )
            span = slice(node.start, node.end)
            assert tree.position_ids[span] == [
                *range(len(prefix), len(prefix) + span.stop - span.start)
            ]
            actual.append(((prefix, tuple(tree.token_ids[span])), node.conversations))
    assert sorted(actual) == sorted(trie.items())


@pytest.mark.usefixtures("as_if_large")
def test_trees_are_independent_of_shuffle_partition_count(spark):
    chats = {
        conv_id: [SYSTEM, *chat, ("user", f"That was chat number {conv_id}.")]
        for conv_id, chat in generate_branching_chats(300).items()
    }

    def collect_trees(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return rows_of(build_trees(spark, chats, max_tokens=200))

    assert collect_trees(1) == collect_trees(7)


def test_edge_case_turns_round_trip(spark):
    long_text = generate_prose(random.Random(2), 30_000)
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, None, "a"),
    ]
    rows += [(None, 0, "user", "nobody's")]
    trees_df = build_chat_trees(
        with_clashing_columns(turns(spark, rows)), vocabulary_path(TOKENIZER_FILE)
    )
    assert decode_trees(trees_df) == expected_conversations(
        {
            1: [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, long_text]],
            2: [("", "a"), ("user", "b"), ("user", "b"), ("user", "last")],
            None: [("user", "nobody's")],
        }
    )


def test_empty_input(spark):
    assert decode_trees(build_trees(spark, {})) == {}
