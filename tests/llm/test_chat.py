"""All chat turns in this file are synthetic test data."""

from collections import defaultdict
from random import Random

import pytest

from tests.llm.support import sorted_rows, random_text, sha256, with_clashing_columns
from vigia.llm.bpe import BpeTokenizer
from vigia.llm.chat_template import MARKERS
from vigia.llm.chat_trees import build_conversation_trees, decode_conversations
from vigia.llm.corpus import read_corpus_table
from vigia.llm.queries import CHAT_TOKENIZER, compute_chat_digests
from vigia.session import create_small_dataframe

ROLES = ("system", "user", "assistant", "user", "assistant")


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer.load(CHAT_TOKENIZER)


def turns(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "conv_id bigint, turn bigint, role string, text string"
    )


def make_turn_rows(conversations):
    return [
        (conv_id, i, ROLES[i], text)
        for conv_id, texts in enumerate(conversations)
        for i, text in enumerate(texts)
    ]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        yield conv_id, len(conv_turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def assert_round_trip(turns_df):
    expected = sorted_rows(
        expected_digests(turns_df.select("conv_id", "turn", "role", "text").collect())
    )
    assert (
        sorted_rows(
            compute_chat_digests(turns_df).drop("formatted_chars", "tree_id").collect()
        )
        == expected
    )


def test_sample_conversations_round_trip(spark, medium_dir):
    assert_round_trip(read_corpus_table(spark, medium_dir, "conversations"))


def test_text_and_role_cannot_inject_markers(spark):
    rng = Random(1)
    fragments = [
        *MARKERS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$0",
        "<|endoftext|>",
        "😀",
        " ok",
    ]

    def make_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    assert_round_trip(
        turns(
            spark,
            [
                (i // 3, i, rng.choice([*ROLES, make_payload()]), make_payload())
                for i in range(900)
            ],
        )
    )


def test_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (2, None, "assistant", "last"),
            (2, 5, None, "no role"),
        ],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 1, "assistant", "twice"),
            (3, 1, "assistant", "twice"),
        ],
        *[
            (None, 0, "tool", "x"),
            (None, 1, "assistant", "y"),
            (4, 0, "assistant", random_text(1, 100_000)),
        ],
    ]
    assert_round_trip(with_clashing_columns(turns(spark, rows)))
    assert_round_trip(turns(spark, []))


def test_shared_turns_are_emitted_once_depth_first(spark, many_partitions, tokenizer):
    rows = make_turn_rows(["sab", "sac", "sd", "sab", "sa", "z"])
    trees = build_conversation_trees(turns(spark, rows), tokenizer)
    tree, singleton = sorted(trees.collect(), key=lambda tree: -len(tree.token_ids))
    text = tokenizer.with_special_tokens(MARKERS).decoder().feed(tree.token_ids)
    assert text == "[SYS]s[/SYS][INST]a[/INST]<s>b</s><s>c</s>[INST]d[/INST]"
    assert tree.position_ids == [0, 1, 2, 3, 4, 5, 6, 7, 8, 6, 7, 8, 3, 4, 5]
    assert [i for i, is_target in enumerate(tree.loss_mask) if is_target] == [7, 10]
    assert [node.ancestors for node in tree.nodes] == [
        [],
        [(0, 3)],
        [(0, 6)],
        [(0, 6)],
        [(0, 3)],
    ]
    assert [node.conversations for node in tree.nodes] == [5, 4, 2, 1, 1]
    assert dict(tree.conversations) == {0: 2, 1: 3, 2: 4, 3: 2, 4: 1} and dict(
        singleton.conversations
    ) == {5: 0}
    assert (
        decode_conversations(trees, tokenizer).filter("conv_id = 1").first().formatted
        == "[SYS]s[/SYS][INST]a[/INST]<s>c</s>"
    )


def test_conversations_with_shared_prompt_are_split_into_bounded_trees(
    spark, many_partitions, tokenizer
):
    distinct = [
        ["Be brief.", random_text(i // 2, 5), random_text(i, 5)] for i in range(600)
    ]
    turns_df = turns(
        spark, make_turn_rows(distinct + [["Be brief.", "same", "same"]] * 400)
    )
    trees = build_conversation_trees(turns_df, tokenizer, max_tokens=500).collect()
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(1000))
    assert max(len(tree.token_ids) for tree in trees) <= 500
    # Buckets are assigned by hash, so each gets about 50 of the 400 duplicates.
    assert max(len(tree.conversations) for tree in trees) < 100
    assert len(trees) < 100
    for tree in trees:
        for node in tree.nodes:
            path_indices = [
                i
                for start, end in [*node.ancestors, (node.start, node.end)]
                for i in range(start, end)
            ]
            assert [tree.position_ids[i] for i in path_indices] == list(
                range(len(path_indices))
            )
    repartitioned_trees = build_conversation_trees(
        turns_df.repartition(5), tokenizer, max_tokens=500
    ).collect()
    assert sorted_rows(repartitioned_trees) == sorted_rows(trees)
