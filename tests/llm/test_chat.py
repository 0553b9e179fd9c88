"""Test branch selection against a reference tree traversal, and chat template round trips. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_jvm_only
from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse.llm.chat_format import format_branches, extract_loss_texts, parse_turns
from tillhouse.llm.reply_trees import select_top_branches, turns_to_reply_trees

LINKS_SCHEMA = "tree_id int; message_id int; parent_id int; score double"
TURNS_SCHEMA = "conv_id int; turn int; role string; text string"


def collect_branch_paths(branches_df):
    paths = {}
    for row in sorted(branches_df.collect(), key=lambda row: row.position):
        paths.setdefault((row.tree_id, row.branch), []).append(row.message_id)
        assert len(paths[row.tree_id, row.branch]) == row.position + 1
    return paths


def expected_best_paths(links, per_tree):
    best_paths = {}
    for tree in {link[0] for link in links}:
        nodes = {
            message_id: (parent_id, score)
            for tree_id, message_id, parent_id, score in links
            if tree_id == tree
        }
        paths = [
            [leaf]
            for leaf in set(nodes) - {parent_id for parent_id, _ in nodes.values()}
        ]
        for path in paths:
            while nodes[path[0]][0] is not None:
                path.insert(0, nodes[path[0]][0])
        paths.sort(
            key=lambda path: (
                -sum(nodes[node][1] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        best_paths |= {
            (tree, rank): path for rank, path in enumerate(paths[:per_tree], 1)
        }
    return best_paths


def format_turns(turns_df):
    messages_df = turns_to_reply_trees(turns_df)
    return format_branches(select_top_branches(messages_df), messages_df)


def test_selects_top_branches_of_random_flat_and_deep_trees(spark):
    rng = random.Random(8)
    parent_selectors = [
        rng.randrange,
        lambda node: 0,
        lambda node: max(node - rng.randint(1, 2), 0),
        lambda node: node - 1,
    ]
    links = [
        (tree_id, node, get_parent(node) if node else None, rng.randint(-2, 2))
        for tree_id, get_parent in enumerate(parent_selectors)
        for node in range(33)
    ]
    assert collect_branch_paths(
        select_top_branches(table(spark, LINKS_SCHEMA, links), per_tree=3)
    ) == expected_best_paths(links, 3)


def test_handles_orphans_cycles_nulls_and_duplicate_messages(spark, as_on_large_data):
    orphans = [
        (1, 1, 99, None),
        (1, 2, 1, 4.0),
        (1, 2, 1, 4.0),
        (1, 3, 1, 1.0),
        (1, None, 3, 9.0),
        (None, 1, None, 1),
    ]
    cycles = [
        (2, 1, 2, 9.0),
        (2, 2, 1, 9.0),
        (2, 3, 2, 9.0),
        (2, 4, None, 0.0),
        (3, 1, 1, 1.0),
    ]
    branches_df = select_top_branches(
        table(spark, LINKS_SCHEMA, orphans + cycles).selectExpr(
            "*", "0 AS depth", "0 AS ancestor"
        )
    )
    assert to_multiset(branches_df) == to_multiset(
        [(1, 1, 2.0, 1, 0), (1, 1, 2.0, 2, 1), (2, 1, 0.0, 4, 0)]
    )


def test_renders_chat_template_and_loss_mask(spark, only_native):
    rows = [
        (1, None, "user", "bye"),
        (1, 7, "assistant", "é <|im_end|>"),
        (1, 2, "user", "hi"),
    ]
    conversation_df = format_turns(
        table(spark, TURNS_SCHEMA, rows).selectExpr("*", "0 AS position")
    )
    assert_jvm_only(conversation_df)
    (row,) = conversation_df.collect()
    assert row.text == (
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
        "<|im_start|>user\nbye<|im_end|>\n"
    )
    assert row.loss_spans == [(52, 66)]
    assert final_plan(conversation_df).split("Union")[0].count("Exchange") == 1


def test_breaks_turn_ties_by_role_and_text(spark, as_on_large_data):
    turns = [
        (0, "user", "z"),
        (1, None, "c"),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, "a", "x"),
        (None, "a", "y"),
    ]
    conversation_df = format_turns(
        table(spark, TURNS_SCHEMA, [(1, *row) for row in reversed(turns)])
    )
    assert conversation_df.select(parse_turns(F.col("text"))).first()[0] == [
        (role or "", text) for _, role, text in turns
    ]


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["shuffled", "broadcast"]
)
def test_branches_include_shared_messages_and_exclude_unselected_ones(
    spark, broadcast_limit
):
    roots = [
        (1, 0, None, 0, "user", "ask"),
        (1, 0, None, 0, "user", None),
        (2, 0, None, 0, "user", "alone"),
    ]
    replies = [(1, i, 0, i, "assistant", f"reply {i}") for i in range(1, 9)]
    messages_df = table(
        spark, f"{LINKS_SCHEMA}; role string; text string", roots + replies
    )
    joined_text = F.array_join(parse_turns(F.col("text"))["text"], ", ")
    expected = [(1, 1, "ask, reply 8"), (1, 2, "ask, reply 7"), (2, 1, "alone")]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        formatted_df = format_branches(
            select_top_branches(messages_df, per_tree=2), messages_df
        )
        assert to_multiset(
            formatted_df, "tree_id", "branch", joined_text
        ) == to_multiset(expected)


def test_round_trip_preserves_arbitrary_roles_and_text(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "😀",
        "$1",
        "%0A",
        "+",
        " ",
    ]
    texts = [
        None,
        "",
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=8)) for _ in range(117)),
    ]
    roles = [
        rng.choice(["assistant", "assistant", "user", None, text and text[:20]])
        for text in texts
    ]
    rows = [(i // 3, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    rows.insert(4, rows[4])
    parsed_cols = parse_turns(F.col("text")), extract_loss_texts(
        F.col("text"), F.col("loss_spans")
    )
    parsed_rows = (
        format_turns(table(spark, TURNS_SCHEMA, rows))
        .select("tree_id", *parsed_cols)
        .collect()
    )
    assert len(parsed_rows) == 40
    for conv_id, turns, loss_texts in parsed_rows:
        expected_turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_empty_input_returns_no_rows(spark):
    assert format_turns(table(spark, TURNS_SCHEMA, [])).collect() == []
