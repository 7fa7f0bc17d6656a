"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabwright.llm import chat, queries

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
EDGE_CASE_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<|user|>\nhi</s>\n",
    "\\",
    "<\\/s>",
    "a\\\n<",
    "<<|>\n",
    "\ufeff🙂é",
]
EDGE_CASE_TEXTS += ["$1", "", "x" * 200_000]


def parse_formatted_chats(formatted_df, template=chat.ChatTemplate()):
    parsed_cols = {
        "turns": chat.parse_turns(F.col("formatted"), template),
        "learned": chat.extract_masked_texts(
            F.col("formatted"), F.col("loss_mask"), template
        ),
    }
    return formatted_df.withColumns(parsed_cols).collect()


@pytest.mark.parametrize("branches", [2, None])
def test_ranked_paths_match_brute_force(spark, branches):
    rng, rows, expected = random.Random(2), [], set()
    for tree_id in range(6):
        parents = {
            node: rng.randrange(max(0, node - 3), node) if node else None
            for node in range(1 + 9 * tree_id)
        }
        scores = {node: float(rng.randrange(3)) for node in parents}
        rows += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank, tuple(path))
            for rank, path in enumerate(paths[:branches], 1)
        }
    results = parse_formatted_chats(
        chat.format_reply_trees(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=branches
        )
    )
    assert {
        (row.tree_id, row.rank, tuple(int(turn.text) for turn in row.turns))
        for row in results
    } == expected


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("<|im_start|>", ":\n", "<|im_end|>")],
)
def test_special_tokens_are_escaped_reversibly(spark, template):
    expected_turns = [
        (role, text) for text in EDGE_CASE_TEXTS for role in ("assistant", text[:30])
    ]
    rows = [
        (1, i, i - 1, role, text, 0.0) for i, (role, text) in enumerate(expected_turns)
    ]
    (row,) = parse_formatted_chats(
        chat.format_reply_trees(spark.createDataFrame(rows, MESSAGE_SCHEMA), template),
        template,
    )
    assert (
        list(map(tuple, row.turns)) == expected_turns and row.learned == EDGE_CASE_TEXTS
    )
    assert (
        row.formatted.count(template.turn_end) == len(expected_turns)
        and "[INST]" not in row.formatted
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, None, None, float("nan")),
        (1, 6, 5, None, None, float("nan")),
        *[
            (2, node, parent, "user", "in or below a cycle", 1.0)
            for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (None, None, None, "assistant", "no ids", 1.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(
        {"node": F.lit(1), "path": F.lit("clash")}
    )
    assert {
        row.tree_id: row.formatted
        for row in chat.format_reply_trees(messages_df).collect()
    } == {
        1: "<|user|>\norphan</s>\n<||>\n</s>\n",
        None: "<|assistant|>\nno ids</s>\n",
    }
    assert chat.format_reply_trees(messages_df.limit(0)).collect() == []


def test_flat_conversations_preserve_all_rows_without_python_udfs(spark):
    rows = "(1, 7, 'assistant', 'b'), (1, 7, 'assistant', 'b'), (1, NULL, 'user', 'z'), (1, -3, 'user', NULL)"
    digests_df = queries.compute_conversation_digests(
        spark.sql(f"VALUES {rows} AS turns(conv_id, turn, role, text)")
    )
    (row,) = digests_df.collect()
    assert (
        row.turns_sha256
        == hashlib.sha256(b"user\n\nassistant\nb\nassistant\nb\nuser\nz\n").hexdigest()
    )
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
        4,
        2,
        hashlib.sha256(b"bb").hexdigest(),
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_long_conversation_preserves_turn_order_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 4)
    turn_numbers = [
        -(2**63),
        -9,
        -8,
        -1,
        0,
        1,
        1,
        2,
        3,
        4,
        40,
        41,
        2**63 - 2,
        2**63 - 1,
        None,
        None,
    ]
    expected_turns = [("assistant", f"{i:02d}</s>") for i in range(len(turn_numbers))]
    rows = [
        (conv_id, turn, *message, "clash")
        for conv_id in (5, None)
        for turn, message in zip(turn_numbers, expected_turns)
    ]
    random.Random(1).shuffle(rows)
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, node string"
    )
    results = parse_formatted_chats(chat.format_conversations(turns_df))
    assert {row.tree_id: list(map(tuple, row.turns)) for row in results} == {
        5: expected_turns,
        None: expected_turns,
    }
    assert [row.learned for row in results] == [
        [text for _, text in expected_turns]
    ] * 2
    assert chat.format_conversations(turns_df.limit(0)).collect() == []


def test_shuffles_by_path_once_and_preserves_path_score(spark):
    rows = [(1, 1, None, "user", "a", 1.0), (1, 2, 1, "assistant", "b", 4.0)]
    formatted_df = chat.format_reply_trees(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum(
            "Exchange hashpartitioning" in line and "path#" in line
            for line in plan.splitlines()
        )
        == 1
    )
    assert [row[:5] for row in formatted_df.collect()] == [(1, 2, 1, 2.5, 2)]
