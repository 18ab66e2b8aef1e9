"""Test reply-tree paths against a reference traversal, and exact chat template round trips. All turns are synthetic."""

import hashlib
import itertools
import random
import re

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    frame,
    pick,
    get_query_plan,
    collect_rows,
    session_settings,
)
from trackmill.llm import reply_trees
from trackmill.llm.chat_format import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from trackmill.llm.queries import compute_chat_digests
from trackmill.llm.reply_trees import build_reply_chains, select_top_branches

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


@pytest.mark.parametrize("max_gathered", [20, reply_trees.MAX_GATHERED_MESSAGES])
def test_top_branches_match_reference_traversal(spark, monkeypatch, max_gathered):
    monkeypatch.setattr(reply_trees, "MAX_GATHERED_MESSAGES", max_gathered)
    rng, messages, expected = random.Random(0), [], []
    for conv_id in range(6):
        parents = [None] + [rng.randint(max(0, i - 3), i) for i in range(12 * conv_id)]
        scores, paths = [float(rng.randint(0, 3)) for _ in parents], [[0]]
        for node, parent in enumerate(parents[1:], 1):
            paths.append([*paths[parent], node])
        messages += [
            (conv_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        ranked = sorted(
            (-sum(scores[n] for n in p) / len(p), -len(p), p[-1])
            for p in paths
            if p[-1] not in parents
        )
        for branch_no, (neg_score, _, leaf) in enumerate(ranked[:3], 1):
            branch = {
                "conv_id": conv_id,
                "branch_no": branch_no,
                "branch_score": -neg_score,
                "n_turns": len(paths[leaf]),
            }
            expected += [
                branch | {"turn": turn, "role": "user", "text": str(n)}
                for turn, n in enumerate(paths[leaf])
            ]
    assert_same_rows(
        select_top_branches(frame(spark, messages, MESSAGE_SCHEMA), 3), expected
    )


def test_handles_orphans_duplicates_and_cycles(spark):
    messages = [
        (None, 1, 99, "user", "Hi", None),
        (None, 2, 1, "assistant", "Hello", 1.0),
        (None, 2, 1, "assistant", "Older", 0.0),
        (None, 3, 1, "assistant", "Worse", float("nan")),
        (5, 1, 2, "user", "a", 0.0),
        (5, 2, 1, "user", "b", 0.0),
        (5, 3, 2, "user", "c", 0.0),
    ]
    (formatted,) = collect_rows(
        format_conversations(
            frame(spark, messages, MESSAGE_SCHEMA).selectExpr("*", "0 AS node")
        )
    )
    assert pick(formatted, "conv_id", "formatted", "loss_spans") == {
        "conv_id": None,
        "formatted": "<s>[INST]Hi[/INST][ANS]Hello</s>",
        "loss_spans": [{"start": 23, "stop": 28}],
    }


def test_adversarial_text_round_trips_in_multipart_conversation(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"\\\\[<]>/s\n 😀$0", "[INST", "\\n"]
    roles = itertools.cycle(
        ["system", "user", "assistant", "tool[TEXT]\\", "assistant", ""]
    )
    turns = [
        (next(roles), "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for _ in range(120)
    ]
    messages = frame(
        spark,
        [(1, i, i - 1, *turn, 0.0) for i, turn in enumerate(turns)],
        MESSAGE_SCHEMA,
    )
    parts = collect_rows(
        format_conversations(messages, turns_per_row=50).orderBy("part_no")
    )
    assert (
        len(parts) == 3
        and [turn for part in parts for turn in parse_turns(part["formatted"])] == turns
    )
    loss_text = "".join(
        extract_loss_text(part["formatted"], part["loss_spans"]) for part in parts
    )
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert sum(part["formatted"].count("</s>") for part in parts) == 40


def test_digests_match_reference_for_edge_case_and_sample_rows(spark, sample):
    edge_cases = [
        (-1, 0, "user", "b"),
        (-1, 0, "user", "a"),
        (-1, None, None, "z"),
        (-1, 5, "assistant", None),
    ]
    edge_cases += [(None, 1, "assistant", "é" * 200_000)] * 2
    turn_sequences = [
        (0, 2, 2),
        (1, 2, 3),
        (-1, 0, 1),
        (0, 1, 5),
        (None,),
        (-(2**63), 2**63 - 1),
    ]
    edge_cases += [
        (-2 - n, turn, "assistant", f"at {turn}")
        for n, turns in enumerate(turn_sequences)
        for turn in turns
    ]
    rows = edge_cases + [
        tuple(pick(row, "conv_id", "turn", "role", "text").values())
        for row in sample["conversations"]
    ]
    turns = frame(spark, rows, TURN_SCHEMA).selectExpr("*", "0 AS message_id")
    assert_same_rows(
        compute_chat_digests(turns).drop("formatted_chars"), reference_digests(rows)
    )


def test_conversation_can_span_multiple_partitions_and_rows(spark):
    rows = [
        (min(n // 3, 9), n, ["user", "assistant"][n % 2], f"turn {n}")
        for n in range(90)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        digests = compute_chat_digests(frame(spark, rows, TURN_SCHEMA), turns_per_row=7)
        assert_same_rows(digests.drop("formatted_chars"), reference_digests(rows))


def test_text_is_shuffled_once_for_typical_conversations(spark, sample):
    turns = spark.read.parquet(f"{sample.folder}/conversations.parquet")
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = get_query_plan(format_conversations(build_reply_chains(turns)))
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange\nInput .*(?:text|content|marked)#",
                plan,
                re.MULTILINE,
            )
        )
        == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_chat_digests(frame(spark, [], TURN_SCHEMA)).collect() == []
