"""Tests for collapsing and rendering chat logs. All turns are synthetic."""

import hashlib
import random

import pytest

from stallwise.llm import chat, queries
from stallwise.llm.chat import ChatTemplate, collapse_snapshots, render_conversations
from stallwise.llm.sql import MAXIMAL_CONVERSATIONS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import table

SCHEMA = "conv_id long, turn long, role string, text string"


def test_chat_formatting_matches_reference_sql(spark, supplied_dir):
    result = queries.chat_formatting(spark, supplied_dir)
    assert_matches_sql(result, MAXIMAL_CONVERSATIONS, supplied_dir)


@pytest.mark.parametrize("per_task", [1024, 2])
def test_keeps_only_maximal_conversations_regardless_of_length(
    spark, as_if_large, monkeypatch, per_task
):
    monkeypatch.setattr(chat, "_TURNS_PER_TASK", per_task)
    rng = random.Random(0)
    messages = [("user", "yes"), ("user", "no"), ("assistant", "yes"), ("use", "ryes")]
    logs = [rng.choices(messages, k=rng.randint(1, 4)) for _ in range(200)]
    long_log = rng.choices(messages, k=2000)
    logs += [long_log[:1999], long_log, long_log[1::-1] + long_log[2:1500], long_log]
    rows = [
        (conv_id, conv_id + 2 * position, *message)
        for conv_id, log in enumerate(logs)
        for position, message in enumerate(log)
    ]
    expected = [
        (conv_id, position, *message, logs.count(log))
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(other != log and other[: len(log)] == log for other in logs)
        for position, message in enumerate(log, 1)
    ]
    turns = collapse_snapshots(table(spark, rows, SCHEMA)).selectExpr(
        "*", "posexplode(turns)"
    )
    assert_rows(turns.selectExpr("conv_id", "pos + 1", "col.*", "copies"), expected)


def test_parts_repeat_system_turn_and_start_at_prompt_boundary(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    logs = {1: "suauuatatauaua", 2: "aaaaaaa", 3: "ua", 4: "sssauaua"}
    rows = [
        (conv_id, turn, roles[code], f"{code}{turn}")
        for conv_id in logs
        for turn, code in enumerate(logs[conv_id])
    ]
    parts = collapse_snapshots(table(spark, rows, SCHEMA), turns_per_part=4)
    assert_rows(
        parts.selectExpr("conv_id", "part", "array_join(turns.text, ' ')"),
        [
            (1, 0, "s0 u1 a2 u3 u4 a5 t6 a7 t8 a9"),
            (1, 1, "s0 u10 a11"),
            (1, 2, "s0 u12 a13"),
            (2, 0, "a0 a1 a2 a3 a4 a5 a6"),
            (3, 0, "u0 a1"),
            (4, 0, "s0 s1 s2 a3 u4 a5 u6 a7"),
        ],
    )
    assert render_conversations(parts).columns[:2] == ["conv_id", "part"]


def test_shuffles_text_only_once(spark, as_if_large, supplied_dir):
    plan = (
        queries.chat_formatting(spark, supplied_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    # The second exchange shuffles the retained conversation ids for the join with the texts.
    assert plan.toString().count("Exchange hashpartitioning") == 2


def test_renders_edge_case_turns_untruncated_with_loss_spans(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, None, "assistant", long_text), (1, 0, None, None), (1, 0, None, "")],
        *[(1, 5, "user", "😐"), (1, 5, "user", "😐"), (1, 5, "assistant", "Hi")],
        *[(2, 7, "unknown", ""), (None, 0, "user", "nobody's")],
        *[(3, 0, "user", "one"), (3, 0, "user", "two")],
        *((4, turn, "user", "x") for turn in range(1025)),
    ]
    tied_texts = sorted(
        ["one", "two"], key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    spans = [{"start": 21, "end": 24}, {"start": 43, "end": 500_044}]
    conversations = collapse_snapshots(table(spark, rows, SCHEMA))
    assert_rows(
        render_conversations(conversations, ChatTemplate("<", ">", ";")),
        [
            (
                1,
                4,
                1,
                f"<unknown>;<assistant>Hi;<user>😐;<assistant>{long_text};",
                spans,
            ),
            (3, 2, 1, "<user>{};<user>{};".format(*tied_texts), []),
            (4, 1025, 1, "<user>x;" * 1025, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(render_conversations(collapse_snapshots(table(spark, [], SCHEMA))), [])
