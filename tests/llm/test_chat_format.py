"""Chat formatting: every text comes back, and the loss mask covers the assistant's."""

from __future__ import annotations

import hashlib
import random

import pytest

from starflow.llm.chat_format import CLOSE, OPEN, SEPARATOR, format_chats, read_turns, summarise_chats

# Made-up turns: pieces of control strings, their escapes and characters of several bytes.
PIECES = ["<|", "|>", "<", "|", "\\", "<\\|", "<\\\\|", OPEN, SEPARATOR, CLOSE, "é", "漢字", " ", "\n", "word", "😀"]
SCHEMA = "conv_id long, turn int, role string, text string, learn string, id int"


def made_up_turns() -> list[tuple]:
    draw = random.Random(3)
    text = lambda: "".join(draw.choices(PIECES, k=draw.randrange(7)))
    rows = [(k, turn, draw.choice(["user", "assistant", text()]), text()) for k in range(80) for turn in range(draw.randrange(1, 9))]
    rows += [(200, turn, "assistant" if turn % 2 else "user", f"turn {turn} <| " * 5) for turn in range(500)]
    rows += [(201, 0, None, "no role"), (201, 1, "assistant", None), (201, None, "assistant", "no number"), (None, 1, "assistant", "no id")]
    rows += [(202, 1, "user", "same"), (202, 1, "user", "same"), (202, 1, "assistant", "tie"), (203, 0, "assistant", "x" * 50_000)]
    draw.shuffle(rows)
    return rows


def in_order(rows: list[tuple]) -> dict:
    nulls_first = lambda row: tuple((value is not None, value) if value is not None else (False, 0) for value in row)
    conversations: dict = {}
    for key, _, role, text in sorted(rows, key=nulls_first):
        conversations.setdefault(key, []).append((role or "", text or ""))
    return conversations


@pytest.fixture(scope="module")
def turns(spark):
    # Small partitions stay apart, so that several tasks do share conversations.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # The table also has columns of its own named like those of the result.
    yield spark.createDataFrame([(*row, "own", 5) for row in made_up_turns()], SCHEMA).repartition(5)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


# Ordinary sizes, and limits that cut conversations within one task and between tasks.
LIMITS = [{}, {"part_bytes": 100}, {"long_turns": 3}, {"long_turns": 3, "part_bytes": 100}]


@pytest.mark.parametrize("limits", LIMITS)
def test_texts_and_loss_mask_come_back(turns, limits):
    parts: dict = {}
    for row in sorted(format_chats(turns, **limits).collect(), key=lambda row: row.part):
        parts.setdefault(row.conv_id, []).append(row)
    expected = in_order(made_up_turns())
    assert {key: [turn for part in own for turn in read_turns(part.text)] for key, own in parts.items()} == expected
    assert all(len(own) == 1 for own in parts.values()) == (not limits)
    for key, own in parts.items():
        masked = "".join(part.text[a:b] + CLOSE for part in own for a, b in part.learn)
        said = [text for _, text in read_turns(OPEN + SEPARATOR + masked.replace(CLOSE, CLOSE + OPEN + SEPARATOR))][:-1]
        assert said == [text for role, text in expected[key] if role == "assistant"]


@pytest.mark.parametrize("limits", LIMITS)
def test_summary_of_each_conversation(turns, limits):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    size = {row.conv_id: 0 for row in turns.collect()}
    for row in format_chats(turns).collect():
        size[row.conv_id] += len(row.text)
    expected = {}
    for key, own in in_order(made_up_turns()).items():
        learnt = "".join(text for role, text in own if role == "assistant")
        expected[key] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learnt), digest(learnt), size[key])
    assert {row[0]: tuple(row)[1:] for row in summarise_chats(turns, **limits).collect()} == expected


def test_control_strings_stand_between_texts_only(turns):
    for row in format_chats(turns).collect():
        n_turns = len(list(read_turns(row.text)))
        assert [row.text.count(sign) for sign in (OPEN, SEPARATOR, CLOSE)] == [n_turns] * 3


def test_no_conversations(turns):
    assert format_chats(turns.limit(0)).count() == 0
    assert summarise_chats(turns.limit(0)).count() == 0
