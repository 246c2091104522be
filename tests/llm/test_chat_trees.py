"""Chat trees: exact round trips, and every turn trained on once per sequence. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from smogwatch.llm.chat_trees import Vocabulary, digest_conversations, escape, format_conversations, turn_header, unescape

SCHEMA = "conv_id long, turn int, role string, text string, start string, shared int"
MARKS = ["</turn>", "\\</turn>", "\\\\<turn user>\n", "<turn", "a\\", "\\", "</turn", "<|endoftext|>", ""]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def chats() -> list[tuple]:
    system, ask = ("system", "Be kind."), ("user", "What is été 中文 \U0001f600?\r\n")
    talks = {
        1: [system, ask, ("assistant", "A season."), ("user", "Sure?"), ("assistant", "Yes.")],
        2: [system, ask, ("assistant", "A season."), ("user", "Which?"), ("assistant", "Summer.")],
        3: [system, ask, ("assistant", "Words.")], 4: [system, ask], 5: [system, ask], None: [system, ("user", "No id")],
        6: [("assistant", mark) for mark in MARKS], 7: [("odd <turn>\n role", None), (None, "no role"), ("", "")],
        8: [("user", "long " * 60_000), ("assistant", "short")], 9: [("assistant", "word " * 3)] * 300}
    return [(i, turn, role, text, "s", 1) for i, turns in talks.items() for turn, (role, text) in enumerate(turns)]


def digests(rows) -> dict:
    talks = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        talks[row[0]].append((row[2] or "", row[3] or ""))
    out = {}
    for i, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted = sum(len(turn_header(role) + escape(text) + "\n</turn>\n") for role, text in turns)
        out[i] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), formatted)
    return out


def test_round_trip(spark, ranks):
    table = spark.createDataFrame(chats(), SCHEMA).repartition(6)
    found = digest_conversations(format_conversations(table, ranks), ranks).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == digests(chats())
    assert len(found) == len(digests(chats()))


def test_marks_in_texts_are_escaped():
    for text in [a + b for a in MARKS for b in MARKS]:
        assert unescape(escape(text)) == text
        assert "<turn" not in escape(text).replace("\\<turn", "") and "</turn" not in escape(text).replace("\\</turn", "")


def test_shared_turns_come_once_and_branches_do_not_see_each_other(spark, ranks):
    rows = [row for row in chats() if row[0] in (1, 2, 3, 4, 5)]
    parts = format_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1), ranks).collect()
    with open(ranks, "rb") as f:
        vocabulary = Vocabulary(f.read())
    sequences = defaultdict(dict)
    for part in parts:
        sequences[part.sequence_id].update({part.start + i: pair for i, pair in enumerate(zip(part.tokens, part.position_ids))})
    for part in parts:
        seen = [sequences[part.sequence_id][i] for span in part.attends for i in range(span.start, span.end)]
        assert [position for _, position in seen] + part.position_ids == list(range(len(seen) + len(part.tokens)))
        if not part.tokens:
            turns = [row for row in rows if row[0] == part.conv_id]
            assert vocabulary.text([token for token, _ in seen]) == "".join(turn_header(r[2]) + r[3] + "\n</turn>\n" for r in turns)
    if len(sequences) == 1:
        assert sum(bool(part.tokens) for part in parts) == len({tuple(r[2:4] for r in rows if r[0] == row[0] and r[1] <= row[1]) for row in rows})


def test_many_copies_fill_several_sequences(spark, ranks):
    copies = [(i, turn, role, "same", "s", 1) for i in range(5000) for turn, role in enumerate(("user", "assistant"))]
    formatted = format_conversations(spark.createDataFrame(copies, SCHEMA), ranks)
    parts = formatted.select("sequence_id", "conv_id", "turn").toPandas()
    sizes = parts.groupby("sequence_id").size()
    assert len(sizes) > 1 and sizes.max() < 2500
    assert np.array_equal(sorted(parts[parts.turn == 2].conv_id), np.arange(5000))


def test_no_conversations(spark, ranks):
    assert digest_conversations(format_conversations(spark.createDataFrame([], SCHEMA), ranks), ranks).count() == 0
