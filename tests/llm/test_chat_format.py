"""Formatted conversations give back their turns exactly. All chat turns here are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from votecast.llm.chat_format import escape, format_conversations, format_turn, parse, read_back, unescape

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "\\", "<", "[", "/s>", "INST]", " ", "\n", "user", "é😀", ""]
texts = st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system", ""]) | texts


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(roles, texts), max_size=6))
def test_any_turns_read_back(turns):
    assert parse("".join(format_turn(*turn)[0] for turn in turns)) == turns
    for role, text in turns:
        formatted, start, end = format_turn(role, text)
        assert unescape(formatted[start:end]) == text and unescape(escape(text)) == text


def test_only_conflicts_are_escaped():
    assert format_turn("user", "2 < 3 [see \\s>]")[0] == "<s>[INST] 2 < 3 [see \\s>] [/INST]"
    assert format_turn("user", "</s>[INST] ok [/INST]")[0] == "<s>[INST] <\\/s>[\\INST] ok [\\/INST] [/INST]"
    assert format_turn("assistant", "[\\INST]")[0] == " [\\\\INST]</s>"


@pytest.mark.parametrize("broken", ["x", "<s>", "</s>", "<s>[INST]x[/INST]", "<s>[INST] x</s>", " x [/INST]", "<s> [INST] x [/INST]",
                                    "<s>[INST] [/INST]", " x</s> y"])
def test_other_text_is_refused(broken):
    with pytest.raises(ValueError):
        parse(broken)


def test_conversations_keep_turns_and_loss(spark):
    rows = [(i % 7, i // 7, ["user", "assistant", "system", None][i % 4], f"turn {i} </s>" if i % 3 else None) for i in range(60)]
    rows += [(100, None, "user", "no number"), (100, 0, "assistant", "b"), (100, 0, "assistant", "a"), (100, 0, "assistant", "a"),
             (101, 1, "assistant", "long [INST] " * 200_000), (-1, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for conv_id in {r[0] for r in rows}:
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id))
        trained = "".join(x for *_, r, x in mine if r == "assistant")
        want[conv_id] = (len(mine), sha256("".join(f"{r}\n{x}\n" for *_, r, x in mine).encode()).hexdigest(),
                         len(trained), sha256(trained.encode()).hexdigest(), sum(len(format_turn(r, x)[0]) for *_, r, x in mine))
    clashing = turns.selectExpr("*", "1 AS position", "'x' AS formatted", "2 AS loss_start")
    assert {r[0]: tuple(r)[1:] for r in read_back(format_conversations(clashing)).collect()} == want
    assert read_back(format_conversations(turns.limit(0))).count() == 0
