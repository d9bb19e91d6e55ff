from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlearn.llm.chat import Turn, fold, format_conversations, read_back, read_turns, render, unescape

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, id string"

# Made-up pieces that try to imitate the template.
PIECES = st.lists(st.sampled_from(["### ", "###", "#", "</turn>", " </turn>\n", "\\", ":", "user", "\n", "é", "", "<"]))


@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join) | st.text())))
def test_any_turns_are_read_back(pairs):
    turns = [Turn(role, text) for role, text in pairs] + [Turn("assistant", "".join(t for _, t in pairs))]
    text, spans = render(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t.text for t in turns if t.role == "assistant"]


def test_folding_edits_regenerations_and_deletions():
    events = [(1, "message", "user", "first"), (2, "delta", "assistant", "ba"), (2, "delta", None, "d"),
              (2, "regenerate", None, None), (2, "delta", None, "go"), (2, "delta", None, "od"),
              (1, "edit", None, "second"), (4, "message", "user", "gone"), (4, "delete", None, None),
              (3, "message", "user", None)]
    assert fold(events) == [Turn("user", "second"), Turn("assistant", "good"), Turn("user", "")]
    with pytest.raises(ValueError):
        fold([(1, "shout", "user", "x")])


def test_logs_in_any_order_with_repeats_and_a_long_conversation(spark):
    # Made-up log: one conversation of 20,000 pieces, short ones, and events that arrive twice.
    rows = [(1, i, i // 10, "delta", "assistant", f"w{i} ", "x") for i in range(20_000)]
    rows += [(c, 0, 0, "message", "user", f"hello {c}", "x") for c in range(2, 50)]
    rows += [(None, 0, 0, "message", None, None, "x"), (60, 0, 0, "message", "user", "x", "x"),
             (60, 1, 0, "delete", None, None, "x")]
    events = spark.createDataFrame(rows + rows[::7], EVENTS).repartition(5)
    formatted = format_conversations(events)
    found = {r.conv_id: r for r in read_back(formatted).collect()}
    assert len(found) == 51 and found[1].n_turns == 2000 and found[60].n_turns == 0
    said = "".join(f"w{i} " for i in range(20_000))
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"user\nhello 2\n").hexdigest()
    assert found[None].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert format_conversations(events.where("false")).count() == 0
