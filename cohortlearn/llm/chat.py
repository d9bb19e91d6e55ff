"""Chat training texts rebuilt from event logs of conversations.

A log holds what happened, not what was said in the end: messages arrive in
pieces, are edited, and are generated anew. The log is dealt out by
conversation and sorted by sequence number; folding the events of a
conversation in order gives its final messages, which a template turns into
one text with a mask over what an assistant said.

Events have a ``kind``:

* ``message``: a whole message; replaces what the message held before.
* ``delta``: text to append to the message.
* ``edit``: the message's new text.
* ``regenerate``: drop the message's text; deltas that follow build it anew.
* ``delete``: drop the message.

Messages stand in the order of their ``message`` number.

The template writes a turn as ``### role: text </turn>`` and a line feed. A
backslash goes before every backslash in a text, before the number signs of
``###`` and before ``</turn>``, so that no text can imitate the template, and
taking these backslashes out gives the text back.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, CLOSE, ASSISTANT = "### ", " </turn>\n", "assistant"
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# A turn of the template; a backslash always takes the next character with it.
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*) </turn>\n", re.DOTALL)

KINDS = ("message", "delta", "edit", "regenerate", "delete")
FORMATTED = "conv_id {id}, text string, n_turns long, loss array<struct<start:long,end:long>>"


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans of code points on which the loss is taken."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{OPEN}{escape(turn.role, _ROLE_CONTROL)}: ", escape(turn.text)
        if turn.role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += head, text, CLOSE
        at += len(head) + len(text) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`render` was given."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn at character {at}")
        turns.append(Turn(unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


class _Message:
    """One message while its events arrive."""

    def __init__(self):
        self.role, self.parts, self.there = "", [], False

    def apply(self, kind: str, role: str | None, text: str | None) -> None:
        if kind not in KINDS:
            raise ValueError(f"unknown event kind {kind!r}")
        self.there = kind != "delete"
        self.role = self.role if role is None else role
        if kind != "delta":
            self.parts = []
        if kind in ("message", "delta", "edit") and text:
            self.parts.append(text)


def fold(events) -> list[Turn]:
    """Final messages of one conversation from its ``(message, kind, role, text)`` in sequence."""
    messages: dict[int, _Message] = {}
    for number, kind, role, text in events:
        messages.setdefault(number, _Message()).apply(kind, role, text)
    return [Turn(m.role, "".join(m.parts)) for _, m in sorted(messages.items()) if m.there]


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted text for each conversation of an event log.

    ``events`` has ``conv_id, seq, message, kind, role, text``; other columns
    are ignored. ``seq`` orders a conversation's events, and an event that
    arrives again with the same ``seq`` counts once. NULL text is empty. A role
    holds for its message until another is given; none is an empty role.
    Events without ``conv_id`` form a conversation of their own. A
    conversation whose messages are all deleted gives an empty text.

    Returns ``conv_id, text, n_turns, loss``; ``loss`` lists the spans (start
    and end in code points) of the assistant's escaped texts. Conversations
    stream through sorted partitions, one in memory at a time.
    """
    names = ["conv_id", "seq", "message", "kind", "role", "text"]
    id_type = events.schema["conv_id"].dataType.simpleString()

    def run(batches):
        def rows():
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    columns = [c.to_pylist() for c in batch.slice(at, 500).columns]
                    yield from zip(*columns)

        def output(group, events):
            text, spans = render(turns := fold(events))
            return {"conv_id": group, "text": text, "n_turns": len(turns),
                    "loss": [{"start": a, "end": b} for a, b in spans]}

        current, held, last, done, size = None, None, None, [], 0
        for conv_id, seq, *event in rows():
            if held is None or conv_id != current:
                if held is not None:
                    done.append(output(current, held))
                    size += len(done[-1]["text"])
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pylist(done, schema=schema)
                        done, size = [], 0
                current, held, last = conv_id, [], None
            if seq is None or seq != last:
                held.append(event)
            last = seq
        if held is not None:
            done.append(output(current, held))
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    layout = StructType.fromDDL(FORMATTED.format(id=id_type))
    schema = to_arrow_schema(layout)
    return (events.select(*names).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message")
            .mapInArrow(run, layout))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the masked text of formatted conversations, read from their texts alone.

    Returns ``conv_id, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_turns``. The first digest covers role, line feed, text, line feed of
    every turn; the second the unescaped text under the loss mask.
    """
    import hashlib

    def run(batches):
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 100):
                for conv_id, text, loss in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                    turns = read_turns(text)
                    masked = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                    spoken = "".join(f"{t.role}\n{t.text}\n" for t in turns)
                    rows.append((conv_id, len(turns), hashlib.sha256(spoken.encode()).hexdigest(), len(masked),
                                 hashlib.sha256(masked.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = formatted.schema["conv_id"].dataType
    kinds = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.select("conv_id", "text", "loss").mapInArrow(
        run, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")
