"""Conversations as training text: a template with control strings, and a parser that reads it back.

The grammar of a formatted conversation, whose turns follow each other without a gap::

    user turn       <s>[INST] text [/INST]
    assistant turn   text</s>                       (after a space)
    any other role  <s>[ROLE] role [/ROLE] text</s>

No text or role may hold a control string. Where one does, each control string in it gets a backslash after
its bracket (``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` becomes ``[\\\\INST]``), which the parser takes out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votecast.llm.texts import text_slices

_CONTROL = re.compile(r"(</?s>|\[/?(?:INST|ROLE)\])")
_TO_ESCAPE = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?(?:INST|ROLE)\])")
_ESCAPED = re.compile(r"(?:<(?=\\+/?s>)|\[(?=\\+/?(?:INST|ROLE)\]))\\")
#: The control strings of a turn and what it needs between them: fixed spaces around ``role`` and ``text``.
_TURNS = {
    ("<s>", "[INST]", "[/INST]"): ("", "", " {text} "),
    ("</s>",): (" {text}",),
    ("<s>", "[ROLE]", "[/ROLE]", "</s>"): ("", "", " {role} ", " {text}"),
}
_ROLES = {("<s>", "[INST]", "[/INST]"): "user", ("</s>",): "assistant"}
PIECES = "conv_id long, position long, formatted string, loss_start long, loss_end long"
SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][0], text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` of formatted text; a ``ValueError`` if it does not follow the grammar."""
    turns, marks, between = [], (), ()
    *parts, rest = _CONTROL.split(formatted)
    if rest:
        raise ValueError("text after the last turn")
    for text, mark in zip(parts[::2], parts[1::2]):
        marks, between = (*marks, mark), (*between, text)
        if marks not in _TURNS:
            if len(marks) == 4:
                raise ValueError(f"no turn has the control strings {marks}")
            continue
        found = {"role": _ROLES.get(marks)}
        for shape, part in zip(_TURNS[marks], between):
            left, name, right = re.fullmatch(r"( ?)(?:\{(\w+)\})?( ?)", shape).groups()
            if len(part) < len(left + right) or not (part.startswith(left) and part.endswith(right)) or not name and part:
                raise ValueError(f"unexpected text before {marks[-1]}")
            if name:
                found[name] = unescape(part[len(left) : len(part) - len(right)])
        turns.append((found["role"], found["text"]))
        marks, between = (), ()
    if marks:
        raise ValueError("the last turn is not complete")
    return turns


def _render(role: str, text: str) -> tuple[str, int]:
    """A turn by the template, and where its text begins."""
    if role == "user":
        return f"<s>[INST] {text} [/INST]", 10
    if role == "assistant":
        return f" {text}</s>", 1
    return f"<s>[ROLE] {role} [/ROLE] {text}</s>", len(role) + 19


def _reads_back(formatted: str, turn: tuple[str, str]) -> bool:
    try:
        return parse(formatted) == [turn]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn as it stands in a formatted conversation, and the start and end of its text therein.

    The plain rendering is parsed again. If that does not give the same turn, its parts are escaped.
    A turn ends with a control string and none can begin inside it, so turns that read back alone also
    do so one after the other.
    """
    body, name = text, role
    formatted, start = _render(name, body)
    if not _reads_back(formatted, (role, text)):
        body, name = escape(text), role if role in _ROLES.values() else escape(role)
        formatted, start = _render(name, body)
        if not _reads_back(formatted, (role, text)):
            raise ValueError(f"a turn of role {role!r} cannot be formatted")
    return formatted, start, start + len(body)


def format_conversations(turns: DataFrame) -> DataFrame:
    """The formatted turns of each conversation (``conv_id, turn, role, text``), in order.

    Returns a row for each turn: its ``position`` from 0, its part ``formatted`` of the conversation's
    text, and for assistant turns ``loss_start`` and ``loss_end``, the code points of that part that a model
    is trained to write. Rows lie in order inside each partition, with a conversation in one of them.

    Turns are ordered by ``turn`` (null first), of equals by role and text. Null roles and texts count as
    empty, repeated rows as turns of their own, rows without ``conv_id`` as one conversation. Other columns are
    ignored. Turns pass one by one, so a very long conversation takes time but no memory.
    """

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position = object(), 0
        for batch in text_slices(batches):
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                position = position + 1 if conv_id == conversation else 0
                conversation = conv_id
                formatted, start, end = format_turn(role, text)
                rows.append((conv_id, position, formatted, *((start, end) if role == "assistant" else (None, None))))
            yield _batch(rows, ["conv_id", "position", "formatted", "loss_start", "loss_end"], "formatted")

    empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", *empty).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, PIECES)


def read_back(pieces: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations, to compare them with their source.

    Takes the result of ``format_conversations`` in its order. Returns for each conversation the number of
    turns parsed, a digest of their roles and texts (each followed by a line break), length and digest of
    the unescaped text under the loss spans, and the length of the formatted text.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in chain(text_slices(batches, "formatted"), [None]):
            done = []
            columns = [] if batch is None else [c.to_pylist() for c in batch.columns]
            for conv_id, position, formatted, start, end in zip(*columns):
                if position == 0:
                    done += [current] if current else []
                    current = [conv_id, 0, sha256(), 0, sha256(), 0]
                for role, text in parse(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    trained = unescape(formatted[start:end])
                    current[3] += len(trained)
                    current[4].update(trained.encode())
                current[5] += len(formatted)
            if batch is None and current:
                done.append(current)
            rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), length) for c, n, turns, chars, loss, length in done]
            yield _batch(rows, [part.split()[0] for part in SUMMARY.split(", ")], "turns_sha256", "loss_sha256")

    return pieces.mapInArrow(read, SUMMARY)


def _batch(rows: list[tuple], names: list[str], *texts: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.string() if name in texts else pa.int64()) for name, column in zip(names, columns)], names
    )
