"""Chat formatting that survives a round trip.

A conversation becomes one text in which control strings mark the turns:
``[INST]role[/INST]text</s>``.  A text may hold such strings itself.  So every
turn is parsed again after it was written; if the parser does not find the
same role and text, the conflicting strings are escaped, and the turn must
then come back identical.  Escaping adds a backslash after the first character
of a control string (``[\\INST]``), also where backslashes stand there already,
and the parser takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import map_chunks, stage

LEARNED_ROLE = "assistant"
#: Characters after which a long conversation goes on in another part.
PART_CHARS = 1_000_000

_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted text as (role, text), or None if it is not well formed."""
    turns, end = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != end:
            return None
        turns.append((unescape(turn[1]), unescape(turn[2])))
        end = turn.end()
    return turns if end == len(formatted) else None


def render(role: str, text: str) -> tuple[str, str, str]:
    """One turn: what stands before the text, the text, and what follows it."""
    for written in ((role, text), (escape(role), escape(text))):
        parts = f"[INST]{written[0]}[/INST]", written[1], "</s>"
        if parse("".join(parts)) == [(role, text)]:
            return parts
    raise ValueError("a turn did not come back from its formatted text")


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """The rows in order, each with whether its first column differs from the row before."""
    last: object = object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != last, row
            last = row[0]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, kind.type) for c, kind in zip(zip(*rows), schema)], schema=schema)


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                    ("loss", pa.list_(pa.list_(pa.int64())))])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, text, loss)`` from ``(conv_id, turn, role, text)`` rows.

    Turns are put in order of ``turn`` (null first); rows that tie are ordered
    by role and text, and repeated rows are repeated turns.  Null roles and
    texts are empty.  ``loss`` lists the spans of ``text`` to learn from: the
    assistant's words.  A conversation is one text unless it is longer than
    ``PART_CHARS``; then it is cut between turns, so a task never holds more.
    """

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        conv, turn, roles, texts = (column.to_pylist() for column in batch.columns)
        parts = [render(role or "", text or "") for role, text in zip(roles, texts)]
        before, own, after = (pa.array(column, pa.string()) for column in zip(*parts)) if parts else [
            pa.array([], pa.string())] * 3
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(roles, pa.string()), before, own, after],
                               names=["conv_id", "turn", "role", "before", "own", "after"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, loss, size, part, conv, started = [], [], 0, 0, None, False
        for new, (conv_id, _, role, before, own, after) in _changes(batches):
            if started and (new or size > PART_CHARS):
                yield _batch([(conv, part, "".join(pieces), loss)], _PARTS)
                pieces, loss, size, part = [], [], 0, 0 if new else part + 1
            started, conv = True, conv_id
            if role == LEARNED_ROLE:
                loss.append([size + len(before), size + len(before) + len(own)])
            pieces += before, own, after
            size += len(before) + len(own) + len(after)
        if started:
            yield _batch([(conv, part, "".join(pieces), loss)], _PARTS)

    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    written = map_chunks(rows, write, "conv_id bigint, turn bigint, role string, before string, own string, after string")
    return (written.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "own")
                   .mapInArrow(join, "conv_id bigint, part bigint, text string, loss array<array<bigint>>"))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(parts: DataFrame) -> DataFrame:
    """What formatted conversations hold, one row for each: turns, text to learn from, and digests of both."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None

        def finished() -> pa.RecordBatch:
            conv, count, turns, learned, loss, size = state
            return _batch([(conv, count, turns.hexdigest(), learned, loss.hexdigest(), size)], _DIGESTS)

        for new, (conv_id, _, text, spans) in _changes(batches):
            if new:
                if state:
                    yield finished()
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = parse(text)
            if turns is None:
                raise ValueError(f"conversation {conv_id} is not well formed")
            for role, own in turns:
                state[2].update(f"{role}\n{own}\n".encode())
            for start, end in spans:
                own = unescape(text[start:end])
                state[4].update(own.encode())
                state[3] += len(own)
            state[1] += len(turns)
            state[5] += len(text)
        if state:
            yield finished()

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and report what is read back."""
    return read_back(stage(format_conversations(turns), "chats"))
