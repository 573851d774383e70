"""Chat formatting: final messages from an event log, rendered as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is written as <turn ROLE>TEXT</turn> and a line feed. Inside roles and texts a backslash stands
# before each of these characters, so that no text can open, close or forge a turn.
CONTROL = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)

ROWS_AT_ONCE = 2_000
EVENTS = "conv_id, message, seq, kind, role, text"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_events(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Fold a log of chat events into final messages and render them.

    ``events`` has ``conv_id``, ``message`` (the message's place in its conversation),
    ``seq`` (order of the events), ``kind``, ``role`` and ``text``:

    - ``message`` starts a message; a second one at the same place is a message of its own
    - ``delta`` appends to the message at its place, or starts it
    - ``edit`` replaces its text, ``regenerate`` empties it for the deltas that follow;
      both void the later messages written before them, as these answered the old text

    Events of other kinds are ignored. NULL text and role are empty, and equal ``seq``
    are ordered by kind, role and text. Returns one row per final message: ``conv_id``,
    ``turn`` (from 0), ``role``, ``rendered``, and ``loss_start`` and ``loss_end``, the
    characters of ``rendered`` that a model of ``learned_role`` learns (NULL for other
    roles). A conversation's training text is its rows' ``rendered`` in order of ``turn``.

    The log is partitioned by conversation and sorted, then folded as a stream: a task
    holds one message at a time, however long a conversation is.
    """
    rows = events.select(
        "conv_id", F.col("message").cast("long"), F.col("seq").cast("long"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("kind", "role", "text")])
    key = rows.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "role", "rendered", "loss_start", "loss_end"]
        kinds = [batch_type(key), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield from in_batches((_render(*m, learned_role) for m in _fold(_rows(batches))), names, kinds)

    return (rows.repartition("conv_id").sortWithinPartitions(*EVENTS.split(", "))
            .mapInArrow(run, f"conv_id {key.simpleString()}, turn long, role string, rendered string, loss_start long, loss_end long"))


def batch_type(key) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(key)


def in_batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns])


def _fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages (conv_id, turn, role, text) of sorted events."""
    conv, place, turn = object(), None, 0
    role, parts = "", None  # the open message; parts is None if there is none
    cut = next_cut = None  # events up to this seq are void, here and in later messages
    for conv_id, message, seq, kind, who, text in events:
        fresh = conv_id != conv
        if (fresh or message != place or kind == "message") and parts is not None:
            yield conv, turn, role, "".join(parts)
            turn, parts = turn + 1, None
        if fresh:
            conv, turn, cut, next_cut = conv_id, 0, None, None
        if fresh or message != place:
            place, cut = message, next_cut
        if cut is not None and seq is not None and seq < cut:
            continue
        if kind == "message" or kind == "delta" and parts is None:
            role, parts = who, [text]
        elif kind == "delta":
            parts.append(text)
        elif kind in ("edit", "regenerate") and parts is not None:
            parts = [text] if kind == "edit" else []
            next_cut = seq if next_cut is None else max(next_cut, seq or next_cut)
    if parts is not None:
        yield conv, turn, role, "".join(parts)


def _render(conv_id, turn: int, role: str, text: str, learned_role: str) -> tuple:
    head, body = f"<turn {escape(role)}>", escape(text)
    learned = role == learned_role
    return (conv_id, turn, role, f"{head}{body}</turn>\n", len(head) if learned else None,
            len(head) + len(body) if learned else None)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and sum each up in one row.

    Takes the output of ``format_events``. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars``
    and ``loss_sha256`` (of all text under the loss mask, unescaped) and
    ``formatted_chars``. Roles and texts come from ``rendered`` alone, and each digest
    is fed turn by turn.
    """
    key = formatted.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [batch_type(key), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield from in_batches(_sum_up(_rows(batches)), names, kinds)

    return (formatted.select("conv_id", "turn", "rendered", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn")
            .mapInArrow(run, f"conv_id {key.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))


def _sum_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv, turns = object(), 0
    for conv_id, _, rendered, start, end in rows:
        if conv_id != conv:
            if turns:
                yield conv, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars
            conv, turns, learned_chars, chars = conv_id, 0, 0, 0
            said, learned = hashlib.sha256(), hashlib.sha256()
        role, text = map(unescape, TURN.fullmatch(rendered).groups())
        said.update(f"{role}\n{text}\n".encode())
        turns, chars = turns + 1, chars + len(rendered)
        if start is not None:
            masked = unescape(rendered[start:end])
            learned.update(masked.encode())
            learned_chars += len(masked)
    if turns:
        yield conv, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars
