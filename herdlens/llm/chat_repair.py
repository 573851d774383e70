"""Conversation repair: the cheapest edits that make a damaged chat alternate again."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.llm.chats import batch_type, in_batches
from herdlens.llm.language import parts

# Edits and their costs: keep a row, give it another role, delete it, insert an empty one.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # on top, for a truncated row that stays

# What a repaired conversation has said so far, and the roles that may follow. Whole ones end in WHOLE.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
WHOLE = (EMPTY, ASSISTANT)
# The one role besides system that may come next, and what has been said then.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

SPACE = " \t\n\v\f\r"
STATES = (EMPTY, SYSTEM, USER, ASSISTANT)

ROWS_AT_ONCE = 100  # rows whose edits are searched together

Row = tuple[int | None, str, str, str | None]  # turn, role, text, first fault


def with_repeats(turns: DataFrame) -> DataFrame:
    """Add ``later_copy``: whether the same role and text stand at an earlier turn of the conversation.

    Repeated messages are counted as hashes, combined before they are shuffled; only those
    that occur more than once are joined back. Copies at one turn are told apart when the
    sorted rows are read.
    """
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = turns.withColumn("__said", said)
    first = (rows.groupBy(F.col("conv_id").alias("__conv"), F.col("__said").alias("__first_said"))
             .agg(F.min(F.struct("turn")).alias("__first"), F.count("*").alias("__copies")).where("__copies > 1").drop("__copies"))
    same = F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("__said") == F.col("__first_said"))
    later = F.coalesce(~F.col("turn").eqNullSafe(F.col("__first.turn")) & F.col("__first").isNotNull(), F.lit(False))
    return rows.join(first, same, "left").select("conv_id", "turn", "role", "text", later.alias("later_copy"))


def ordered_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations one after the other, each by turn (NULL first), role and text.

    Every id of ``conversations`` adds a row of its own, marked by ``real`` = false.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = with_repeats(rows).withColumn("real", F.lit(True))
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "later_copy")]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *none, F.lit(False).alias("real")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "role", "text")


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts count as
    one space. A repaired conversation is empty, or has an optional system message and then
    user and assistant messages by turns. Blank rows and later copies of a message are
    deleted. Of the cheapest edits, those whose letters come first in the alphabet are taken.
    Returns ``conv_id``, ``step`` (from 0), ``edit`` (K, R, D or I), ``turn`` (NULL if inserted),
    ``role`` and ``text``. The rows that aren't deleted are the repaired conversation.
    A role counts by its first letter; an empty one can't be kept. An empty table gives no row.

    A task reads sorted rows and holds those of one conversation whose edits are still open,
    normally about ``ROWS_AT_ONCE``, however long the conversation is.
    """
    key = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = ((conv, n, *edit[:4])
                 for conv, rows in groupby(stored_rows(batches), key=lambda r: r[0])
                 for n, edit in enumerate(edits(with_faults(rows))))
        yield from in_batches(steps, ["conv_id", "step", "edit", "turn", "role", "text"],
                              [batch_type(key), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])

    return ordered_rows(turns, None).mapInArrow(
        run, f"conv_id {key.simpleString()}, step long, edit string, turn long, role string, text string")


def report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation and how ``repair`` mends it, in one row each.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` rows, each row counted by its first fault;
    ``illegal`` (neighbours whose roles can't follow one another); ``cost`` and ``audit`` (the
    edits' letters); ``repaired_sha256`` of the repaired ``role:text``, joined by line feeds.
    Ids of ``conversations`` without any row are reported as empty conversations.
    """
    key = turns.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, *_sum_up(rows)) for conv, rows in groupby(stored_rows(batches), key=lambda r: r[0]))
        yield from in_batches(rows, ["conv_id", *counts, "audit", "repaired_sha256"],
                              [batch_type(key), *[pa.int64()] * len(counts), pa.string(), pa.string()])

    return ordered_rows(turns, conversations).mapInArrow(
        run, f"conv_id {key.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def stored_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part in parts(batches):
        yield from zip(*[column.to_pylist() for column in part.columns])


def with_faults(rows: Iterable[tuple]) -> Iterator[Row]:
    """The real rows of one conversation, each with its first fault."""
    before = None
    for _, turn, role, text, later_copy, real in rows:
        if not real:
            continue
        said = text.strip(SPACE)
        fault = None
        if not said:
            fault = "blank"
        elif later_copy or before == (turn, role, text):
            fault = "duplicate"
        elif said[-1] not in ".!?":
            fault = "truncated"
        before = turn, role, text
        yield turn, role, text, fault


def _sum_up(rows: Iterable[tuple]) -> tuple:
    seen = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = missing = 0
    last_turn = last_initial = None

    def watched() -> Iterator[Row]:
        nonlocal illegal, missing, last_turn, last_initial
        for row in with_faults(rows):
            turn, role, _, fault = row
            if fault:
                seen[fault] += 1
            illegal += last_initial is not None and last_initial + role[:1] not in ("su", "ua", "au")
            last_initial = role[:1]
            if turn is not None:
                missing += 0 if last_turn is None or turn == last_turn else turn - last_turn - 1
                last_turn = turn
            yield row

    digest, audit, cost, start = hashlib.sha256(), [], 0, ""
    for edit, _, role, text, price in edits(watched()):
        audit.append(edit)
        cost += price
        if edit != DELETE:
            digest.update(f"{start}{role}:{text}".encode())
            start = "\n"
    return missing, *seen.values(), illegal, cost, "".join(audit), digest.hexdigest()


def edits(rows: Iterator[Row]) -> Iterator[tuple]:
    """The cheapest edits of one conversation: letter, turn, role, text and cost of each.

    Rows are searched a block at a time. Between blocks, the best way to every state is
    kept; edits on which all of these agree are final and leave at once.
    """
    best, state, waiting = {EMPTY: (0, "")}, EMPTY, deque()
    block = list(islice(rows, ROWS_AT_ONCE))
    while block:
        following = list(islice(rows, ROWS_AT_ONCE))
        lattice = Lattice(block)
        waiting.extend(block)
        ways: dict[int, tuple[int, str]] = {}
        for start, (spent, audit) in best.items():
            for ends in ([(q,) for q in STATES] if following else [WHOLE]):
                cost, more = lattice.cheapest(start, ends)
                if cost < inf:
                    ways[ends[0]] = min(ways.get(ends[0], (inf, "")), (spent + cost, audit + more))
        settled = commonprefix([audit for _, audit in ways.values()])
        best = {q: (cost, audit[len(settled):]) for q, (cost, audit) in ways.items()}
        for edit in settled:
            turn, role, text, fault = (None, NEXT[state][0], "", None) if edit == INSERT else waiting.popleft()
            if edit == REROLE:
                role = NEXT[state][0]
            if edit != DELETE:
                state = FOLLOWS[state, role[:1]]
            yield edit, turn, role, text, COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        block = following


class Lattice:
    """All edits of a block of rows. A node is a number of rows done and a state."""

    def __init__(self, rows: list[Row]):
        self.rows = len(rows)
        self.onward: dict[tuple, list] = {}  # node -> (letter, cost, next node)
        self.back: dict[tuple, list] = {}
        for done in range(self.rows + 1):
            for state in STATES:
                after = NEXT[state][1]
                self._link((done, state), INSERT, COSTS[INSERT], (done, after))
                if done == self.rows:
                    continue
                _, role, _, fault = rows[done]
                self._link((done, state), DELETE, COSTS[DELETE], (done + 1, state))
                if fault in ("blank", "duplicate"):
                    continue
                extra = TRUNCATED_COST if fault == "truncated" else 0
                self._link((done, state), REROLE, COSTS[REROLE] + extra, (done + 1, after))
                if (state, role[:1]) in FOLLOWS:
                    self._link((done, state), KEEP, COSTS[KEEP] + extra, (done + 1, FOLLOWS[state, role[:1]]))

    def _link(self, node: tuple, letter: str, cost: int, after: tuple) -> None:
        self.onward.setdefault(node, []).append((letter, cost, after))
        self.back.setdefault(after, []).append((letter, cost, node))

    def cheapest(self, start: int, ends: tuple[int, ...]) -> tuple[float, str]:
        """Least cost from ``start`` to any of ``ends`` and, of the edits that cost so little, the least letters.

        Dijkstra's search from both sides. At equal cost, nodes nearer to a side's origin are
        settled first: free edits always pass a row, so a settled node's letters are final.
        The searches go on until no way as cheap as the best can cross between them unseen.
        """
        links = self.onward, self.back
        known = {(0, start): (0, "")}, {(self.rows, end): (0, "") for end in ends}
        heaps = [(0, 0, (0, start))], [(0, -self.rows, (self.rows, end)) for end in ends]
        settled: tuple[dict, dict] = {}, {}
        best = inf, ""
        while heaps[0] or heaps[1]:
            tops = [heap[0][0] if heap else 0 for heap in heaps]
            if sum(tops) > best[0]:
                break
            side = 0 if heaps[0] and (not heaps[1] or tops[0] <= tops[1]) else 1
            _, _, node = heappop(heaps[side])
            if node in settled[side]:
                continue
            cost, audit = settled[side][node] = known[side][node]
            for letter, price, other in links[side].get(node, ()):
                crossing = settled[1 - side].get(other)
                if crossing:
                    whole = audit + letter + crossing[1] if side == 0 else crossing[1] + letter + audit
                    best = min(best, (cost + price + crossing[0], whole))
                way = cost + price, audit + letter if side == 0 else letter + audit
                if other not in settled[side] and way < known[side].get(other, (inf, "")):
                    known[side][other] = way
                    heappush(heaps[side], (way[0], other[0] if side == 0 else -other[0], other))
        return best
