"""Periodic runs of words, found on a grammar of the text."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.llm.language import parts

LEAST_WORDS = 6
LEAST_PERIODS = 4

BYTES = 4  # of a word's number
SHORT = 8  # periods shorter than this are tried one by one, longer ones by looking for so many words

RESULT = "id {}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text without their repeats.

    Words are parted by ASCII white space. A run is a stretch of at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods that can't be longer at its smallest period. Returns ``id``; ``runs``
    (start, length and period in words, by start and period); ``collapsed``, the words joined by
    one space without those that come after a run's first period. Rows map one to one; NULL and
    blank texts have no run and an empty ``collapsed``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            runs, collapsed = [], []
            for text in batch.column("text").to_pylist():
                words = text.split()  # of bytes: at ASCII white space alone
                found = runs_of(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(b" ".join(kept_words(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    return rows.mapInArrow(run, RESULT.format(kind))


def run_digests(found: DataFrame) -> DataFrame:
    """One row of numbers for each text of ``find_runs``.

    Returns ``id``; ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of periods) of the longest run, at equal length the first, or NULL; ``runs_sha256`` of all
    runs as lines of ``start,length,period``; ``collapsed_sha256``.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .select("id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def kept_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:] if runs else words


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
    found: set[tuple[int, int, int]] = set()
    for start, end in repetitive_stretches(ids):
        found.update((start + a, b - a, period) for a, b, period in Grammar(ids[start:end]).runs())
    return sorted(found)


def repetitive_stretches(ids: np.ndarray) -> list[list[int]]:
    """Stretches outside which no run can lie; a text without near repeats has none.

    In a run, every word after the first period stands one period or less after its last
    occurrence. So a stretch of words can only be the rest of a run if no word in it has been
    away for longer than a third of the stretch. Stretches are cut at such words until none is left.
    """
    order = np.argsort(ids, kind="stable")
    away = np.full(len(ids), len(ids) + 1)
    same = ids[order[1:]] == ids[order[:-1]]
    away[order[1:][same]] = (order[1:] - order[:-1])[same]
    times = LEAST_PERIODS - 1
    least = max(LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS, times)
    starts, ends = np.array([0]), np.array([len(ids)])
    while len(starts):
        lengths = ends - starts
        inside = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        cut = away[inside] * times > np.repeat(lengths, lengths)
        if not cut.any():
            break
        # Every maximal row of uncut words within one stretch is a stretch of the next pass.
        first = np.zeros(len(inside) + 1, bool)
        first[np.cumsum(lengths)[:-1]] = True
        first[0] = first[-1] = True
        keep = ~cut
        opens = np.flatnonzero(keep & (first[:-1] | np.concatenate([[True], cut[:-1]])))
        closes = np.flatnonzero(keep & (first[1:] | np.concatenate([cut[1:], [True]])))
        starts, ends = inside[opens], inside[closes] + 1
        long_enough = ends - starts >= least
        starts, ends = starts[long_enough], ends[long_enough]
    # A run begins one period, at most a third of the stretch, before it. Stretches that then overlap are joined.
    begins = np.maximum(starts - (ends - starts) // times, 0)
    joined: list[list[int]] = []
    for start, end in sorted(zip(begins.tolist(), ends.tolist())):
        if joined and start < joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


class Grammar:
    """Words as a binary grammar by Re-Pair: the most frequent pair of neighbours becomes a symbol, again and again.

    What is left is paired in halves, so the whole text is one symbol. Symbol ``s`` derives
    ``size[s]`` words, first met at ``at[s]``; ``pair[s]`` are its two parts (None for a word).
    """

    def __init__(self, ids: np.ndarray):
        words = np.unique(ids, return_inverse=True)[1] + 1
        self.count = len(words)
        self.bytes = words.astype("<u4").tobytes()
        self.pair: list[tuple[int, int] | None] = [None] * (int(words.max()) + 1)
        self.size = [1] * len(self.pair)
        self.at = [0] * len(self.pair)
        self.root = self._halves(self._repair(words.tolist()))

    def _add(self, left: int, right: int, at: int) -> int:
        self.pair.append((left, right))
        self.size.append(self.size[left] + self.size[right])
        self.at.append(at)
        return len(self.pair) - 1

    def _repair(self, text: list[int]) -> list[tuple[int, int]]:
        """Replace pairs that occur twice or more; returns the symbols left and their places."""
        n = len(text)
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        places: dict[tuple[int, int], list[int]] = {}
        for i in range(n - 1):
            places.setdefault((text[i], text[i + 1]), []).append(i)
        queue = [(-len(p), pair) for pair, p in places.items() if len(p) > 1]
        heapify(queue)
        while queue:
            claimed, pair = heappop(queue)
            listed = places.get(pair)
            if not listed:
                continue
            left, right = pair
            live, last = [], -1
            for i in listed:  # in order, so that of overlapping places the first counts
                if text[i] == left and i != last and after[i] < n and text[after[i]] == right:
                    live.append(i)
                    last = after[i]
            if len(live) < -claimed:
                # Neighbours were replaced since; the pair waits until its true count is the greatest.
                places[pair] = live
                if len(live) > 1:
                    heappush(queue, (-len(live), pair))
                continue
            del places[pair]
            symbol = self._add(left, right, live[0])
            fresh: dict[tuple[int, int], list[int]] = {}
            for i in live:
                gone = after[i]
                text[i], text[gone] = symbol, 0
                after[i] = following = after[gone]
                if following < n:
                    before[following] = i
                    fresh.setdefault((symbol, text[following]), []).append(i)
                if before[i] >= 0:
                    fresh.setdefault((text[before[i]], symbol), []).append(before[i])
            for new, found in fresh.items():
                places[new] = sorted(set(found))
                if len(places[new]) > 1:
                    heappush(queue, (-len(places[new]), new))
        left_over, i = [], 0
        while i < n:
            left_over.append((text[i], i))
            i = after[i]
        return left_over

    def _halves(self, symbols: list[tuple[int, int]]) -> int:
        while len(symbols) > 1:
            paired = [(self._add(a, b, at), at) for (a, at), (b, _) in zip(symbols[::2], symbols[1::2])]
            symbols = paired + symbols[len(paired) * 2:]
        return symbols[0][0]

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, end and period of all maximal runs of the text.

        A run crosses the boundary of the lowest symbol that derives all of it, and is whole
        there. Other symbols give pieces of runs, which the whole ones contain.
        """
        crossing = [self._crossing(s) for s in range(len(self.pair))]
        fruitful = [bool(c) for c in crossing]
        for s, pair in enumerate(self.pair):  # parts come before their symbol
            if pair and (fruitful[pair[0]] or fruitful[pair[1]]):
                fruitful[s] = True
        pieces, todo = set(), [(self.root, 0)]
        while todo:
            s, at = todo.pop()
            if fruitful[s]:
                pieces.update((period, at + a, -(at + b)) for a, b, period in crossing[s])
                left, right = self.pair[s]
                todo += [(left, at), (right, at + self.size[left])]
        whole, reached, of = [], -1, 0
        for period, start, minus_end in sorted(pieces):
            if period != of:
                of, reached = period, -1
            if -minus_end > reached:
                reached = -minus_end
                whole.append((start, reached, period))
        return whole

    def _crossing(self, s: int) -> list[tuple[int, int, int]]:
        """Runs inside symbol ``s`` over the boundary between its parts, as start, end and period from its start."""
        if self.pair[s] is None or self.size[s] < LEAST_WORDS:
            return []
        low = self.at[s]
        middle, high = low + self.size[self.pair[s][0]], low + self.size[s]
        found: dict[tuple[int, int], int] = {}
        # Of four periods, two or more lie on one side of the boundary.
        for forward in (True, False):
            room = high - middle if forward else middle - low
            period = 1
            while period <= min(room // 2, (high - low) // LEAST_PERIODS):
                if period >= SHORT:
                    period = self._next_place(middle, period, room, forward)
                    if period is None or period > (high - low) // LEAST_PERIODS:
                        break
                other = middle + period if forward else middle - period
                side = self._equal_onward(middle, other, high) if forward else self._equal_back(middle, other, low)
                if side < period:
                    period += 1
                    continue
                ahead = side if forward else self._equal_onward(middle, other, high)
                back = self._equal_back(middle, other, low) if forward else side
                start, end = min(middle, other) - back, max(middle, other) + ahead
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found[start - low, end - low] = min(period, found.get((start - low, end - low), period))
                # Inside this stretch only multiples of the period repeat, and these aren't smallest.
                inside = end - middle if forward else middle - start
                period = max(period + 1, inside - period + 1)
        return [(start, end, period) for (start, end), period in found.items()]

    def _next_place(self, middle: int, period: int, room: int, forward: bool) -> int | None:
        """The next possible period: where the words beside the boundary stand again."""
        if forward:
            sample = self.bytes[middle * BYTES:(middle + SHORT) * BYTES]
            at = self.bytes.find(sample, (middle + period) * BYTES, (middle + room) * BYTES)
            while at >= 0 and at % BYTES:
                at = self.bytes.find(sample, at + 1, (middle + room) * BYTES)
            return at // BYTES - middle if at >= 0 else None
        sample = self.bytes[(middle - SHORT) * BYTES:middle * BYTES]
        end = (middle - period) * BYTES
        at = self.bytes.rfind(sample, (middle - room) * BYTES, end)
        while at >= 0 and at % BYTES:
            at = self.bytes.rfind(sample, (middle - room) * BYTES, at + len(sample) - 1)
        return middle - SHORT - at // BYTES if at >= 0 else None

    def _equal_onward(self, a: int, b: int, high: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on, before ``high``."""
        a, b, text = a * BYTES, b * BYTES, self.bytes
        most, done, step = high * BYTES - max(a, b), 0, 16 * BYTES
        while done < most and step:
            take = min(step, most - done)
            if text[a + done:a + done + take] == text[b + done:b + done + take]:
                done += take
                step *= 2
            elif take <= BYTES:
                break
            else:
                most, step = done + take - BYTES, max(take // 2 // BYTES * BYTES, BYTES)
        return done // BYTES

    def _equal_back(self, a: int, b: int, low: int) -> int:
        """How many words before ``a`` equal those before ``b``, down to ``low``."""
        a, b, text = a * BYTES, b * BYTES, self.bytes
        most, done, step = min(a, b) - low * BYTES, 0, 16 * BYTES
        while done < most and step:
            take = min(step, most - done)
            if text[a - done - take:a - done] == text[b - done - take:b - done]:
                done += take
                step *= 2
            elif take <= BYTES:
                break
            else:
                most, step = done + take - BYTES, max(take // 2 // BYTES * BYTES, BYTES)
        return done // BYTES
