"""Removal of passages that an earlier place of the corpus already has, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few
from herdlens.llm.word_arrays import mix
from herdlens.session import cut_lineage

PASSAGE = 100
GRAM = 24
LEFT = PASSAGE - GRAM
WIDTH = LEFT + PASSAGE
BLOCK = 1 << 20
ROWS_AT_ONCE = 10_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a text with a smaller id, or further to the left in the same text;
    strings are judged on the input and don't cross texts. Returns ``id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken runs removed) and ``kept`` (the bytes left).

    Ids are integers, one for each text. Rows that repeat an id and its text get the same
    result. NULL text is empty; a row with a NULL id stays whole.

    Sorting the suffixes at every byte would move a hundred times the corpus. Instead
    each 100-byte string marks the places where its 24-byte runs hash lowest. Equal
    strings mark equal places, so only suffixes around marks found more than once are
    sorted. They are range-partitioned by the mark's hash, with splitters that Spark
    samples; equal marks never straddle a boundary. A task sorts its suffixes by their
    first half and only ties by the second, each half being a 64-bit hash. Whole copies
    of a text are settled by their digest and leave no marks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digests = rows.where("id is not null").select("id", F.xxhash64("text").alias("key"), F.md5("text").alias("digest"))
    texts = digests.groupBy("digest", "key").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    copies = broadcast_if_few(cut_lineage(
        digests.join(texts.where("times > 1"), ["digest", "key"]).where("id <> first").select("id").distinct()))

    marks = rows.join(copies, "id", "left_anti").mapInArrow(_marks, "id long, gram long, place long")
    same, place = Window.partitionBy("gram").orderBy("id", "place"), F.struct("id", F.shiftright("place", 16))
    # The joins ask for the texts by id in the same form, so that they are shuffled only once.
    wanted = (marks.select("id", F.struct("gram", "place").alias("mark"),
                           (F.lag(place).over(same) != place).alias("after"), (F.lead(place).over(same) != place).alias("before"))
              .where("after or before").groupBy("id").agg(F.collect_set("mark").alias("marks")))
    suffixes = (rows.join(wanted, "id", "left").select("id", F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"), "marks")
                .mapInArrow(_suffixes, "gram long, id long, place long, around binary"))
    spans = (suffixes.repartitionByRange("gram").sortWithinPartitions("gram", "id", "place")
             .mapInArrow(_repeats, "id long, start int, end int")
             .distinct())
    found = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    judged = rows.join(found, "id", "left").join(copies.withColumn("copied", F.lit(True)), "id", "left")
    kind = rows.schema["id"].dataType.simpleString()
    return (judged.select("id", "text", F.transform("spans", lambda s: s["start"]).alias("starts"),
                          F.transform("spans", lambda s: s["end"]).alias("ends"), "copied")
            .mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def marked(data: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, ...]:
    """The marks of a text of at least 100 bytes: place, hash, and the first and last string that each one marks.

    Each 100-byte string is marked at its 24-byte run of lowest hash, leftmost of equal
    ones; strings side by side mostly share a mark.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)])])
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * inverses[:len(data) - GRAM + 1])
    ranked = (hashes & ~np.uint64(2 * BLOCK - 1)) | np.arange(len(hashes), dtype=np.uint64)
    at = (_lowest(ranked, LEFT + 1) & np.uint64(2 * BLOCK - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return at[first], hashes[at[first]], first, last


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All marks; ``place`` packs the position with the first and last offset (8 bits each) of the strings it marks."""
    powers, inverses = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)
    for batch in batches:
        for doc, text in zip(*[c.to_pylist() for c in batch.columns]):
            if doc is None:
                continue
            data, start = np.frombuffer(text.encode(), np.uint8), 0
            while len(data) - start >= PASSAGE:
                at, hashes, first, last = marked(data[start:start + BLOCK], powers, inverses)
                more = start + BLOCK < len(data)  # then the last mark may go on in the next block
                n = len(at) - more
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc, np.int64)), pa.array(hashes[:n].view(np.int64)),
                     pa.array((at + start << 16 | first - at + LEFT << 8 | last - at + LEFT)[:n])], ["id", "gram", "place"])
                start = start + int(first[-1]) if more else len(data)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings that each mark stands for; rows without text are passed over."""
    for batch in batches:
        for i, (doc, text) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("id", "text")])):
            if text is None:
                continue
            padded = np.concatenate([np.zeros(LEFT, np.uint8), np.frombuffer(text.encode(), np.uint8), np.zeros(PASSAGE, np.uint8)])
            marks = batch.column("marks").slice(i, 1).flatten()
            for first in range(0, len(marks), ROWS_AT_ONCE):
                gram, place = marks.slice(first, ROWS_AT_ONCE).flatten()
                place = place.to_numpy()
                at = place >> 16
                used = _used(place)
                around = padded[at[:, None] + np.arange(WIDTH)][used]
                offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [gram, pa.array(np.full(len(at), doc)), pa.array(place),
                     pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(around)])],
                    ["gram", "id", "place", "around"])


def _used(place: np.ndarray) -> np.ndarray:
    """Which of the bytes around each mark belong to a string that it marks, shape (marks, WIDTH)."""
    low, high = place >> 8 & 255, place & 255
    return (np.arange(WIDTH) >= low[:, None]) & (np.arange(WIDTH) < high[:, None] + PASSAGE)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes whose strings start earlier, from suffixes in order of mark, id and place.

    Of the marks met in earlier blocks only the last one can go on; of it, the first of
    each different string is carried over.
    """
    carried, mark = None, None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            gram, doc, place = (part.column(i).to_numpy() for i in range(3))
            at, low, high = place >> 16, place >> 8 & 255, place & 255
            around = np.zeros((len(place), WIDTH), np.uint8)
            around[_used(place)] = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8)
            one, two = _halves(around)
            offsets = np.arange(LEFT + 1)
            row, offset = np.nonzero((offsets >= low[:, None]) & (offsets <= high[:, None]))
            strings = [one[row, offset], two[row, offset], doc[row], at[row] + offset - LEFT, gram[row]]
            if carried is not None and gram[0] == mark:
                strings = [np.concatenate(pair) for pair in zip(carried, strings)]
            later, firsts = _later(*strings[:4])
            mark = gram[-1]
            last = np.sort(firsts[strings[4][firsts] == mark])
            carried = [s[last] for s in strings]
            yield _runs(strings[2][later], strings[3][later])


def _halves(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and the last 50 bytes of the string at each start."""
    half = PASSAGE // 2
    sums = np.zeros((len(around), WIDTH + 1), np.uint64)
    np.cumsum((around.astype(np.uint64) + np.uint64(1)) * _powers(BASE, WIDTH), axis=1, out=sums[:, 1:])
    blocks = mix((sums[:, half:] - sums[:, :-half]) * _powers(INVERSE, WIDTH - half + 1))
    return blocks[:, :LEFT + 1], blocks[:, half:half + LEFT + 1]


def _later(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of strings that also start earlier, and of the first of each different string.

    Strings come in order of id and start within a mark, and stable sorts keep that order.
    """
    order = np.argsort(one, kind="stable")
    new = np.concatenate([[True], one[order][1:] != one[order][:-1], [True]])
    alone = new[1:] & new[:-1]
    rank = np.cumsum(new[:-1])[~alone]
    single, order = order[alone], order[~alone]
    if not len(order):
        return order, single
    deeper = np.lexsort((two[order], rank))
    order, rank = order[deeper], rank[deeper]
    new = np.concatenate([[True], (rank[1:] != rank[:-1]) | (two[order][1:] != two[order][:-1])])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (doc[order] != doc[first]) | (start[order] != start[first])
    return order[later], np.concatenate([single, order[new]])


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Join strings that start side by side into spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(doc))[:len(heads)] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[heads].astype(np.int64)), pa.array(start[heads].astype(np.int32)),
                                       pa.array((start[tails] + PASSAGE).astype(np.int32))], ["id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            made = [_without(*row) for row in zip(*[part.column(i).to_pylist() for i in range(1, 5)])]
            columns = [pa.array(c, k) for c, k in zip(zip(*made), [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def _without(text: str, starts: list[int] | None, ends: list[int] | None, copied: bool | None) -> tuple[int, int, int, bytes]:
    data = text.encode()
    if copied:
        starts, ends = ([0], [len(data)]) if len(data) >= PASSAGE else ([], [])
    kept, at, spans = [], 0, 0
    for start, end in sorted(zip(starts or (), ends or ())):
        if start > at or not spans:
            kept.append(data[at:start])
            spans += 1
        at = max(at, end)
    kept.append(data[at:])
    left = b"".join(kept)
    return len(data), len(data) - len(left), spans, left

