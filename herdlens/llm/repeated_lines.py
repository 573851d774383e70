"""Fuzzy line deduplication: one line stays of every group of near-equal lines."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few, is_few, links_in_buckets, shared_buckets
from herdlens.llm.components import components
from herdlens.llm.shingles import SIMILARITY, let
from herdlens.llm.word_arrays import by_length, char_runs, lists, mix, outlines
from herdlens.session import cut_lineage

SHINGLE_CHARS = 5
BANDS = 12
ROWS_PER_BAND = 5
HASH_BITS = 46  # the rest of 64 numbers the lines of a batch
MIN_CHARS = 20
PART_CHARS = 100_000  # characters hashed at once, so that the arrays stay in the processor's cache
BROADCAST_DOCUMENTS = 200_000
BROADCAST_LINES = 1_000_000  # single numbers, which are small beside the lines that would be shuffled


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS, similarity: float = SIMILARITY) -> DataFrame:
    """Remove lines that near-equal an earlier line of any document.

    Two lines are linked if the Jaccard similarity of their sets of five-character
    shingles is at least ``similarity``; of each connected group of lines only the
    first occurrence stays, by id and then by place. Returns ``docs`` with the text
    replaced by its remaining lines, and the longs ``n_lines`` and ``n_removed``.

    Lines of under ``min_chars`` characters recur by chance and always stay. NULL
    text stays NULL and has no lines. Rows that repeat both id and text are one
    document and get the same result. A NULL id sorts first. Lines are told apart by
    64-bit hashes.

    Signatures are minima over all of a line's shingles. With 12 bands of five minima, a
    pair at 0.8 is found with a probability of 0.99, a closer one more surely.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = (texts.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line_id", F.when(F.length("line") >= min_chars, F.xxhash64("line"))))
    long_lines = lines.where("line_id is not null")

    links = _links(long_lines.select("line_id", "line"), similarity)
    groups = components(links)
    firsts = (long_lines.groupBy("line_id")
              .agg(F.min(F.struct("id", "version", "place")).alias("first"), F.count("*").alias("times")))
    firsts = firsts.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
    firsts = cut_lineage(firsts.where("times > 1 or root is not null").select("line_id", "root", "first"))
    heads = firsts.where("root is not null").groupBy("root").agg(F.min("first").alias("head"))
    keepers = firsts.join(heads, "root", "left").select("line_id", F.coalesce("head", "first").alias("keeper"))
    keepers = F.broadcast(keepers) if is_few(firsts) else keepers

    gone = (long_lines.drop("line").join(keepers, "line_id").where(F.col("keeper") != F.struct("id", "version", "place"))
            .groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("__gone"))
            .select(F.col("id").alias("__id"), F.col("version").alias("__version"), "__gone"))
    gone = broadcast_if_few(cut_lineage(gone), BROADCAST_DOCUMENTS)

    joined = docs.join(gone, docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__version")), "left")
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(_without(F.split(text_col, "\n"), F.col("__gone")), "\n"))
    n_lines = F.greatest(F.size(F.split(text_col, "\n")), F.lit(0)).cast("long")
    n_removed = F.greatest(F.size("__gone"), F.lit(0)).cast("long")
    return joined.withColumns({"n_lines": n_lines, "n_removed": n_removed, text_col: text}).drop("__id", "__version", "__gone")


def _without(lines: Column, gone: Column) -> Column:
    """The lines at other places than ``gone`` (sorted, from 0): the slices between them, joined."""
    def between(all_: Column) -> Column:
        ends = all_["ends"]
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda k: F.slice(
            all_["lines"], F.get(ends, k - 1) + 2, F.get(ends, k) - F.get(ends, k - 1) - 1)))
    return let(F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))).alias("ends")), between)


def _links(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different lines that are similar enough: ``a``, ``b`` (line ids)."""
    lines = lines.select(F.col("line_id").alias("key"), F.col("line").alias("text"))
    shared = shared_buckets(lines.mapInArrow(_signatures, "key bigint, bands array<bigint>"))
    keys = broadcast_if_few(cut_lineage(shared.select("key").distinct()), BROADCAST_LINES)
    texts = cut_lineage(lines.join(keys, "key", "left_semi").distinct()
                        .mapInArrow(_outlined, "key bigint, text string, size bigint, outline array<bigint>"))
    return links_in_buckets(shared, lambda pairs: _similar(texts, pairs, similarity), texts.drop("text"), similarity)


def _similar(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs of line ids whose lines are similar enough.

    Few pairs go to the lines where those are stored, so that only lines of a pair are shuffled.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_length(batch, "line_a", PART_CHARS):
                alike = _jaccard(part.column("line_a"), part.column("line_b")) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    a = texts.select(F.col("key").alias("a"), F.col("text").alias("line_a"))
    b = texts.select(F.col("key").alias("b"), F.col("text").alias("line_b"))
    near = broadcast_if_few(pairs)
    return a.join(near, "a").join(b.join(near, "b", "left_semi"), "b").select("a", "b", "line_a", "line_b").mapInArrow(compare, "a bigint, b bigint")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bands of every different line of a batch."""
    factors = random.Random(1)
    factors = [np.uint32(factors.getrandbits(30) * 2 + 1) for _ in range(BANDS * ROWS_PER_BAND)]
    for batch in batches:
        keys, first = np.unique(batch.column("key").to_numpy(), return_index=True)
        for part in by_length(batch.take(pa.array(first)), chars=PART_CHARS):
            codes, counts = char_runs(part.column("text"), SHINGLE_CHARS)
            codes, starts = (codes >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for i, factor in enumerate(factors):
                band = i // ROWS_PER_BAND
                bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(codes * factor, starts) + np.uint64(1))
            yield pa.RecordBatch.from_arrays([part.column("key"), lists(bands.view(np.int64))], ["key", "bands"])


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_length(batch, chars=PART_CHARS):
            owner, codes = _shingles(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("text"), pa.array(np.bincount(owner, minlength=part.num_rows)),
                 lists(outlines(codes, owner, part.num_rows))], ["key", "text", "size", "outline"])


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different five-character shingles of every line, ordered: the line's number and the shingle's hash."""
    marked = _marked_shingles(lines)
    return (marked >> np.uint64(HASH_BITS)).astype(np.int64), marked & np.uint64((1 << HASH_BITS) - 1)


def _marked_shingles(lines: pa.Array) -> np.ndarray:
    """Number of the line and hash of the shingle in one integer, which sorts fast."""
    codes, counts = char_runs(lines, SHINGLE_CHARS)
    marked = np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(HASH_BITS), counts) | codes >> np.uint64(64 - HASH_BITS)
    marked.sort()
    return marked[np.append(True, marked[1:] != marked[:-1])[:len(marked)]]


def _jaccard(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The similarity of each line of ``a`` to the line of ``b`` at the same place."""
    both = np.sort(np.concatenate([_marked_shingles(a), _marked_shingles(b)]))
    number = (both >> np.uint64(HASH_BITS)).astype(np.int64)
    shared = np.bincount(number[1:][both[1:] == both[:-1]], minlength=len(a))
    return shared / (np.bincount(number, minlength=len(a)) - shared)
