"""Near-duplicate documents by ProbMinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few, is_few, links_in_buckets, shared_buckets
from herdlens.llm.components import components
from herdlens.llm.shingles import SHINGLE_WORDS, SIMILARITY, word_shingles
from herdlens.llm.word_arrays import by_length, counted_shingles, lists, mix, outlines
from herdlens.session import cut_lineage

BANDS = 16
ROWS_PER_BAND = 4
BROADCAST_SHINGLES = 4_000_000
PAIRS_PER_SET = 4


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Assign every document to a class of near copies.

    Documents whose sets of five-word shingles have a Jaccard similarity of at least
    ``similarity`` are linked; linked documents share a class, named by its smallest
    id. Returns one row per distinct id: ``id``, ``class_id``, ``class_size``.

    Equal texts collapse first, so copies cost one representative. Texts without any
    word (NULL, empty, punctuation only) are never copies of one another. A repeated
    id is one document that holds all of its texts. Rows with a NULL id are left out,
    since nothing could name their class. Texts are told apart by 64-bit hashes.

    A signature has 16 bands of 4 registers, so a pair at 0.8 is missed once in 5,000.
    Every shingle has weight 1 in it, however often it occurs, as in the similarity.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = cut_lineage(rows.withColumn("digest", F.md5(F.coalesce("text", F.lit(""))))
                         .mapInArrow(_signatures, f"id {rows.schema['id'].dataType.simpleString()}, "
                                                  "digest string, bands array<bigint>, size bigint, outline array<bigint>"))
    wordy = signed.where(F.size("bands") > 0)
    texts = wordy.groupBy("digest").agg(F.min("id").alias("rep"))
    copies = wordy.join(texts, "digest").select(F.col("id").alias("a"), F.col("rep").alias("b")).where("a <> b")

    reps = cut_lineage(wordy.join(texts, "digest").where("id = rep").dropDuplicates(["id", "digest"])
                       .select(F.xxhash64("id", "digest").alias("key"), "id", "bands", "size", "outline"))
    shared = shared_buckets(reps)
    sets = _shingle_sets(rows, shared.select("key").distinct())
    links = links_in_buckets(shared, lambda pairs: _similar(sets, pairs, similarity), reps.select("key", "size", "outline"), similarity)
    named_links = (links.join(reps.select(F.col("key").alias("a"), F.col("id").alias("id_a")), "a")
                   .join(reps.select(F.col("key").alias("b"), F.col("id").alias("id_b")), "b"))

    classes = components(copies.unionByName(named_links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))))
    named = (signed.select("id").distinct().join(classes.withColumnRenamed("node", "id"), "id", "left")
             .select("id", F.coalesce("root", "id").alias("class_id")))
    sizes = classes.groupBy(F.col("root").alias("class_id")).agg(F.count("*").alias("class_size"))
    return (named.join(sizes, "class_id", "left")
            .select("id", "class_id", F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size")))


def _shingle_sets(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The sets of shingles of the texts with these keys, hashes of id and digest: ``key``, ``shingles``.

    Repeated rows are dropped as texts, which take less room in a shuffle than their sets.
    """
    texts = (rows.select(F.xxhash64("id", F.md5(F.coalesce("text", F.lit("")))).alias("key"), "text")
             .join(broadcast_if_few(cut_lineage(keys)), "key", "left_semi").dropDuplicates(["key"]))
    return cut_lineage(texts.select("key", word_shingles(F.col("text")).alias("shingles")))


def _similar(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs whose sets of shingles are similar enough.

    The pairs go to the sets where those are stored, so that only one set of each pair and
    the sets it is compared with are shuffled. If there are many pairs of few texts, the sets
    are broadcast instead, so that they aren't shuffled once for each pair.
    """
    one = sets.select(F.col("key").alias("a"), "shingles")
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("others"))
    if _is_crowded(sets, pairs):
        both = pairs.join(F.broadcast(one), "a").join(F.broadcast(other), "b")
    else:
        near = broadcast_if_few(pairs)
        both = one.join(near, "a").join(other.join(near, "b", "left_semi"), "b")
    shared = F.size(F.array_intersect("shingles", "others"))
    return both.where(shared >= F.lit(similarity) * (F.size("shingles") + F.size("others") - shared))


def _is_crowded(sets: DataFrame, pairs: DataFrame) -> bool:
    """Whether there are many pairs for each set, and the sets are small in total."""
    count, size = sets.agg(F.count("*"), F.coalesce(F.sum(F.size("shingles") + 4), F.lit(0))).first()
    return size <= BROADCAST_SHINGLES and not is_few(pairs, PAIRS_PER_SET * count)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the smallest id of every class of near copies, with all its columns.

    Rows with a NULL id stay; so do all rows that repeat a kept id.
    """
    gone = (near_duplicate_classes(docs, id_col, text_col).where("id <> class_id")
            .select(F.col("id").alias("__near_copy_id")))
    return docs.join(gone, docs[id_col] == F.col("__near_copy_id"), "left_anti")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_length(batch):
            shingles, _, owner = counted_shingles(part.column("text"), SHINGLE_WORDS)
            registers = prob_minhash(shingles, np.ones(len(shingles)), owner, part.num_rows, BANDS * ROWS_PER_BAND)
            keys = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(ROWS_PER_BAND):
                keys = mix(keys ^ registers[:, row::ROWS_PER_BAND])
            filled = np.bincount(owner, minlength=part.num_rows) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys[filled].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), bands, pa.array(np.bincount(owner, minlength=part.num_rows)),
                 lists(outlines(shingles, owner, part.num_rows))], ["id", "digest", "bands", "size", "outline"])


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``sets`` weighted sets, shape (sets, size).

    Every element is a Poisson process whose rate is its weight: its arrivals have
    exponential gaps and each falls into a random register, which keeps the earliest
    one. An element leaves once its next arrival comes after the latest register of
    its set, since it can't win any more. Two signatures agree in a register with the
    probability Jaccard similarity of the sets.
    """
    times = np.full(sets * size, np.inf)
    winners = np.zeros(sets * size, np.uint64)
    arrival = np.zeros(len(elements))
    state = mix(elements)
    while len(elements):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        arrival = arrival - np.log(uniform) / weights
        slot = owner * size + (mix(state) % np.uint64(size)).astype(np.int64)
        early = np.flatnonzero(arrival < times[slot])
        # Latest first, so that the earliest arrival is written last and stays.
        early = early[np.lexsort((elements[early], arrival[early]))[::-1]]
        times[slot[early]] = arrival[early]
        winners[slot[early]] = elements[early]
        latest = times.reshape(sets, size).max(axis=1)
        live = arrival < latest[owner]
        elements, weights, owner, arrival, state = (x[live] for x in (elements, weights, owner, arrival, state))
    return winners.reshape(sets, size)
