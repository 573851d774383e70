"""Benchmark decontamination: test items that lie inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few
from herdlens.llm.shingles import SIMILARITY, explode_rows, word_shingles
from herdlens.session import cut_lineage

MIN_HASHES = 8


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               containment: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    A document contains an item if it has at least ``containment`` of the item's
    distinct five-word shingles. Returns ``id``, ``item_id``, ``containment``.

    The smallest element of an item under a random order lies in a document with
    exactly the probability of the containment, whatever the document's length. So
    each item is searched by its minimum under eight orders, which misses a pair at
    0.8 about once in 400,000. Items are partitioned by size, in powers of two, and a
    document is searched only for partitions small enough to fit into it. All
    shingles of the pairs found are then counted.

    Texts without any word contain nothing and are contained in nothing; a text of
    under five words is one shingle of all of them. Rows with a NULL id are left out.
    Repeated ids are one document or item that holds all the texts.
    """
    tests = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null")
    wanted = (tests.select("item_id", explode_rows(word_shingles(F.col("text"))).alias("shingle"))
              .where("shingle is not null").distinct())
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("item_size"))
    wanted = cut_lineage(wanted.join(sizes, "item_id"))
    minima = [F.min_by("shingle", F.xxhash64("shingle", F.lit(order))).alias(f"m{order}") for order in range(MIN_HASHES)]
    probes = cut_lineage(
        wanted.groupBy("item_id", "item_size").agg(*minima)
        .select("item_id", F.floor(F.log2("item_size")).alias("size_class"),
                F.explode(F.array(*[f"m{order}" for order in range(MIN_HASHES)])).alias("shingle")).distinct())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    shingled = texts.select("id", word_shingles(F.col("text")).alias("shingles"))
    fits = F.col("doc_size") >= F.lit(containment) * F.pow(F.lit(2.0), "size_class")
    found = cut_lineage(
        shingled.select("id", F.size("shingles").alias("doc_size"), explode_rows(F.col("shingles")).alias("shingle"))
        .join(broadcast_if_few(probes), "shingle").where(fits).select("id", "item_id").distinct())

    suspects = broadcast_if_few(found.select("id").distinct())
    counted = (texts.join(suspects, "id", "left_semi")
               .select("id", explode_rows(word_shingles(F.col("text"))).alias("shingle"))
               .join(broadcast_if_few(wanted), "shingle")
               .groupBy("id", "item_id", "item_size").agg(F.count_distinct("shingle").alias("shared")))
    return (counted.where(F.col("shared") >= F.lit(containment) * F.col("item_size"))
            .join(found, ["id", "item_id"], "left_semi")
            .select("id", "item_id", (F.col("shared") / F.col("item_size")).alias("containment")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Keep the documents that contain no test item, with all their columns; NULL ids stay."""
    leaks = (find_leaks(docs, items, id_col, text_col, item_id_col, item_text_col)
             .select(F.col("id").alias("__leak_id")).distinct())
    return docs.join(leaks, docs[id_col] == F.col("__leak_id"), "left_anti")
