"""Document fingerprints by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.llm.shingles import SHINGLE_WORDS, let, word_hashes

WINDOW = 4
POSITION_BITS = 32


def winnow(text: Column, size: int = SHINGLE_WORDS, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of (position, hash), in order of position.

    Each run of ``size`` words (a k-gram) has a hash. From every ``window`` consecutive
    k-grams the one with the smallest hash is chosen, the rightmost of equal ones. So
    two texts that share ``size + window - 1`` words in a row share a chosen hash, and
    its positions say where. Positions count words from 0.

    A text of fewer than ``size`` words is one k-gram, and one of fewer k-grams than
    ``window`` a single window. NULL and texts without words have an empty fingerprint.
    """
    def chosen(words: Column) -> Column:
        # The upper bits order by hash; the lower ones prefer the rightmost of equal hashes.
        mask = (1 << POSITION_BITS) - 1
        ranked = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)])
                                     .bitwiseAND(F.lit(~mask)).bitwiseOR(F.lit(mask) - i)),
                         1, F.greatest(F.size(words) - F.lit(size - 1), F.lit(1)))
        return let(ranked, minima)

    def minima(ranked: Column) -> Column:
        least = F.transform(ranked, lambda r, i: F.least(r, *[F.get(ranked, i + k) for k in range(1, window)]))
        return F.array_distinct(F.slice(least, 1, F.greatest(F.size(ranked) - F.lit(window - 1), F.lit(1))))

    mask = (1 << POSITION_BITS) - 1
    return F.transform(let(word_hashes(text), chosen), lambda r: F.struct(
        (F.lit(mask) - r.bitwiseAND(F.lit(mask))).cast("int").alias("position"),
        F.shiftright(r, POSITION_BITS).cast("int").alias("hash")))


def hashes(fingerprint: Column) -> Column:
    """The set of hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda p: p["hash"]))


def label(marks: Column | str) -> Column:
    """A set of hashes as a string of 32 hex digits: equal sets have equal labels."""
    ordered = F.sort_array(marks)
    return F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(part), ordered)), 16, "0") for part in (1, 2)]))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of hashes; two empty ones are alike (1.0)."""
    shared = F.size(F.array_intersect(a, b))
    return let(F.struct(shared.alias("n"), F.size(a).alias("a"), F.size(b).alias("b")),
               lambda s: F.when(s["a"] + s["b"] == 0, 1.0).otherwise(s["n"] / F.greatest(s["a"] + s["b"] - s["n"], F.lit(1))))


def fingerprint(texts: DataFrame, text_col: str = "text", out: str = "marks") -> DataFrame:
    """Add the set of a text's fingerprint hashes as column ``out``."""
    return texts.withColumn(out, hashes(winnow(F.col(text_col))))


def compare_edits(rows: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text from a foreign one.

    ``rows`` has ``doc_id``, ``text``, its fingerprint set ``marks``, a later version of
    the text, ``edited``, and the set of another text, ``next_marks``. Returns lengths,
    labels of both versions' fingerprints, and the likeness of ``marks`` to the
    edited version's set and to the other text's.
    """
    both = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "marks", "next_marks", hashes(winnow(F.col("edited"))).alias("edited_marks"))
    return both.select("doc_id", "n_chars", "edited_sha256", label("marks").alias("fingerprint"),
                       label("edited_marks").alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
