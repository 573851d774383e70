"""Links between similar texts from banded MinHash signatures, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.llm.components import components
from herdlens.llm.word_arrays import OUTLINE_BITS
from herdlens.session import cut_lineage

BROADCAST_ROWS = 500_000


def is_few(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    return df.limit(rows + 1).count() <= rows


def broadcast_if_few(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a table of small, fixed-width rows if a count shows that it has at most ``rows``.

    Give it a stored table: the count reads it once more. Larger tables stay as they
    are, and the planner joins them by a shuffle.
    """
    return F.broadcast(df) if is_few(df, rows) else df


def band_links(signed: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a`` > ``b`` that connect all keys which similar pairs inside band buckets connect.

    See ``shared_buckets`` for ``signed`` and ``links_in_buckets`` for ``similar``.
    """
    return links_in_buckets(shared_buckets(signed), similar)


def shared_buckets(signed: DataFrame) -> DataFrame:
    """The band buckets that hold different keys: ``bucket``, ``key``, stored.

    ``signed`` has ``key`` (any ordered type) and ``bands`` (one hash for each band). Keys may
    repeat. Only the two hashes of each band are shuffled.
    """
    bucket = Window.partitionBy("bucket")
    banded = (signed.select("key", F.posexplode("bands").alias("band", "value"))
              .select(F.xxhash64("band", "value").alias("bucket"), "key"))
    return cut_lineage(banded.select("bucket", "key", F.min("key").over(bucket).alias("least"), F.max("key").over(bucket).alias("most"))
                       .where("least <> most").select("bucket", "key").distinct())


def links_in_buckets(shared: DataFrame, similar: Callable[[DataFrame], DataFrame], outlines: DataFrame | None = None,
                     similarity: float = 0.0) -> DataFrame:
    """Links ``a`` > ``b`` that connect all keys which similar pairs inside ``shared_buckets`` connect.

    ``similar`` gets a stored table of pairs ``a``, ``b`` and returns those that are similar enough.

    A few pairs of each bucket come first, which join most of a large group. Then every
    pair of a bucket whose keys are still in different groups is compared, so a link is
    found in a bucket of any size, and the members of one group don't all meet each other.

    ``outlines`` (``key``, the ``size`` of its set and the set's ``outline``) rule out pairs that
    can't have a Jaccard similarity of ``similarity``, before anything larger is fetched for them.
    """
    first = _first_pairs(shared)
    if outlines is not None:
        first = _possible_pairs(first, outlines, similarity)
    first = cut_lineage(first)
    links = cut_lineage(similar(first).select("a", "b"))
    others = _pairs_between_groups(shared, components(links), outlines, similarity)
    others = cut_lineage(others.join(first, ["a", "b"], "left_anti"))
    return links.unionByName(similar(others).select("a", "b"))


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Under 2n pairs for a bucket of n keys.

    Every key meets the bucket's most central key, the one with the most company over all
    its buckets, and its neighbour in the order of their next buckets, where similar texts
    lie side by side.
    """
    bucket, key = Window.partitionBy("bucket"), Window.partitionBy("key")
    central = (shared.withColumn("company", F.count("*").over(bucket))
               .select("bucket", "key", F.sum("company").over(key).alias("company"), F.lead("bucket").over(key.orderBy("bucket")).alias("next")))
    met = central.select("key", F.max_by("key", F.struct("company", "key")).over(bucket).alias("head"),
                         F.lag("key").over(bucket.orderBy("next", "key")).alias("near"))
    return _ordered(met.select("key", F.explode(F.array("head", "near")).alias("other")).where("key <> other"))


def _possible_pairs(pairs: DataFrame, outlines: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` that their outlines don't rule out."""
    other = outlines.withColumnsRenamed({c: f"other_{c}" for c in outlines.columns})
    return (pairs.join(outlines, F.col("a") == F.col("key")).join(other, F.col("b") == F.col("other_key"))
            .where(_can_be_similar(similarity)).select("a", "b"))


def _can_be_similar(similarity: float) -> Column:
    """Whether the sets behind ``outline`` and ``other_outline`` can be that similar: sets differ in at least as many elements."""
    differing = sum((F.bit_count(F.get("outline", F.lit(i)).bitwiseXOR(F.get("other_outline", F.lit(i)))) for i in range(OUTLINE_BITS // 64)), F.lit(0))
    return differing <= (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, outlines: DataFrame | None, similarity: float) -> DataFrame:
    """All pairs of a bucket that are in different groups; a key without a link is its own group.

    One side of each pair is outside the bucket's largest group, so that group is never
    paired with itself.
    """
    bucket = Window.partitionBy("bucket")
    placed = (shared.join(groups.withColumnRenamed("node", "key"), "key", "left")
              .select("bucket", "key", F.coalesce("root", "key").alias("root"))
              .withColumn("members", F.count("*").over(Window.partitionBy("bucket", "root")))
              .select("bucket", "key", "root", F.count("*").over(bucket).alias("company"), "members",
                      F.max_by("root", F.struct("members", "root")).over(bucket).alias("largest_root"))
              .where("company > 2 and company > members").select("bucket", "key", "root", (F.col("root") == F.col("largest_root")).alias("largest")))
    possible = F.lit(True)
    if outlines is not None:
        placed = placed.join(outlines, "key")
        possible = _can_be_similar(similarity)
    placed = cut_lineage(placed)
    outside = placed.where("not largest").drop("largest")
    outside = cut_lineage(outside.withColumnsRenamed({c: f"other_{c}" for c in outside.columns if c != "bucket"}))
    return _ordered(placed.join(broadcast_if_few(outside, BROADCAST_ROWS // 10), "bucket")
                    .where("root <> other_root and (largest or key > other_key)").where(possible)
                    .select("key", F.col("other_key").alias("other")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct()
