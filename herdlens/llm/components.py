"""Connected components of a link table, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.session import store


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one ordered type, ``a`` and ``b``; NULLs and
    loops are ignored, repeated links count once. Returns ``node``, ``root``;
    nodes without a link are absent. Each pass hooks every node to its least
    neighbour, then follows the hooks upwards until they end (path halving), and
    contracts the links to the roots found; passes end when no link joins two
    roots. Nothing is gathered: a node of any degree is reduced by a minimum.
    """
    links = store(links.select("a", "b").where("a <> b").distinct())
    labels = None
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        hooks = store(hooks.select("node", F.least("node", "least").alias("root")))
        hooks = _follow(hooks)
        if labels is None:
            labels = hooks
        else:
            labels = store(_relabel(labels, hooks, "root").unionByName(
                hooks.join(labels.select("node"), "node", "left_anti")))
        links = store(_relabel(_relabel(links, hooks, "a"), hooks, "b").where("a <> b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _relabel(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` by the roots they hang from."""
    up = hooks.select(F.col("node").alias("up_node"), F.col("root").alias("up_root"))
    return (df.join(up, F.col(column) == F.col("up_node"), "left")
            .withColumn(column, F.coalesce("up_root", column)).drop("up_node", "up_root"))


def _follow(hooks: DataFrame) -> DataFrame:
    """Replace each hook by the hook of its target until every target is a root."""
    while True:
        inner = hooks.where("node <> root")
        if not inner.join(inner.select(F.col("node").alias("root")), "root", "left_semi").limit(1).count():
            return hooks
        hooks = store(_relabel(hooks, hooks, "root"))
