"""Ordered per-key sequences that stay balanced when one key is huge.

Row-frame windows (rolling statistics, lags, the previous fix) need each
key's rows in order. Partitioning by the key alone puts a very busy animal
into one task. Here a hot key (more than ``target_rows`` rows) is cut at
quantiles of its times into chunks of roughly ``target_rows`` rows each, so
neither a burst nor a reset clock fills one chunk; every chunk then receives,
as context rows, the last ``lookback`` rows of the chunks before it. A window
partitioned by (key, chunk) whose frame looks back at most ``lookback`` rows
is therefore exact for every real row, and the context rows are dropped
afterwards.

Cost: one aggregate of per-key counts (partial, tiny output), a second one for
the quantiles of hot keys if there are any, a group-limited
top-k for the chunk tails (at most ``lookback`` rows per chunk leave each map
task), and the one shuffle the window needs anyway.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.session import cut_lineage

CHUNK = "__chunk"
CONTEXT = "__ctx"
HOT = "__hot"
DEFAULT_TARGET_ROWS = 1_000_000
TASK_ROWS = 250_000  # rows that one task sorts, unless a single key has more


def chunked(df: DataFrame, keys: list[str], time_col: str = "timestamp",
            target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``__chunk``: 0 for ordinary keys; for hot keys, the number of a time
    slice that holds about ``target_rows`` rows. Rows of one time stay together."""
    return _chunked(df, keys, time_col, target_rows)[0]


def _spread(df: DataFrame, part: list[str], total: int) -> DataFrame:
    """Deal rows to enough tasks that each sorts about ``TASK_ROWS``.

    Tasks are otherwise sized by their compressed bytes, which says little about the memory
    that a sort of repetitive rows needs. Small inputs are left to the planner.
    """
    tasks = math.ceil(total / TASK_ROWS)
    return df.repartition(tasks, *part) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def _chunked(df: DataFrame, keys: list[str], time_col: str, target_rows: int) -> tuple[DataFrame, bool, int]:
    """The rows with their chunks, whether any key is hot, and the number of rows."""
    t = F.unix_micros(time_col)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    most, total = counts.agg(F.max("__n"), F.coalesce(F.sum("__n"), F.lit(0))).first()
    if not total or most <= target_rows:
        # The common case: no key needs splitting, so no chunk lookup is joined.
        return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False)), False, total
    stats = counts.filter(F.col("__n") > target_rows).withColumn("__parts", F.ceil(F.col("__n") / F.lit(target_rows)).cast("int"))
    # Every hot key has more than target_rows rows, so there are fewer than
    # total_rows / target_rows of them, and fewer than twice as many cuts: with
    # the default million, a trillion-row input has under two million cuts.
    # That bound, not a size estimate, is why this side is broadcast.
    stats = cut_lineage(stats)
    most = stats.agg(F.max("__parts")).first()[0]
    quantiles = F.percentile_approx(t, [i / most for i in range(1, most)], max(10_000, 10 * most))
    cuts = _join_hot(df, stats, keys).groupBy(*keys, "__parts").agg(quantiles.alias("__all"))
    # A key of fewer parts than the largest one takes evenly spaced cuts of those.
    cuts = cut_lineage(cuts.select(*keys, F.transform(
        F.sequence(F.lit(1), F.col("__parts") - 1),
        lambda i: F.get("__all", F.floor(i * F.lit(most) / F.col("__parts")).cast("int") - 1)).alias("__cuts")))
    chunk = F.when(~F.col(HOT), 0).when(t.isNull(), -1).otherwise(F.size(F.filter("__cuts", lambda cut: cut < t)))
    out = _join_hot(df, cuts.withColumn(HOT, F.lit(True)), keys, "left").withColumn(HOT, F.coalesce(HOT, F.lit(False)))
    return out.withColumn(CHUNK, chunk.cast("long")).select(*df.columns, CHUNK, HOT), True, total


def _join_hot(df: DataFrame, hot: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Add the columns of the small per-key table ``hot``; NULL keys match each other."""
    renamed = hot.withColumnsRenamed({k: f"__h_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__h_{k}"))
    return df.join(F.broadcast(renamed), cond, how).drop(*[f"__h_{k}" for k in keys])


def with_context(df: DataFrame, keys: list[str], order: list[Column], lookback: int,
                 time_col: str = "timestamp", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Chunk hot keys and add each chunk's preceding ``lookback`` rows as
    context (``__ctx`` true). Window with ``partition_keys(keys)`` and
    ``context_order(order)``; then drop context rows with ``real_rows``.

    ``order`` lists plain ascending expressions (NULLs first), led by the time column.
    """
    c, any_hot, total = _chunked(df, keys, time_col, target_rows)
    c = c.withColumn(CONTEXT, F.lit(False))
    if not any_hot:
        # No key needs splitting: every key is one chunk with no context.
        return _spread(c.drop(HOT), keys, total)
    part = [*keys, CHUNK]
    # Tails: the last ``lookback`` rows of every chunk of a hot key. The
    # filter on row_number becomes a group limit applied before the shuffle.
    desc = [o.desc_nulls_last() for o in order]
    multi = c.filter(F.col(HOT))
    tails = multi.withColumn("__rn", F.row_number().over(Window.partitionBy(*part).orderBy(*desc))) \
        .filter(F.col("__rn") <= lookback).drop("__rn")
    # Number the tails of each key in sequence order; chunk c's context is the
    # ``lookback`` tail rows just before the first tail row of chunk c.
    kw = Window.partitionBy(*keys).orderBy(F.col(CHUNK), *order)
    # Tails are small (lookback rows per hot chunk); checkpoint them so the
    # two uses below do not scan the input twice.
    tails = cut_lineage(tails.withColumn("__tpos", F.row_number().over(kw)))
    starts = tails.groupBy(*keys, CHUNK).agg(F.min("__tpos").alias("__start"))
    wanted = starts.select(*keys, F.col(CHUNK).alias("__target"),
                           F.explode(F.sequence(F.col("__start") - lookback, F.col("__start") - 1)).alias("__tpos")) \
        .filter(F.col("__tpos") >= 1)
    wanted = wanted.select(*[F.col(k).alias(f"__w_{k}") for k in keys], "__target", F.col("__tpos").alias("__wpos"))
    cond = F.col("__tpos") == F.col("__wpos")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__w_{k}"))
    ctx = tails.join(wanted, cond).filter(F.col(CHUNK) < F.col("__target")) \
        .withColumn(CHUNK, F.col("__target")).withColumn(CONTEXT, F.lit(True))
    return _spread(c.unionByName(ctx.select(*c.columns)).drop(HOT), part, total)


def partition_keys(keys: list[str]) -> list[str]:
    return [*keys, CHUNK]


def context_order(order: list[Column]) -> list[Column]:
    """Context rows first, each part in sequence order."""
    return [F.col(CONTEXT).desc(), *order]


def real_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(CONTEXT)).drop(CONTEXT, CHUNK)


def global_rank(df: DataFrame, keys: list[str], order: list[Column], time_col: str, out: str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``out`` = rank() of each row within its key by ``order`` (ties share a
    rank), computed per time chunk plus the row count of the key's earlier
    chunks, so a hot key is ranked by many tasks. ``order`` must lead with
    ``time_col`` (ascending, NULLs first)."""
    c, any_hot, total = _chunked(df, keys, time_col, target_rows)
    if not any_hot:
        return _spread(df, keys, total).withColumn(out, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))
    c = c.drop(HOT)
    part = [*keys, CHUNK]
    local = _spread(c, part, total).withColumn("__r", F.rank().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = c.groupBy(*part).agg(F.count(F.lit(1)).alias("__size"))
    before = sizes.withColumn("__before", F.coalesce(F.sum("__size").over(
        Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col(CHUNK).alias("__s_chunk"), "__before")
    cond = F.col(CHUNK) == F.col("__s_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    j = local.join(before, cond, "left")
    return j.withColumn(out, F.col("__r") + F.coalesce(F.col("__before"), F.lit(0))) \
        .drop("__r", "__before", "__s_chunk", CHUNK, *[f"__s_{k}" for k in keys])


def global_row_number(df: DataFrame, keys: list[str], order: list[Column], time_col: str, out: str,
                      target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``out`` = 0-based row_number of each row within its key by ``order``,
    per time chunk plus the earlier chunks' counts (rows equal in ``order`` get
    distinct, arbitrary positions)."""
    c, any_hot, total = _chunked(df, keys, time_col, target_rows)
    if not any_hot:
        return _spread(df, keys, total).withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    c = c.drop(HOT)
    part = [*keys, CHUNK]
    local = _spread(c, part, total).withColumn("__r", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = c.groupBy(*part).agg(F.count(F.lit(1)).alias("__size"))
    before = sizes.withColumn("__before", F.coalesce(F.sum("__size").over(
        Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col(CHUNK).alias("__s_chunk"), "__before")
    cond = F.col(CHUNK) == F.col("__s_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    j = local.join(before, cond, "left")
    return j.withColumn(out, F.col("__r") - 1 + F.coalesce(F.col("__before"), F.lit(0))) \
        .drop("__r", "__before", "__s_chunk", CHUNK, *[f"__s_{k}" for k in keys])


def running_max(df: DataFrame, keys: list[str], order: list[Column], time_col: str, value: Column, out: str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``out`` = the greatest ``value`` of the key's rows up to this one by ``order``,
    per time chunk plus the greatest of the earlier chunks."""
    c, any_hot, total = _chunked(df, keys, time_col, target_rows)
    c = c.drop(HOT).withColumn("__value", value)
    part = [*keys, CHUNK]
    local = _spread(c, part if any_hot else keys, total).withColumn(out, F.max("__value").over(
        Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if not any_hot:
        return local.drop("__value", CHUNK)
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = c.groupBy(*part).agg(F.max("__value").alias("__most")) \
        .select(*[F.col(k).alias(f"__s_{k}") for k in keys], F.col(CHUNK).alias("__s_chunk"), F.max("__most").over(earlier).alias("__before"))
    cond = F.col(CHUNK) == F.col("__s_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__s_{k}"))
    return local.join(before, cond, "left").withColumn(out, F.greatest(out, "__before")) \
        .drop("__value", "__before", "__s_chunk", CHUNK, *[f"__s_{k}" for k in keys])
