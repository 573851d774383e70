"""Service and pipeline monitoring: latency percentiles, sliding request
rates, sustained threshold breaches and job-run alerts.

Exact rank-based percentiles are found in two passes that stay partial and
bounded: a histogram of log-scaled buckets per group locates the bucket that
holds the wanted rank, then only that bucket's distinct values are ranked.
No group is ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.session import utc

BUCKETS_PER_OCTAVE = 64


def _bucket(v: Column) -> Column:
    """Monotone log-scaled bucket of a double (negative values mirror)."""
    mag = F.floor(F.log2(F.abs(v) + 1) * BUCKETS_PER_OCTAVE).cast("long")
    return F.when(v >= 0, mag).otherwise(-mag - 1)


def rank_values(df: DataFrame, keys: list[str], value: str, ranks: DataFrame, rank_col: str = "k") -> DataFrame:
    """The value at zero-based position ``k`` of each group's ascending values.

    ``ranks`` holds keys, a label column ``p`` and ``k``. Returns keys, p and ``v``.
    """
    b = df.select(*keys, F.col(value).alias("__v")).filter(F.col("__v").isNotNull()) \
        .withColumn("__b", _bucket(F.col("__v")))
    hist = b.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("__cum", F.sum("__c").over(w)).withColumn("__lo", F.col("__cum") - F.col("__c"))
    located = ranks.join(hist, keys).filter((F.col("__lo") <= F.col(rank_col)) & (F.col(rank_col) < F.col("__cum"))) \
        .select(*keys, "p", rank_col, "__b", "__lo")
    vals = b.join(located.select(*keys, "__b").distinct(), [*keys, "__b"], "left_semi") \
        .groupBy(*keys, "__b", "__v").agg(F.count(F.lit(1)).alias("__c"))
    w2 = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("__cum", F.sum("__c").over(w2)).withColumn("__lo2", F.col("__cum") - F.col("__c"))
    j = located.join(vals, [*keys, "__b"])
    pos = F.col(rank_col) - F.col("__lo")
    return j.filter((F.col("__lo2") <= pos) & (pos < F.col("__cum"))).select(*keys, "p", F.col("__v").alias("v"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float]) -> DataFrame:
    """Per group: n, mean and, for each p, the value at position min(floor(n p), n - 1)."""
    stats = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    ranks = stats.select(*keys, F.explode(F.array(*[F.lit(p) for p in ps])).alias("p"), "n") \
        .withColumn("k", F.least(F.floor(F.col("n") * F.col("p")).cast("long"), F.col("n") - 1))
    found = rank_values(df, keys, value, ranks.select(*keys, "p", "k"))
    pivot = found.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == p, F.col("v"))).alias(f"p{i}") for i, p in enumerate(ps)])
    return stats.join(pivot, keys, "left")


def latency_stats(requests: DataFrame, by: str = "method", value: str = "process_time_ms") -> DataFrame:
    """Per group: count, mean and rank-based p50, p95, p99, and throughput for one worker."""
    s = exact_percentiles(requests, [by], value, [0.5, 0.95, 0.99])
    return s.select(by, "n", F.col("mean").alias("mean_ms"), F.col("p0").alias("p50_ms"), F.col("p1").alias("p95_ms"),
                    F.col("p2").alias("p99_ms"),
                    F.when(F.col("mean") != 0, 1000.0 / F.col("mean")).alias("throughput_per_s"))


PANE_SECONDS = 30
WINDOW_PANES = 10
SKETCH_SIZE = 4_000  # rank errors stay near a thousandth; windows with fewer requests are exact


def _pane(requests: DataFrame) -> DataFrame:
    """Requests with the number of their 30-second pane. Windows are put together from panes, not from requests."""
    return requests.filter(F.col("logged_at").isNotNull()).select(
        F.floor(F.unix_seconds("logged_at") / PANE_SECONDS).alias("pane"), F.col("status_code").between(500, 599).alias("failed"),
        F.col("process_time_ms").cast("double").alias("ms"))


def _in_windows(panes: DataFrame) -> DataFrame:
    """Each row of a pane in the ten windows that begin with one of the panes up to it."""
    return panes.withColumn("window", F.explode(F.sequence(F.col("pane") - (WINDOW_PANES - 1), F.col("pane"))))


def _start(pane: Column) -> Column:
    return F.timestamp_seconds(pane * PANE_SECONDS)


def request_rates(requests: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Request and 5xx rates per second and approximate p95 latency of the five minutes from every half minute on.

    Requests are counted and sketched once, by pane; windows merge the sketches of ten panes.
    """
    panes = _pane(requests).groupBy("pane").agg(F.count("*").alias("n"), F.count_if("failed").alias("failed"),
                                               F.kll_sketch_agg_double("ms", sketch_size).alias("sketch"))
    w = _in_windows(panes).groupBy("window").agg(F.sum("n").alias("requests"), F.sum("failed").alias("errors"),
                                                 F.kll_merge_agg_double("sketch").alias("sketch"))
    seconds = WINDOW_PANES * PANE_SECONDS
    p95 = F.when(F.kll_sketch_get_n_double("sketch") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.95).cast("double")))
    return w.select(_start(F.col("window")).alias("window_start"), _start(F.col("window") + WINDOW_PANES).alias("window_end"), "requests", "errors",
                    (F.col("requests") / seconds).alias("request_rate"), (F.col("errors") / seconds).alias("error_rate"),
                    (F.col("errors") / F.col("requests")).alias("error_ratio"), p95.alias("p95_ms"))


def window_series(requests: DataFrame) -> DataFrame:
    """The same windows with the error ratio and the exact rank-based p95.

    Requests are shuffled once, as counts of equal times by pane. Histograms of ten panes
    then tell in which narrow range a window's p95 lies, and only the times in that
    range are ranked.
    """
    times = _pane(requests).groupBy("pane", "ms").agg(F.count("*").alias("n"), F.count_if("failed").alias("failed")) \
        .withColumn("range", _bucket(F.col("ms")))
    hist = _in_windows(times.groupBy("pane", "range").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))) \
        .groupBy("window", "range").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    all_of = Window.partitionBy("window")
    up_to = all_of.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    timed = F.when(F.col("range").isNotNull(), F.col("n"))
    hist = hist.select("window", "range", F.sum("n").over(all_of).alias("requests"), F.sum("failed").over(all_of).alias("errors"),
                       F.sum(timed).over(all_of).alias("timed"), F.sum(timed).over(up_to).alias("up_to"), timed.alias("n"))
    rank = F.least(F.floor(F.col("timed") * 0.95), F.col("timed") - 1)
    place = rank - (F.col("up_to") - F.col("n"))
    # One range of each window holds the wanted rank; a window without any time keeps its one row.
    found = hist.filter((place.between(0, F.col("n") - 1)) | F.col("timed").isNull()).select("window", "range", "requests", "errors", place.alias("place"))
    wanted = found.select("window", "range", "place", F.explode(F.sequence(F.col("window"), F.col("window") + WINDOW_PANES - 1)).alias("pane"))
    ranked = Window.partitionBy("window").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    p95 = times.join(wanted, ["pane", "range"]).groupBy("window", "place", "ms").agg(F.sum("n").alias("n")) \
        .withColumn("up_to", F.sum("n").over(ranked)).filter((F.col("up_to") - F.col("n") <= F.col("place")) & (F.col("place") < F.col("up_to"))) \
        .select("window", F.col("ms").alias("p95"))
    return found.join(p95, "window", "left").select(_start(F.col("window")).alias("window_start"), "requests", "errors", "p95",
                                                    (F.col("errors") / F.col("requests")).alias("error_ratio"))


def sustained_breaches(series: DataFrame, conditions: dict[str, tuple[str, float]], slide_seconds: int = 30,
                       hold_windows: int = 10) -> DataFrame:
    """Maximal runs of consecutive window starts past a threshold, lasting at
    least ``hold_windows`` starts (gaps and islands)."""
    parts = []
    for metric, (col, threshold) in conditions.items():
        parts.append(series.filter(F.col(col) > threshold).select(
            F.lit(metric).alias("metric"), "window_start", F.col(col).cast("double").alias("value")))
    b = parts[0]
    for p in parts[1:]:
        b = b.unionByName(p)
    step = F.floor(F.unix_seconds("window_start") / slide_seconds)
    w = Window.partitionBy("metric").orderBy("window_start")
    b = b.withColumn("__island", step - F.row_number().over(w))
    g = b.groupBy("metric", "__island").agg(
        F.min("window_start").alias("period_start"), F.max("window_start").alias("__last"),
        F.count(F.lit(1)).alias("windows"), F.max("value").alias("peak"))
    return g.filter(F.col("windows") >= hold_windows).select(
        "metric", "period_start", (F.col("__last") + F.make_dt_interval(secs=F.lit(slide_seconds))).alias("period_end"),
        "windows", "peak")


def job_run_alerts(score: DataFrame, runs: DataFrame, as_of: dt.datetime, long_run_minutes: int = 60) -> DataFrame:
    """Quality alert under .85 (high under .7), a high alert per run over an
    hour, and advice on quality under .9 and a day's success rate under .95.

    ``score``: one row with column ``score``.
    """
    s = F.col("score")
    quality = score.filter(s < 0.85).select(
        F.lit("data_quality").alias("kind"), F.lit("telemetry").alias("subject"),
        F.when(s < 0.7, "high").otherwise("medium").alias("severity"), s.alias("value"))
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 6e7
    long_runs = runs.filter(F.col("end_time").isNotNull() & (minutes > long_run_minutes)).select(
        F.lit("long_run").alias("kind"), F.col("execution_id").alias("subject"), F.lit("high").alias("severity"),
        minutes.alias("value"))
    lo, hi = utc(as_of - dt.timedelta(hours=24)), utc(as_of)
    day = runs.filter((F.col("start_time") >= lo) & (F.col("start_time") < hi)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.lower("status") == "success").alias("ok"))
    rate = day.filter(F.col("n") > 0).select((F.col("ok") / F.col("n")).alias("rate")).filter(F.col("rate") < 0.95) \
        .select(F.lit("advice").alias("kind"), F.lit("improve_job_reliability").alias("subject"),
                F.lit(None).cast("string").alias("severity"), F.col("rate").alias("value"))
    advice_q = score.filter(s < 0.9).select(F.lit("advice").alias("kind"), F.lit("improve_data_quality").alias("subject"),
                                            F.lit(None).cast("string").alias("severity"), s.alias("value"))
    return quality.unionByName(long_runs).unionByName(advice_q).unionByName(rate)
