"""Event-time windows on parsed readings: five-minute tumbling metrics per
animal closed by a one-minute watermark, and early flushes every ten readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlens.streaming.anomalies import MESSAGE_KEY, READING_ORDER, RULE_RANGES

WIDTH = "5 minutes"
LATENESS_SECONDS = 60
FLUSH_EVERY = 10


def rule_flag(readings: DataFrame) -> DataFrame:
    """Mark readings that have at least one rule anomaly."""
    bad = None
    for m, (lo, hi) in RULE_RANGES.items():
        c = F.col(m).isNotNull() & ((F.col(m) < lo) | (F.col(m) > hi))
        bad = c if bad is None else bad | c
    bad = bad | ((F.col("heart_rate") > 120) & (F.col("activity_level") < 2))
    return readings.withColumn("has_anomaly", F.coalesce(bad, F.lit(False)))


def window_aggs():
    return [
        F.count(F.lit(1)).alias("reading_count"),
        F.coalesce(F.avg("heart_rate"), F.lit(0.0)).alias("avg_heart_rate"),
        F.coalesce(F.avg("activity_level"), F.lit(0.0)).alias("avg_activity"),
        F.coalesce(F.avg("temperature"), F.lit(0.0)).alias("avg_temperature"),
        F.sum("step_count").cast("bigint").alias("total_steps"),
        F.avg("data_quality_score").alias("avg_data_quality"),
        F.count_if("has_anomaly").alias("anomaly_count"),
    ]


def with_lateness(readings: DataFrame, newest: int | None = None) -> DataFrame:
    """Tag each reading ``late`` when its window ends at or before W - 1 min,
    W being the greatest event time among readings that arrived before it.
    ``newest`` is that time, in microseconds, for readings that aren't in the table.

    The prefix maximum over arrival order is computed without a global sort:
    a running maximum inside each minute of arrival, plus the maximum of all
    earlier minutes from a per-minute table. Both sides are partitioned by the
    minute, so the join moves only that table.
    """
    arrival = ["kafka_timestamp", *MESSAGE_KEY]
    r = readings.withColumn("__bucket", F.date_trunc("minute", "kafka_timestamp"))
    per_bucket = r.groupBy("__bucket").agg(F.max("timestamp").alias("__bmax"))
    prior = per_bucket.select("__bucket", F.max("__bmax").over(
        Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"))
    w = Window.partitionBy("__bucket").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("__inbucket", F.max("timestamp").over(w)).join(prior, "__bucket", "left")
    wm = F.greatest(F.col("__inbucket"), F.col("__prior"), F.timestamp_micros(F.lit(newest).cast("long")))
    win = F.window("timestamp", WIDTH)
    r = r.withColumn("window_start", win.start).withColumn("window_end", win.end)
    late = wm.isNotNull() & (F.col("window_end") <= wm - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS"))
    return r.withColumn("late", late).drop("__bucket", "__inbucket", "__prior")


def kept_readings(readings: DataFrame) -> DataFrame:
    """Readings that the one-minute watermark keeps, with their window and anomaly flag."""
    return rule_flag(with_lateness(readings)).filter(~F.col("late"))


def window_metrics(kept: DataFrame) -> DataFrame:
    """Per (entity, five-minute window): counts, mean vitals (0 when none),
    steps, mean data quality and anomalous readings."""
    return kept.groupBy("entity_id", "window_start", "window_end").agg(*window_aggs())


MEANS = {"avg_heart_rate": "heart_rate", "avg_activity": "activity_level", "avg_temperature": "temperature",
         "avg_data_quality": "data_quality_score"}


def window_sums(kept: DataFrame) -> DataFrame:
    """Sums and counts behind the window metrics, which can be added up over several parts of the readings."""
    parts = [f(c).alias(f"{name}_{c}") for c in MEANS.values() for name, f in (("sum", F.sum), ("n", F.count))]
    return kept.groupBy("entity_id", "window_start", "window_end").agg(
        F.count("*").alias("reading_count"), *parts, F.sum("step_count").alias("total_steps"), F.count_if("has_anomaly").alias("anomaly_count"))


def merged_windows(sums: DataFrame) -> DataFrame:
    """Window metrics from ``window_sums`` of one or more parts."""
    def mean(c: str):
        return F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))

    means = {name: mean(c) if name == "avg_data_quality" else F.coalesce(mean(c), F.lit(0.0)) for name, c in MEANS.items()}
    return sums.groupBy("entity_id", "window_start", "window_end").agg(
        F.sum("reading_count").alias("reading_count"), *[means[c].alias(c) for c in ("avg_heart_rate", "avg_activity", "avg_temperature")],
        F.sum("total_steps").alias("total_steps"), means["avg_data_quality"].alias("avg_data_quality"),
        F.sum("anomaly_count").alias("anomaly_count"))


def count_flush(kept: DataFrame, every: int = FLUSH_EVERY) -> DataFrame:
    """The same metrics for consecutive groups of ``every`` readings of each
    (entity, window), in reading order; the last group holds the remainder."""
    w = Window.partitionBy("entity_id", "window_start").orderBy(*READING_ORDER)
    g = kept.withColumn("group_index", ((F.row_number().over(w) - 1) / every).cast("int"))
    return g.groupBy("entity_id", "window_start", "group_index").agg(*window_aggs())


def streaming_window_metrics(readings: DataFrame) -> DataFrame:
    """Stream form: watermark of one minute, append-mode tumbling windows."""
    r = rule_flag(readings).withWatermark("timestamp", f"{LATENESS_SECONDS} seconds")
    win = F.window("timestamp", WIDTH)
    return r.groupBy("entity_id", win.alias("w")).agg(*window_aggs()) \
        .select("entity_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "reading_count", "avg_heart_rate", "avg_activity", "avg_temperature", "total_steps",
                "avg_data_quality", "anomaly_count")
