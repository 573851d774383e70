"""Anomaly detection on parsed readings: rule checks (stateless), z-scores
against each entity's previous 50 values of a metric, and prolonged
inactivity over the last 5 activity values.

The batch forms define the exact results with row-frame windows. The stream
form keeps the per-entity history in checkpointed state and processes each
micro-batch in reading order.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlens.operators.sequences import context_order, partition_keys, real_rows, with_context
from herdlens.session import cut_lineage

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
READING_ORDER = ["timestamp", "sensor_id", "topic", "kafka_partition", "kafka_offset"]

# Inclusive valid ranges of the rule check.
RULE_RANGES = {"heart_rate": (40, 200), "activity_level": (0, 10), "temperature": (35, 42), "step_count": (0, 1000)}
# Z-score limits per metric.
ZSCORE_LIMITS = {"heart_rate": 3.0, "step_count": 3.0, "activity_level": 2.5, "temperature": 2.0}
HISTORY = 50
MIN_HISTORY = 10
INACTIVE_RUN = 5
INACTIVE_BELOW = 1.0

CARRY = ["farm_id", "latitude", "longitude"]


def rule_anomalies(readings: DataFrame) -> DataFrame:
    """range_violation (high) per out-of-range metric; stress_indicator (medium)
    when heart rate > 120 and activity < 2. NULL is never anomalous."""
    cands = [F.when(F.col(m).isNotNull() & ((F.col(m) < lo) | (F.col(m) > hi)),
                    F.struct(F.lit("range_violation").alias("anomaly_type"), F.lit(m).alias("metric"),
                             F.col(m).cast("double").alias("value"), F.lit("high").alias("severity")))
             for m, (lo, hi) in RULE_RANGES.items()]
    cands.append(F.when((F.col("heart_rate") > 120) & (F.col("activity_level") < 2),
                        F.struct(F.lit("stress_indicator").alias("anomaly_type"), F.lit("heart_rate").alias("metric"),
                                 F.col("heart_rate").alias("value"), F.lit("medium").alias("severity"))))
    arr = F.filter(F.array(*cands), lambda x: x.isNotNull())
    carry = [c for c in CARRY if c in readings.columns]
    return readings.select(*MESSAGE_KEY, "entity_id", "sensor_id", "timestamp", *carry, F.inline(arr))


def metric_values(readings: DataFrame) -> DataFrame:
    """One row for each value of a tested metric; NULL isn't a value."""
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ZSCORE_LIMITS])
    carry = [c for c in CARRY + ["sensor_id"] if c in readings.columns]
    return readings.select(*MESSAGE_KEY, "entity_id", "timestamp", *carry, F.inline(arr)) \
        .filter(F.col("value").isNotNull())


def zscore_anomalies(readings: DataFrame, history: int = HISTORY) -> DataFrame:
    """statistical_outlier rows: |z| above the metric's limit against the up to
    ``history`` previous non-NULL values (needs 10 and a positive deviation)."""
    return outliers(metric_values(readings), history=history)


def outliers(values: DataFrame, earlier: DataFrame | None = None, history: int = HISTORY) -> DataFrame:
    """The outliers among ``metric_values``. ``earlier`` ones only serve as history."""
    long = values.withColumn("__new", F.lit(True))
    if earlier is not None:
        long = long.unionByName(earlier.withColumn("__new", F.lit(False)))
    order = [F.col(c) for c in READING_ORDER]
    ctx = with_context(long, ["entity_id", "metric"], order, lookback=history)
    w = Window.partitionBy(*partition_keys(["entity_id", "metric"])).orderBy(*context_order(order)) \
        .rowsBetween(-history, -1)
    s = real_rows(ctx.select("*", F.count("value").over(w).alias("__n"), F.avg("value").over(w).alias("__mean"),
                             F.stddev_samp("value").over(w).alias("__sd"))).filter("__new")
    limit = F.element_at(F.create_map(*[x for m, lim in ZSCORE_LIMITS.items() for x in (F.lit(m), F.lit(lim))]),
                         F.col("metric"))
    z = (F.col("value") - F.col("__mean")) / F.col("__sd")
    s = s.filter((F.col("__n") >= MIN_HISTORY) & (F.col("__sd") > 0)).withColumn("z", z) \
        .filter(F.abs(F.col("z")) > limit)
    carry = [c for c in CARRY + ["sensor_id"] if c in values.columns]
    return s.select(*MESSAGE_KEY, "entity_id", "timestamp", *carry, "metric", "value", "z",
                    F.lit("statistical_outlier").alias("anomaly_type"),
                    F.when(F.abs(F.col("z")) >= 4, "high").otherwise("medium").alias("severity"))


def inactivity_anomalies(readings: DataFrame) -> DataFrame:
    """prolonged_inactivity (high) whenever the last 5 non-NULL activity values,
    the current one included, are all below 1."""
    carry = [c for c in CARRY + ["sensor_id"] if c in readings.columns]
    needed = dict.fromkeys([*READING_ORDER, "entity_id", *carry, "activity_level"])
    # Stored first: rows are counted before they are dealt out, and both would parse every message.
    r = cut_lineage(readings.filter(F.col("activity_level").isNotNull()).select(*needed))
    order = [F.col(c) for c in READING_ORDER]
    ctx = with_context(r, ["entity_id"], order, lookback=INACTIVE_RUN - 1)
    w = Window.partitionBy(*partition_keys(["entity_id"])).orderBy(*context_order(order)) \
        .rowsBetween(-(INACTIVE_RUN - 1), 0)
    r = real_rows(ctx.select("*", F.count("activity_level").over(w).alias("__n"),
                             F.max("activity_level").over(w).alias("__max")))
    return r.filter((F.col("__n") == INACTIVE_RUN) & (F.col("__max") < INACTIVE_BELOW)).select(
        *MESSAGE_KEY, "entity_id", "timestamp", *carry, "activity_level",
        F.lit("prolonged_inactivity").alias("anomaly_type"), F.lit("high").alias("severity"))


# --- stream form: per-entity state ------------------------------------------------

STATE_SCHEMA = T.StructType([T.StructField("history", T.StringType())])
STATEFUL_OUTPUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("entity_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("farm_id", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("anomaly_type", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("z", T.DoubleType()), T.StructField("severity", T.StringType()),
])


def _detect(key, pdfs, state):
    """Process one entity's new readings in reading order against its stored
    history of the last 50 values per metric and last 5 activity values."""
    import statistics

    hist = json.loads(state.get[0]) if state.exists else {m: [] for m in ZSCORE_LIMITS}
    hist.setdefault("__activity", [])
    frames = [p for p in pdfs]
    rows = pd.concat(frames) if frames else pd.DataFrame()
    out = []
    if len(rows):
        rows = rows.sort_values(READING_ORDER, kind="mergesort")
        for r in rows.itertuples(index=False):
            base = dict(topic=r.topic, kafka_partition=r.kafka_partition, kafka_offset=r.kafka_offset,
                        entity_id=r.entity_id, sensor_id=r.sensor_id, timestamp=r.timestamp, farm_id=r.farm_id,
                        latitude=r.latitude, longitude=r.longitude)
            for m, lim in ZSCORE_LIMITS.items():
                v = getattr(r, m)
                if v is None or pd.isna(v):
                    continue
                h = hist[m]
                if len(h) >= MIN_HISTORY:
                    sd = statistics.stdev(h)
                    if sd > 0:
                        z = (float(v) - statistics.fmean(h)) / sd
                        if abs(z) > lim:
                            out.append(dict(base, anomaly_type="statistical_outlier", metric=m, value=float(v), z=z,
                                            severity="high" if abs(z) >= 4 else "medium"))
                h.append(float(v))
                del h[:-HISTORY]
            a = r.activity_level
            if a is not None and not pd.isna(a):
                act = hist["__activity"]
                act.append(float(a))
                del act[:-INACTIVE_RUN]
                if len(act) == INACTIVE_RUN and max(act) < INACTIVE_BELOW:
                    out.append(dict(base, anomaly_type="prolonged_inactivity", metric="activity_level",
                                    value=float(a), z=None, severity="high"))
    state.update((json.dumps(hist),))
    yield pd.DataFrame(out, columns=[f.name for f in STATEFUL_OUTPUT.fields])


def stateful_anomalies(readings: DataFrame) -> DataFrame:
    """Z-score and inactivity anomalies on a stream, with per-entity history in
    checkpointed state (RocksDB-backed when configured)."""
    cols = [*MESSAGE_KEY, "entity_id", "sensor_id", "timestamp", "farm_id", "latitude", "longitude",
            *ZSCORE_LIMITS.keys()]
    cols = list(dict.fromkeys(cols))
    return readings.select(*cols).groupBy("entity_id").applyInPandasWithState(
        _detect, STATEFUL_OUTPUT, STATE_SCHEMA, "append", "NoTimeout")
