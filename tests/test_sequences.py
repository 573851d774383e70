import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from herdlens.operators import sequences as Q
from herdlens.operators.features import lag_features


def _data(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        key = "hot" if i % 4 else rnd.choice(["a", "b", None])
        ts = None if i % 97 == 0 else dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 20000))
        v = None if i % 13 == 0 else float(rnd.randrange(0, 50))
        rows.append((key, ts, rnd.choice(["s1", "s2"]), v))
    rows += [rows[5]] * 3
    return spark.createDataFrame(rows, "k string, timestamp timestamp, sensor_id string, v double")


@pytest.mark.parametrize("lookback", [1, 4, 11])
def test_chunked_windows_equal_plain_windows(spark, lookback):
    df = _data(spark)
    order = [F.col("timestamp"), F.col("sensor_id"), F.col("v")]
    plain_w = Window.partitionBy("k").orderBy(*order)
    want = df.select("k", "timestamp", "sensor_id", "v",
                     F.avg("v").over(plain_w.rowsBetween(-lookback, 0)).alias("m"),
                     F.lag("v", lookback).over(plain_w).alias("lg"),
                     F.count("v").over(plain_w.rowsBetween(-lookback, -1)).alias("c"))
    ctx = Q.with_context(df, ["k"], order, lookback=lookback, target_rows=40)
    assert ctx.filter(F.col(Q.CHUNK) > 2).count() > 0
    w = Window.partitionBy(*Q.partition_keys(["k"])).orderBy(*Q.context_order(order))
    got = Q.real_rows(ctx.select("*", F.avg("v").over(w.rowsBetween(-lookback, 0)).alias("m"),
                                 F.lag("v", lookback).over(w).alias("lg"),
                                 F.count("v").over(w.rowsBetween(-lookback, -1)).alias("c")))

    def rows(d):
        return sorted((tuple(r) for r in d.select("k", "timestamp", "sensor_id", "v", "m", "lg", "c").collect()),
                      key=lambda t: tuple((x is None, str(x)) for x in t))

    g, w_ = rows(got), rows(want)
    assert len(g) == len(w_)
    for a, b in zip(g, w_):
        assert a[:4] == b[:4] and a[5:] == b[5:]
        assert (a[4] is None and b[4] is None) or a[4] == pytest.approx(b[4])


def test_reset_clock_and_burst_leave_chunks_even(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [("hot", dt.datetime(1970, 1, 1))] + [("hot", start + dt.timedelta(minutes=i)) for i in range(500)]
    rows += [("hot", start + dt.timedelta(days=9, milliseconds=i)) for i in range(500)]
    rows += [("warm", start + dt.timedelta(minutes=i)) for i in range(150)] + [("cold", start)] * 5
    got = Q.chunked(spark.createDataFrame(rows, "k string, timestamp timestamp"), ["k"], target_rows=100)
    sizes = {(r.k, r[1]): r["count"] for r in got.groupBy("k", Q.CHUNK).count().collect()}
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) <= 200
    assert len([k for k in sizes if k[0] == "hot"]) == 11 and len([k for k in sizes if k[0] == "warm"]) == 2


def test_global_rank_equals_plain_rank(spark):
    df = _data(spark)
    order = [F.col("timestamp"), F.col("sensor_id")]
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    want = sorted((tuple(r) for r in df.select("k", "timestamp", "sensor_id", "v", F.rank().over(
        Window.partitionBy("k").orderBy(*order)).alias("r")).collect()), key=key)
    got_df = Q.global_rank(df, ["k"], order, "timestamp", "r", target_rows=40)
    got = sorted((tuple(r) for r in got_df.select("k", "timestamp", "sensor_id", "v", "r").collect()), key=key)
    assert [g[-1] for g in got] == [w[-1] for w in want] and got == want


def test_rows_of_many_keys_are_dealt_to_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(Q, "TASK_ROWS", 50)
    rows = spark.range(5_000).select((F.col("id") % 500).alias("k"), F.timestamp_seconds("id").alias("timestamp"))
    ordered = Q.with_context(rows, ["k"], [F.col("timestamp")], lookback=1)
    w = Window.partitionBy(*Q.partition_keys(["k"])).orderBy(*Q.context_order([F.col("timestamp")]))
    placed = Q.real_rows(ordered.withColumn("before", F.lag("timestamp").over(w))).groupBy(F.spark_partition_id()).count()
    sizes = [r["count"] for r in placed.collect()]
    assert sum(sizes) == 5_000 and len(sizes) > 50 and max(sizes) < 500


def test_lag_features_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    i = F.col("id")
    rows = spark.range(2_000).select((i % 90).cast("string").alias("entity_id"), F.timestamp_seconds(i).alias("timestamp"), F.lit("s").alias("sensor_id"),
                                     *[(i * k % 17).cast("double").alias(c) for k, c in enumerate(["heart_rate", "activity_level", "temperature", "step_count"], 3)])

    def features():
        return sorted((r.entity_id, r.timestamp, r.hr_lag_4, r.hr_change, r.hr_zscore, r.activity_ratio) for r in lag_features(rows).collect())

    want = [tuple(map(str, r)) for r in features()]
    monkeypatch.setattr(Q, "TASK_ROWS", 20)
    assert [tuple(map(str, r)) for r in features()] == want
    assert lag_features(rows).select(F.spark_partition_id()).distinct().count() > 40
