import datetime as dt
import json
import statistics

import pytest
from pyspark.sql import functions as F
from herdlens.streaming import anomalies as N
from herdlens.streaming import enrich as E
from herdlens.streaming import processor
from herdlens.streaming import windows as W
from tests.helpers import T0, entity_rows, table


def _msg(offset, value, kts=None):
    return dict(topic="livestock-telemetry", kafka_partition=0, kafka_offset=offset, message_key="e",
                value=value, kafka_timestamp=kts or T0 + dt.timedelta(seconds=offset))


def _val(ts, **kw):
    body = {"timestamp": ts, "sensor_id": "s1", "entity_id": "e1", "farm_id": "F"}
    body.update(kw)
    return json.dumps(body)


def _readings(spark, values, metric="heart_rate", start=T0, step=30):
    rows = []
    for i, v in enumerate(values):
        v = float(v)
        rows.append(("livestock-telemetry", 0, i, start + dt.timedelta(seconds=step * i), "s1", "e1", "F", None, None,
                     v if metric == "temperature" else 38.5, v if metric == "heart_rate" else None,
                     v if metric == "activity_level" else None, 10, 0, None, None, 0.9,
                     start + dt.timedelta(seconds=step * i + 1)))
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, timestamp timestamp, "
                                       "sensor_id string, entity_id string, farm_id string, latitude double, "
                                       "longitude double, temperature double, heart_rate double, activity_level double, "
                                       "step_count long, rumination_time long, battery_level double, "
                                       "signal_strength double, data_quality_score double, kafka_timestamp timestamp")


def test_zscore_matches_brute_force(spark):
    vals = [70, 72, 71, 73, 69, 72, 70, 71, 72, 70, 95, 71, 72, 40, 71] + [70 + (i % 3) for i in range(60)] + [120]
    got = sorted((r["kafka_offset"], round(r["z"], 6), r["severity"])
                 for r in N.zscore_anomalies(_readings(spark, vals)).filter("metric = 'heart_rate'").collect())
    want = []
    for i, v in enumerate(vals):
        h = vals[max(0, i - 50):i]
        if len(h) >= 10 and statistics.stdev(h) > 0:
            z = (v - statistics.fmean(h)) / statistics.stdev(h)
            if abs(z) > 3:
                want.append((i, round(z, 6), "high" if abs(z) >= 4 else "medium"))
    assert got == want and want


def test_inactivity_fires_on_fifth_and_sixth(spark):
    vals = [0.5] * 6
    got = sorted(r["kafka_offset"] for r in N.inactivity_anomalies(_readings(spark, vals, "activity_level")).collect())
    assert got == [4, 5]


def test_quick_score_and_count_flush(spark):
    r = _readings(spark, [72.0] * 23, step=5).withColumn("activity_level", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(0.7))
    ents = entity_rows(spark, [dict(id="e1", external_id="x", entity_type="livestock", farm_id="F", is_active=True,
                                    entity_metadata=json.dumps({"species": "cattle"}))])
    assert E.stream_enrich(r, ents).first()["health_score"] == pytest.approx(0.91)
    flush = sorted((g["group_index"], g["reading_count"]) for g in W.count_flush(W.kept_readings(r)).collect())
    assert flush == [(0, 10), (1, 10), (2, 3)]


def test_lateness_drops_only_closed_windows(spark):
    base = _readings(spark, [70.0, 71.0, 72.0], step=600)
    late = spark.createDataFrame([(("livestock-telemetry", 0, 9, T0 + dt.timedelta(seconds=10), "s1", "e1", "F", None, None,
                                    38.5, 75.0, None, 10, 0, None, None, 0.9, T0 + dt.timedelta(hours=2)))], base.schema)
    kept = W.kept_readings(base.unionByName(late))
    assert sorted(r["kafka_offset"] for r in kept.collect()) == [0, 1, 2]


def test_stateful_stream_matches_batch(spark, tmp_path):
    vals = [70, 72, 71, 73, 69, 72, 70, 71, 72, 70, 95, 71, 72, 40, 71, 0.2, 0.3, 0.1, 0.2, 0.4, 0.5]
    batch = _readings(spark, vals)
    src = tmp_path / "src"
    for i in range(3):
        batch.filter(f"kafka_offset % 3 = {i}").drop("kafka_timestamp").write.parquet(str(src / f"part{i}"))
    want = sorted(r["kafka_offset"] for r in N.zscore_anomalies(batch).collect())
    stream = spark.readStream.schema(batch.drop("kafka_timestamp").schema).parquet(str(src / "*"))
    q = (N.stateful_anomalies(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r["kafka_offset"] for r in spark.read.parquet(str(tmp_path / "out"))
                 .filter("anomaly_type = 'statistical_outlier'").collect())
    assert got == want


def test_live_windows_survive_a_restart_and_the_end_of_input(spark, tmp_path):
    readings = _readings(spark, [70.0 + i for i in range(12)], step=200).drop("kafka_timestamp")
    late = readings.filter("kafka_offset = 0").withColumn("kafka_offset", F.lit(99).cast("long"))
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    parts = [readings.filter("kafka_offset < 6"), readings.filter("kafka_offset >= 6"), late]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
        stream = spark.readStream.schema(readings.schema).parquet(f"{source}/*")
        processor.start_window_stream(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
        got = processor.finish_windows(spark, out, spark.read.parquet(f"{source}/*"))
    want = W.streaming_window_metrics(readings)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))
    assert spark.read.parquet(f"{out}/late_readings").first()[0] == 1
