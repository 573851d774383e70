"""Device message ingest: resolve each device to its registered sensor and
entity, lift the common fields and set aside messages from unknown devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from herdlens.functions.fields import CORRUPT_FIELD, as_double, parse_doc
from herdlens.session import broadcast_if_small
from herdlens.streaming.parse import ISO_UTC

PAYLOAD_KEYS = ["device_id", "timestamp", "metrics", "latitude", "longitude", "data_quality_score",
                "temperature", "battery_level", "signal_strength"]
ACCEPTED, REJECTED = "accepted", "rejected"
LIFTED = ["temperature", "battery_level", "signal_strength"]


def device_directory(sensors: DataFrame) -> DataFrame:
    """One sensor per device_id: the active one first, ties to the smallest id."""
    order = F.struct(F.coalesce(~F.col("is_active"), F.lit(True)).alias("a"), F.col("id").alias("b"))
    return sensors.groupBy("device_id").agg(F.min_by(F.struct("id", "entity_id"), order).alias("s")) \
        .select("device_id", F.col("s.id").alias("sensor_id"), F.col("s.entity_id").alias("entity_id"))


def judge_payloads(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Telemetry rows of all device messages with ``verdict`` (accepted, rejected), ``reason`` and ``payload``.

    Messages of unknown devices are rejected and keep their payload. Messages whose value is
    not a JSON object with a device_id and an ISO-8601 UTC timestamp are not considered.
    """
    v = F.col("value")
    p = messages.withColumn("__p", parse_doc(v, PAYLOAD_KEYS, keep_corrupt=True)) \
        .filter(v.isNotNull() & F.col(f"__p.{CORRUPT_FIELD}").isNull())
    ts_text = F.col("__p.timestamp")
    p = p.withColumn("__ts", F.when(ts_text.rlike(ISO_UTC), ts_text.try_cast("timestamp"))) \
        .filter(F.col("__p.device_id").isNotNull() & F.col("__ts").isNotNull())
    devices = device_directory(sensors)
    j = p.join(broadcast_if_small(devices), F.col("__p.device_id") == devices["device_id"], "left") \
        .withColumn("__m", parse_doc(F.col("__p.metrics"), LIFTED))
    lon, lat = as_double(F.col("__p.longitude")), as_double(F.col("__p.latitude"))
    q = F.col("__p.data_quality_score")
    unknown = F.col("sensor_id").isNull()
    return j.select(
        F.col("topic").alias("kafka_topic"), "kafka_partition", "kafka_offset", F.col("__ts").alias("timestamp"),
        "sensor_id", "entity_id", F.col("__p.metrics").alias("metrics"),
        F.when(lon.isNotNull() & lat.isNotNull(),
               F.format_string("POINT(%s %s)", lon.cast("string"), lat.cast("string"))).alias("location"),
        *[as_double(F.coalesce(F.col("__m")[k], F.col("__p")[k])).alias(k) for k in LIFTED],
        F.when(q.isNull(), F.lit(1.0)).otherwise(as_double(q)).alias("data_quality_score"),
        F.lit(False).alias("is_anomaly"),
        F.when(unknown, "unknown_device").alias("reason"), F.when(unknown, v).alias("payload"),
        F.when(unknown, REJECTED).otherwise(ACCEPTED).alias("verdict"))


def append_payloads(messages: DataFrame, sensors: DataFrame, table: str) -> dict[str, int]:
    """Append judged device messages to ``table``, partitioned by verdict; returns how many were accepted and rejected.

    The rows are counted while they are written.
    """
    counts = Observation()
    judged = judge_payloads(messages, sensors)
    judged = judged.observe(counts, *[F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in (ACCEPTED, REJECTED)])
    judged.write.mode("append").partitionBy("verdict").parquet(table)
    return counts.get


def stored_payloads(spark: SparkSession, table: str, verdict: str) -> DataFrame:
    """Telemetry rows that were accepted, or rejected messages with reason and payload."""
    rows = spark.read.parquet(table).filter(F.col("verdict") == verdict).drop("verdict")
    if verdict == ACCEPTED:
        return rows.drop("reason", "payload")
    return rows.select("kafka_topic", "kafka_partition", "kafka_offset", "reason", "payload")
