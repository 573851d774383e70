"""Alert records from stream anomalies, and JSON publishing keyed by entity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlens.session import path_exists
from herdlens.streaming.anomalies import MESSAGE_KEY

ENRICHED_TOPIC = "agricultural-enriched-telemetry"
WINDOW_TOPIC = "agricultural-windowed-metrics"
ALERT_TOPIC = "agricultural-alerts"

RECORD = "topic string, key string, value string"

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _part(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))


def stream_alerts(anomalies: DataFrame) -> DataFrame:
    """One alert per anomaly row with a stable id (SHA-256 of entity, sensor,
    event time, type and metric), so producer retries share an id."""
    ts_text = F.date_format("timestamp", ISO_MICROS)
    aid = F.sha2(F.concat_ws("\u0001", _part("entity_id"), _part("sensor_id"), F.coalesce(ts_text, F.lit("\u0000")),
                             _part("anomaly_type"), _part("metric")), 256)
    msg = F.format_string("%s on %s", F.initcap(F.regexp_replace("anomaly_type", "_", " ")),
                          F.regexp_replace("metric", "_", " "))
    return anomalies.select(
        *MESSAGE_KEY, aid.alias("alert_id"), "entity_id", "farm_id", F.col("anomaly_type").alias("alert_type"),
        "metric", "severity", "timestamp", msg.alias("message"),
        F.struct("sensor_id", "latitude", "longitude").alias("details"))


def to_records(df: DataFrame, topic: str, key: str = "entity_id") -> DataFrame:
    """(topic, key, value) records: the value is a JSON object of all columns,
    timestamps as ISO-8601 UTC text and NULLs as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"timestampFormat": ISO_MICROS, "ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"), value.alias("value"))


def publish(rows: DataFrame, topic: str, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows as records to the folder of their topic.

    Each topic has a folder and a checkpoint of its own. The folder lists the files of
    finished micro-batches, so after a stop and a restart every record is there exactly once.
    """
    writer = (to_records(rows, topic).writeStream.format("parquet").option("path", f"{folder}/{topic}")
              .option("checkpointLocation", f"{checkpoint}/{topic}"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def published(spark: SparkSession, folder: str, topics: list[str]) -> DataFrame:
    """All records published to ``topics`` so far."""
    records = [spark.read.schema(RECORD).parquet(f"{folder}/{topic}") for topic in topics if path_exists(spark, f"{folder}/{topic}")]
    return reduce(DataFrame.unionByName, records, spark.createDataFrame([], RECORD))


def kafka_sink(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Write records to Kafka, one topic per record, with a checkpoint. A repeated micro-batch repeats its records."""
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())
