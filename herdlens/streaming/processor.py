"""The live telemetry job as Structured Streaming queries.

One query parses each micro-batch, writes parsed rows and dead letters in the
same micro-batch, enriches against a freshly read entity table, checks rule
anomalies and publishes enriched and alert records. A second query keeps the
per-entity z-score and inactivity state; a third closes five-minute windows
by watermark, and the windows still open when the input ends are added then. Each query has its own checkpoint, and every micro-batch
writes to a folder named by its batch id with overwrite, so a batch replayed
after a restart replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlens.session import path_exists
from herdlens.streaming import alerts as A
from herdlens.streaming import anomalies as N
from herdlens.streaming import enrich as E
from herdlens.streaming import parse as P
from herdlens.streaming import windows as W


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def parse_and_publish(out_root: str, entities_loader: Callable[[SparkSession], DataFrame]):
    """foreachBatch function: parsed rows, dead letters, enriched and alert records."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = P.with_parse(batch).persist()
        try:
            parsed = P.parsed_readings(checked)
            parsed.write.mode("overwrite").parquet(_batch_dir(out_root, "parsed", batch_id))
            P.dead_letters(checked).write.mode("overwrite").parquet(_batch_dir(out_root, "dead_letter", batch_id))
            readings = spark.read.parquet(_batch_dir(out_root, "parsed", batch_id))
            enriched = E.stream_enrich(readings, entities_loader(spark))
            alerts = A.stream_alerts(N.rule_anomalies(readings).withColumn("z", F.lit(None).cast("double")))
            records = A.to_records(enriched, A.ENRICHED_TOPIC).unionByName(A.to_records(alerts, A.ALERT_TOPIC))
            records.write.mode("overwrite").parquet(_batch_dir(out_root, "published_main", batch_id))
        finally:
            checked.unpersist()
    return handle


def publish_batches(out_root: str, name: str, topic: str, to_alerts: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        df = A.stream_alerts(batch) if to_alerts else batch
        A.to_records(df, topic).write.mode("overwrite").parquet(_batch_dir(out_root, name, batch_id))
    return handle


# The folder of the windows that were still open when the input ended, in place of a batch id.
OPEN_WINDOWS = -1


def _write_windows(windows: DataFrame, out_root: str, batch_id: int) -> None:
    windows.write.mode("overwrite").parquet(_batch_dir(out_root, "windows", batch_id))
    stored = windows.sparkSession.read.parquet(_batch_dir(out_root, "windows", batch_id))
    A.to_records(stored, A.WINDOW_TOPIC).write.mode("overwrite").parquet(_batch_dir(out_root, "published_windows", batch_id))


def start_window_stream(readings: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store and publish every five-minute window once the watermark closes it."""
    w = W.streaming_window_metrics(readings).writeStream.outputMode("append") \
        .foreachBatch(lambda batch, batch_id: _write_windows(batch, out_root, batch_id)) \
        .option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def finish_windows(spark: SparkSession, out_root: str, readings: DataFrame) -> DataFrame:
    """Add the windows that were still open when the stream ended; return all windows.

    ``readings`` are the stored readings that the stream has read. The watermark closes
    windows in order of time, so the open ones are those that end after the last closed
    one. Their rows replace those of an earlier end: if the stream goes on later, they
    close as usual and none is lost or repeated. The number of readings that came too
    late for their window is stored beside them, in ``late_readings``.
    """
    folder = f"{out_root.rstrip('/')}/windows"
    last = None
    if path_exists(spark, folder):
        # The moment travels as a number, so the time zone of the driver's clock plays no part.
        last = spark.read.parquet(folder).filter(F.col("batch_id") != OPEN_WINDOWS) \
            .agg(F.max(F.unix_micros("window_end"))).first()[0]
    still_open = W.streaming_window_metrics(readings)
    if last is not None:
        still_open = still_open.filter(F.unix_micros("window_end") > last)
    _write_windows(still_open, out_root, OPEN_WINDOWS)
    windows = spark.read.parquet(folder).drop("batch_id")
    late = readings.agg(F.count("timestamp")).first()[0] - (windows.agg(F.sum("reading_count")).first()[0] or 0)
    spark.createDataFrame([(late,)], "late_readings long").write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/late_readings")
    return windows


def start_live_job(spark: SparkSession, messages: DataFrame, entities_loader, out_root: str, checkpoint_root: str,
                   available_now: bool = True) -> list:
    """Start the three streaming queries; returns their handles."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    cp = checkpoint_root.rstrip("/")
    q1 = trig(messages.writeStream.foreachBatch(parse_and_publish(out_root, entities_loader))
              .option("checkpointLocation", f"{cp}/main")).start()
    readings = P.stream_parse(messages)
    stateful = N.stateful_anomalies(readings)
    q2 = trig(stateful.writeStream.outputMode("append")
              .foreachBatch(publish_batches(out_root, "published_stateful", A.ALERT_TOPIC, to_alerts=True))
              .option("checkpointLocation", f"{cp}/stateful")).start()
    q3 = start_window_stream(readings, out_root, f"{cp}/windows", available_now)
    return [q1, q2, q3]


def parsed(spark: SparkSession, out_root: str) -> DataFrame:
    """All readings the live job has parsed so far."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/parsed").drop("batch_id")


def published(spark: SparkSession, out_root: str) -> DataFrame:
    """All records the live job has published so far."""
    schema = "topic string, key string, value string"
    parts = []
    for name in ["published_main", "published_stateful", "published_windows"]:
        parts.append(spark.read.schema(schema + ", batch_id long").parquet(f"{out_root.rstrip('/')}/{name}")
                     .select("topic", "key", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
