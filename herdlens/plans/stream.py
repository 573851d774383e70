"""Stream jobs over the stored message log.

Parsing, dead letters, enrichment, outliers, window metrics and publishing run as
Structured Streaming queries over the log, with a checkpoint of their own, and return
what these stored. The others use the batch form of the same transforms.
``stream_telemetry_processor`` runs the live job as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.session import scratch_path
from herdlens.sources.tables import Tables, read_table, stream_files, table_path
from herdlens.streaming import alerts as A
from herdlens.streaming import anomalies as N
from herdlens.streaming import enrich as E
from herdlens.streaming import flushes, log_tables
from herdlens.streaming import parse as P
from herdlens.streaming import processor
from herdlens.streaming import windows as W
from herdlens.streaming.anomalies import MESSAGE_KEY


def _readings(t: Tables) -> DataFrame:
    return P.stream_parse(t.messages)


def _readings_with_arrival(t: Tables) -> DataFrame:
    return P.parsed_readings(P.with_parse(t.messages), extra=["kafka_timestamp"])


def _followed(spark: SparkSession, root: str, name: str, step: Callable[[str], log_tables.Step]) -> str:
    """Read all messages as a stream; returns the new folder that ``step`` wrote to."""
    run = scratch_path(spark, name)
    log_tables.follow(P.message_files(spark, table_path(root, "messages")), step(f"{run}/tables"), f"{run}/checkpoint").awaitTermination()
    return f"{run}/tables"


def stream_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every parsable message of both topics."""
    folder = _followed(spark, root, "parse-stream", log_tables.parse_step)
    return log_tables.stored(spark, f"{folder}/parsed", _readings(Tables(spark, root)).schema)


def stream_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Messages that fail parsing, with payload, reason, time and consumer group."""
    folder = _followed(spark, root, "parse-stream", log_tables.parse_step)
    return log_tables.stored(spark, f"{folder}/dead_letters", P.stream_dead_letter(Tables(spark, root).messages).schema)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    folder = _followed(spark, root, "enrich-stream", lambda f: log_tables.enrich_step(f, lambda s: read_table(s, root, "entities")))
    t = Tables(spark, root)
    return log_tables.stored(spark, f"{folder}/enriched", E.stream_enrich(_readings(t), t.entities).schema)


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings with animal data, calendar fields and the quick score."""
    return _enriched(spark, root)


def stream_rule_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range vitals and stress signs."""
    return N.rule_anomalies(_readings(Tables(spark, root))).select(
        *MESSAGE_KEY, "entity_id", "sensor_id", "timestamp", "anomaly_type", "metric", "value", "severity")


def stream_zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far from the entity's previous fifty values of a metric."""
    folder = _followed(spark, root, "outlier-stream", log_tables.outlier_step)
    found = log_tables.stored(spark, f"{folder}/outliers", N.zscore_anomalies(_readings(Tables(spark, root))).schema)
    return found.select(*MESSAGE_KEY, "entity_id", "timestamp", "metric", "value", "z", "anomaly_type", "severity")


def stream_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """Prolonged inactivity over the last five activity values."""
    return N.inactivity_anomalies(_readings(Tables(spark, root))).select(
        *MESSAGE_KEY, "entity_id", "timestamp", "activity_level", "anomaly_type", "severity")


def _kept(t: Tables) -> DataFrame:
    return W.kept_readings(_readings_with_arrival(t))


def stream_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows per animal after the one-minute watermark."""
    return log_tables.window_metrics(spark, _followed(spark, root, "window-stream", log_tables.window_step))


def stream_window_metrics_live(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute windows as the live stream emits them, those still open at its end included."""
    run = scratch_path(spark, "window-stream")
    messages = P.message_files(spark, table_path(root, "messages"))
    processor.start_window_stream(P.stream_parse(messages), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return processor.finish_windows(spark, f"{run}/out", _readings(Tables(spark, root)))


def stream_count_flush(spark: SparkSession, root: str) -> DataFrame:
    """Early window metrics for every ten readings, remainder included."""
    return W.count_flush(_kept(Tables(spark, root))).select(
        "entity_id", "window_start", "group_index", "reading_count", "avg_heart_rate", "avg_activity",
        "avg_temperature", "total_steps", "avg_data_quality", "anomaly_count")


def stream_count_flush_live(spark: SparkSession, root: str) -> DataFrame:
    """The groups of ten readings as the live stream emits them, with those still open at its end."""
    run = scratch_path(spark, "flush-stream")
    readings = P.stream_parse(P.message_files(spark, table_path(root, "messages")))
    flushes.start_count_flushes(readings, f"{run}/groups", f"{run}/checkpoint").awaitTermination()
    return flushes.all_groups(spark, f"{run}/groups", f"{run}/checkpoint")


def _all_anomalies(readings: DataFrame) -> DataFrame:
    cols = [*MESSAGE_KEY, "entity_id", "sensor_id", "timestamp", "farm_id", "latitude", "longitude",
            "anomaly_type", "metric", "severity"]
    rules = N.rule_anomalies(readings).select(*cols)
    z = N.zscore_anomalies(readings).select(*cols)
    idle = N.inactivity_anomalies(readings).withColumn("metric", F.lit("activity_level")).select(*cols)
    return rules.unionByName(z).unionByName(idle)


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert record per stream anomaly."""
    return A.stream_alerts(_all_anomalies(_readings(Tables(spark, root))))


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings, window metrics and alerts as JSON records keyed by entity.

    Each result is stored as a table; a stream on that table publishes its new rows, so
    the records are complete and stand in the sink once, whenever a publisher is stopped.
    """
    run = scratch_path(spark, "publish")
    results = {A.ENRICHED_TOPIC: _enriched(spark, root), A.WINDOW_TOPIC: stream_window_metrics(spark, root),
               A.ALERT_TOPIC: A.stream_alerts(_all_anomalies(_readings(Tables(spark, root))))}
    publishers = []
    for topic, rows in results.items():
        rows.write.parquet(f"{run}/results/{topic}")
        new_rows = stream_files(spark, f"{run}/results/{topic}", rows.schema)
        publishers.append(A.publish(new_rows, topic, f"{run}/sink", f"{run}/checkpoints"))
    for publisher in publishers:
        publisher.awaitTermination()
    return A.published(spark, f"{run}/sink", list(results))


def stream_telemetry_processor(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the stored message log (all available messages,
    then stop) and return every record it published."""
    run = scratch_path(spark, "live-job")
    messages = P.message_files(spark, table_path(root, "messages"))
    queries = processor.start_live_job(spark, messages, lambda s: read_table(s, root, "entities"),
                                       f"{run}/out", f"{run}/checkpoints", available_now=True)
    for q in queries:
        q.awaitTermination()
    processor.finish_windows(spark, f"{run}/out", processor.parsed(spark, f"{run}/out"))
    return processor.published(spark, f"{run}/out")
