"""Early window metrics on a live stream: a group leaves as soon as ten readings are there.

Each animal's five-minute window keeps the readings of its open group, nine at most, in
checkpointed state. A timer on event time emits the rest when the watermark passes the
window's end. Readings that arrive in order are grouped exactly as ``windows.count_flush``
groups the stored ones, wherever the micro-batches are cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from herdlens.streaming.anomalies import READING_ORDER
from herdlens.streaming.windows import FLUSH_EVERY, LATENESS_SECONDS, WIDTH, rule_flag, window_aggs

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

WAITING = ("timestamp long, sensor_id string, topic string, kafka_partition int, kafka_offset long, heart_rate double, "
           "activity_level double, temperature double, step_count long, data_quality_score double, has_anomaly boolean")
WAITING_COLUMNS = [field.split()[0] for field in WAITING.split(", ")]
METRICS = ["reading_count", "avg_heart_rate", "avg_activity", "avg_temperature", "total_steps", "avg_data_quality", "anomaly_count"]
GROUPS = ("entity_id string, window_end_ms long, group_index int, reading_count long, avg_heart_rate double, avg_activity double, "
          "avg_temperature double, total_steps long, avg_data_quality double, anomaly_count long")
GROUP_COLUMNS = [field.split()[0] for field in GROUPS.split(", ")]


ORDER = [WAITING_COLUMNS.index(c) for c in READING_ORDER]


def _mean(values: list[float]) -> float | None:
    return math.fsum(values) / len(values) if values else None


def group_metrics(readings: list[tuple]) -> tuple:
    """The window metrics of one group of readings.

    A window holds about ten readings, too few for a data frame to pay off.
    """
    columns = dict(zip(WAITING_COLUMNS, zip(*readings)))
    known = {name: [v for v in columns[name] if v is not None and v == v] for name in WAITING_COLUMNS[5:]}
    return (len(readings), *(_mean(known[c]) or 0.0 for c in ("heart_rate", "activity_level", "temperature")),
            sum(known["step_count"]) if known["step_count"] else None, _mean(known["data_quality_score"]), sum(map(int, known["has_anomaly"])))


class CountFlush(StatefulProcessor):
    """Groups the readings of one animal's window; keeps the open group and the number of finished ones."""

    def __init__(self, every: int = FLUSH_EVERY):
        self.every = every

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", WAITING)
        self.finished = handle.getValueState("finished", "groups int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self._held()
        readings = held + [tuple(row[c] for c in WAITING_COLUMNS) for row in rows]
        readings.sort(key=lambda r: [(r[i] is None, r[i]) for i in ORDER])
        whole = len(readings) // self.every * self.every
        if whole:
            yield from self._groups(key, readings[:whole])
        if whole < len(readings):
            self.waiting.put(readings[whole:])
        elif held:
            self.waiting.clear()
        self.handle.registerTimer(int(key[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = self._held()
        if held:
            yield from self._groups(key, held)
        self.waiting.clear()
        self.finished.clear()

    def _held(self) -> list[tuple]:
        return [tuple(reading) for reading in self.waiting.get()]

    def _groups(self, key, readings: list[tuple]) -> Iterator[Row]:
        first = self.finished.get()[0] if self.finished.exists() else 0
        starts = range(0, len(readings), self.every)
        self.finished.update((first + len(starts),))
        for index, start in enumerate(starts, first):
            yield Row(*GROUP_COLUMNS)(key[0], int(key[1]), index, *group_metrics(readings[start:start + self.every]))


def count_flushes(readings: DataFrame, every: int = FLUSH_EVERY) -> DataFrame:
    """Stream form of ``windows.count_flush``: parsed readings in, finished groups out."""
    flagged = rule_flag(readings).withWatermark("timestamp", f"{LATENESS_SECONDS} seconds")
    # The window carries the watermark, so a reading is late only once its whole window has ended.
    rows = flagged.select("entity_id", F.window("timestamp", WIDTH).alias("window"),
                          F.unix_micros("timestamp").alias("timestamp"), *WAITING_COLUMNS[1:])
    groups = (rows.withColumn("window_end_ms", F.unix_millis("window.end")).groupBy("entity_id", "window_end_ms")
              .transformWithState(CountFlush(every), GROUPS, "append", "eventTime"))
    return groups.select("entity_id", _window_start(), "group_index", *METRICS)


def _window_start():
    return (F.timestamp_millis("window_end_ms") - F.expr(f"INTERVAL {WIDTH}")).alias("window_start")


def start_count_flushes(readings: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store finished groups as they come, one folder for each micro-batch; a repeated one replaces its own."""
    conf = readings.sparkSession.conf
    before = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)  # the store that holds lists and timers; the query remembers it
    try:
        writer = (count_flushes(readings).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{folder}/batch_id={n}")))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        conf.set(STATE_PROVIDER, before)


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Metrics of the groups that a stopped stream still holds, read from its state. The state stays as it is."""
    state = spark.read.format("statestore").option("path", checkpoint)
    waiting = state.option("stateVarName", "waiting").load().select("key.*", "list_element.*")
    finished = state.option("stateVarName", "finished").load().select("key.*", "value.groups")
    return (waiting.groupBy("entity_id", "window_end_ms").agg(*window_aggs()).join(finished, ["entity_id", "window_end_ms"], "left")
            .select("entity_id", _window_start(), F.coalesce("groups", F.lit(0)).alias("group_index"), *METRICS))


def all_groups(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """Everything grouped until the stream stopped, the groups still open included."""
    return spark.read.parquet(folder).drop("batch_id").unionByName(open_groups(spark, checkpoint))
