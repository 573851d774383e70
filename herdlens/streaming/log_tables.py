"""Tables that follow the message log: each stream adds what a micro-batch brings.

Every micro-batch writes to a folder named by its number. One that is repeated after a
stop replaces its own rows, so a restart neither loses nor repeats any. What later batches
need to know (recent values, the newest time seen) is stored the same way, and batch ``n``
reads only what the batches before it wrote. No table is ever read or kept by one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from herdlens.session import path_exists
from herdlens.streaming import anomalies as N
from herdlens.streaming import enrich as E
from herdlens.streaming import parse as P
from herdlens.streaming import windows as W

Step = Callable[[DataFrame, int], None]

PROGRESS = StructType([StructField("newest", LongType()), StructField("late_readings", LongType())])


def follow(stream: DataFrame, step: Step, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``stream``, going on where the checkpoint ends."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def put(rows: DataFrame, table: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch}")


def stored(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of a table, or those that batches before ``before`` wrote; none if nothing was written yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType(schema.fields).add("batch_id", "long")).parquet(table)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def parse_step(folder: str) -> Step:
    """Readings of the messages that parse to ``parsed``, and all others to ``dead_letters``."""
    def step(batch: DataFrame, n: int) -> None:
        checked = P.with_parse(batch).persist()
        try:
            put(P.parsed_readings(checked), f"{folder}/parsed", n)
            put(P.dead_letters(checked), f"{folder}/dead_letters", n)
        finally:
            checked.unpersist()
    return step


def enrich_step(folder: str, entities: Callable[[SparkSession], DataFrame]) -> Step:
    """Readings with animal data to ``enriched``; ``entities`` is read anew for every micro-batch."""
    def step(batch: DataFrame, n: int) -> None:
        put(E.stream_enrich(P.stream_parse(batch), entities(batch.sparkSession)), f"{folder}/enriched", n)
    return step


def outlier_step(folder: str) -> Step:
    """Statistical outliers to ``outliers``. ``recent`` holds the last values of every animal and metric."""
    def step(batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        values = N.metric_values(P.stream_parse(batch))
        recent = f"{folder}/recent"
        if path_exists(spark, f"{recent}/batch_id={n - 1}"):
            known = spark.read.schema(values.schema).parquet(f"{recent}/batch_id={n - 1}")
        else:
            known = spark.createDataFrame([], values.schema)
        put(N.outliers(values, known), f"{folder}/outliers", n)
        newest = Window.partitionBy("entity_id", "metric").orderBy(*[F.col(c).desc() for c in N.READING_ORDER])
        put(known.unionByName(values).withColumn("__age", F.row_number().over(newest)).where(F.col("__age") <= N.HISTORY).drop("__age"),
            recent, n)
    return step


def window_step(folder: str) -> Step:
    """Sums of every animal's windows to ``window_sums``; newest time seen and late readings to ``progress``.

    A reading is late if its window had closed when it arrived, as told by all readings
    before it, in this batch or an earlier one.
    """
    def step(batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        newest = stored(spark, f"{folder}/progress", PROGRESS, before=n).agg(F.max("newest")).first()[0]
        readings = P.parsed_readings(P.with_parse(batch), extra=["kafka_timestamp"])
        tagged = W.rule_flag(W.with_lateness(readings, newest)).persist()
        try:
            put(W.window_sums(tagged.where("not late")), f"{folder}/window_sums", n)
            put(tagged.agg(F.max(F.unix_micros("timestamp")).alias("newest"), F.count_if("late").alias("late_readings")), f"{folder}/progress", n)
        finally:
            tagged.unpersist()
    return step


def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of every window so far; the sums that several batches have for one are added up."""
    return W.merged_windows(spark.read.parquet(f"{folder}/window_sums").drop("batch_id"))


def late_readings(spark: SparkSession, folder: str) -> int:
    return stored(spark, f"{folder}/progress", PROGRESS).agg(F.coalesce(F.sum("late_readings"), F.lit(0))).first()[0]
