"""Live fence checks on a stream of GPS fixes.

Previous-fix speed and cooldown depend on each animal's ordered track, and
fixes may arrive late or out of order. Each micro-batch therefore:

1. appends its fixes to a fix store partitioned by (date, batch);
2. for every animal in the batch, takes t0 = the earliest new fix time and
   derives its alerts from t0 on anew. Stored fixes are read back only to the
   last restart point of the alert delay before t0, and 24 hours more for the
   speed of the first one;
3. appends these alerts to the alert log, and t0 to the log of withdrawals: what
   earlier batches said about the animal from t0 on no longer holds.

No alert is ever rewritten. ``read_alerts`` puts the two logs together. Work per
batch is bounded by the late window, not by the history, and a replayed batch
rewrites its own folders with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlens import schemas
from herdlens.operators import geo as GO
from herdlens.session import broadcast_if_small, path_exists

LOOKBACK = dt.timedelta(hours=24)

ALERT_COLUMNS = ["violation_id", "entity_id", "fence_id", "violation_type", "timestamp", "severity",
                 "distance_from_boundary", "confidence_score"]
ALERT_SCHEMA = T.StructType([
    T.StructField("violation_id", T.StringType()), T.StructField("entity_id", T.StringType()),
    T.StructField("fence_id", T.StringType()), T.StructField("violation_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("severity", T.StringType()),
    T.StructField("distance_from_boundary", T.DoubleType()), T.StructField("confidence_score", T.DoubleType()),
    T.StructField("batch_id", T.LongType())])
WITHDRAWAL_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("since", T.TimestampType()), T.StructField("batch_id", T.LongType())])
STORE_SCHEMA = T.StructType(list(schemas.FIXES.fields) + [T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def fence_alert_batches(store: str, alerts: str, entities_loader, fences_loader):
    """foreachBatch function maintaining the fix store and the two logs under ``alerts``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("date", F.to_date("timestamp")).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(store)
        withdrawn = f"{alerts}/withdrawals/batch_id={batch_id}"
        batch.groupBy("entity_id").agg(F.min("timestamp").alias("since")).write.mode("overwrite").parquet(withdrawn)
        starts = spark.read.parquet(withdrawn).select("entity_id", F.unix_micros("since").alias("__since"))
        earliest = starts.agg(F.min("__since")).first()[0]
        if earliest is None:
            return

        def read(low: int) -> DataFrame:
            moment = F.timestamp_micros(F.lit(low))
            fixes = _read(spark, store, STORE_SCHEMA).filter((F.col("date") >= F.to_date(moment)) & (F.col("batch_id") <= batch_id))
            return fixes.filter(F.col("timestamp") >= moment).select(*schemas.FIXES.fieldNames()).join(broadcast_if_small(starts), "entity_id")

        kept = GO.cooldown_since(
            read, earliest, lambda part: GO.scored_violations(part, entities_loader(spark), fences_loader(spark), keep=["__since"]), lead=LOOKBACK)
        kept.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{alerts}/log/batch_id={batch_id}")
    return handle


def start_fence_alerts(spark: SparkSession, fixes: DataFrame, entities_loader, fences_loader, store: str,
                       alerts: str, checkpoint: str, available_now: bool = True):
    w = fixes.writeStream.foreachBatch(fence_alert_batches(store, alerts, entities_loader, fences_loader)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that hold now: those that no later batch has withdrawn.

    Of all later withdrawals only the earliest moment counts, so each animal and batch
    needs one row of them.
    """
    later = Window.partitionBy("entity_id").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    cuts = _read(spark, f"{alerts}/withdrawals", WITHDRAWAL_SCHEMA).select("entity_id", "batch_id", F.min("since").over(later).alias("__cut"))
    return _read(spark, f"{alerts}/log", ALERT_SCHEMA).join(cuts, ["entity_id", "batch_id"]) \
        .filter(F.col("__cut").isNull() | (F.col("timestamp") < F.col("__cut"))).select(*ALERT_COLUMNS)
