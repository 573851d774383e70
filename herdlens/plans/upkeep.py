"""Table upkeep jobs: ingest, incremental sync, key-checked inserts, patches,
compaction, retention, partition statistics and exports.

Jobs that change stored tables work on a day-partitioned copy of telemetry
that the job itself writes under the checkpoint root, so the source tables
are never modified.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from herdlens.functions.fields import as_double, json_kind, parse_doc
from herdlens.operators import tables as U
from herdlens.operators.ingest import ACCEPTED, append_payloads, stored_payloads
from herdlens.session import scratch_path, utc
from herdlens.sources.tables import Tables

AS_OF = dt.datetime(2024, 4, 1)
REGISTRY_OPENED = dt.datetime(2023, 9, 1)
FIELDS_ADDED = dt.datetime(2024, 3, 18)

log = logging.getLogger(__name__)


def day_partitioned_copy(spark: SparkSession, telemetry: DataFrame, name: str) -> str:
    """Write telemetry partitioned by its UTC date to a new folder; returns the path."""
    path = scratch_path(spark, name)
    U.write_partitioned(telemetry.withColumn("date", F.to_date("timestamp")), path, ["date"], ["entity_id", "timestamp"])
    return path


def telemetry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry rows appended from device messages of registered devices; the others are kept as rejects."""
    t = Tables(spark, root)
    table = scratch_path(spark, "ingested")
    log.info("device messages: %s", append_payloads(t.messages, t.sensors, table))
    return stored_payloads(spark, table, ACCEPTED)


def warehouse_sync(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """First incremental sync into an empty warehouse table: the rows appended."""
    t = Tables(spark, root)
    target = scratch_path(spark, "warehouse")
    log.info("rows appended to the warehouse table: %s", U.run_sync(spark, t.telemetry, t.entities, target, as_of))
    return U.read_evolving(spark, target).drop("date")


def insert_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Animals and collars registered into an empty registry, with reject reasons."""
    t = Tables(spark, root)
    return U.register(scratch_path(spark, "registry"), t.entities.where("entity_type = 'livestock'"),
                      t.sensors.where("sensor_type_id = 1"))


def extend_registry(spark: SparkSession, root: str, opened: dt.datetime = REGISTRY_OPENED) -> DataFrame:
    """Later animals and collars registered where those from before ``opened`` are known already."""
    t = Tables(spark, root)
    animals = t.entities.where("entity_type = 'livestock'")
    collars = t.sensors.where("sensor_type_id = 1")
    registry = scratch_path(spark, "registry")
    animals.where(F.col("created_at") < utc(opened)).write.parquet(f"{registry}/animals")
    known = spark.read.schema(animals.schema).parquet(f"{registry}/animals").select(F.col("id").alias("entity_id"))
    collars.where("is_active").join(known, "entity_id", "left_semi").select(collars.columns).write.parquet(f"{registry}/collars")
    fitted = spark.read.schema(collars.schema).parquet(f"{registry}/collars").select("id")
    return U.register(registry, animals.where(F.coalesce(F.col("created_at") >= utc(opened), F.lit(True))),
                      collars.join(fitted, "id", "left_anti").select(collars.columns))


def append_evolving(spark: SparkSession, root: str, since: dt.datetime = FIELDS_ADDED) -> DataFrame:
    """The warehouse table after readings with two new fields were appended to it.

    Rows stored before ``since`` have no humidity and no firmware version.
    """
    telemetry = Tables(spark, root).telemetry
    old = ["timestamp", "sensor_id", "entity_id", "temperature", "data_quality_score"]
    fields = parse_doc("metrics", ["humidity", "firmware_version"])
    firmware = F.when(json_kind(F.col("metrics"), "firmware_version") == "STRING", fields["firmware_version"])
    table = scratch_path(spark, "evolving")
    telemetry.where(F.col("timestamp") < utc(since)).select(old).write.parquet(table)
    batch = telemetry.where(F.col("timestamp") >= utc(since)).select(
        *old, as_double(fields["humidity"]).alias("humidity"), firmware.alias("firmware_version"))
    U.append_evolving(batch, table)
    stored = U.read_evolving(spark, table).select(batch.columns)
    log.info("appended %s readings with new fields", stored.where(F.col("timestamp") >= utc(since)).count())
    return stored


def patch_entities(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Animals with an open critical alert moved to monitoring."""
    t = Tables(spark, root)
    patches = t.health_alerts.filter((F.col("severity") == "critical") & (F.col("status") == "open")) \
        .select(F.col("entity_id").alias("id")).distinct() \
        .select("id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("description"),
                F.lit(None).cast("double").alias("weight_kg"), F.lit("monitoring").alias("health_status"),
                F.lit(None).cast("boolean").alias("is_active"))
    # The whole table is written back, as a new version of it.
    target = scratch_path(spark, "entities-patched")
    U.patch_entities(t.entities, patches, as_of).drop("patched").write.parquet(target)
    stored = U.patchable_fields(spark.read.schema(t.entities.schema).parquet(target))
    moved = patches.select("id", F.lit(True).alias("patched"))
    return stored.join(moved, "id", "left").withColumn("patched", F.coalesce("patched", F.lit(False)))


def compact_partitions(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Compact the day partitions older than seven days of a day-partitioned telemetry copy."""
    path = day_partitioned_copy(spark, Tables(spark, root).telemetry, "telemetry-by-day")
    counts = U.compact_partitions(spark, path, as_of, 7, staging=scratch_path(spark, "compact-staging"))
    return counts


def apply_retention(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows kept and dropped when telemetry older than 90 days is removed from a day-partitioned table."""
    telemetry = Tables(spark, root).telemetry
    path = day_partitioned_copy(spark, telemetry, "telemetry-by-day")
    table = f"telemetry_by_day_{path.rpartition('-')[2]}"
    U.register_table(spark, path, table, StructType([*telemetry.schema, StructField("date", DateType())]), ["date"])
    counts = U.retain_partitions(spark, table, as_of, scratch_path(spark, "cut-day"))
    return spark.createDataFrame([counts], "kept_rows long, dropped_rows long")


def partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day partition: time range, rows, files and bytes, with a total row."""
    path = day_partitioned_copy(spark, Tables(spark, root).telemetry, "telemetry-by-day")
    return U.partition_stats(spark, path)


def export_range(spark: SparkSession, root: str, start=dt.date(2024, 3, 11), end=dt.date(2024, 3, 17),
                 fmt: str = "json") -> DataFrame:
    """Export one week of alerts as JSON lines into a new folder; the record count."""
    n = U.export_range(Tables(spark, root).health_alerts, start, end, fmt, scratch_path(spark, "export"))
    return spark.createDataFrame([(n, fmt)], "record_count bigint, format string")
