"""Views and rollups over the stored tables: staging, range scans, reading
features, rollups and their refresh, herd overview, counts and paged lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.operators import rollups as R
from herdlens.operators import staging as S
from herdlens.operators.quality import arrival_time
from herdlens.operators.tables import refresh_rollup_table
from herdlens.session import scratch_path, utc
from herdlens.sources.tables import Tables

AS_OF = dt.datetime(2024, 4, 1)


def stage_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Staged telemetry: good-quality rows since 2024-01-01 with parsed fields."""
    return S.stage_telemetry(Tables(spark, root).telemetry, "2024-01-01", 0.8)


def stage_entities(spark: SparkSession, root: str) -> DataFrame:
    """Staged active entities with their metadata attributes."""
    return S.stage_entities(Tables(spark, root).entities, AS_OF.date())


def scan_date_range(spark: SparkSession, root: str, start=dt.date(2024, 3, 10), end=dt.date(2024, 3, 16)) -> DataFrame:
    """Telemetry of one week with date, hour and day-of-week columns."""
    return S.scan_date_range(Tables(spark, root).telemetry, start, end)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Cyclic calendar encodings of every reading."""
    return S.calendar_features(Tables(spark, root).telemetry)


def category_features(spark: SparkSession, root: str) -> DataFrame:
    """Age, weight, signal and battery bands of every reading."""
    t = Tables(spark, root)
    return S.category_features(t.telemetry, t.entities)


def rollup_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-entity rollup of all telemetry."""
    return R.rollup_hourly(Tables(spark, root).telemetry)


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-entity rollup of all telemetry."""
    return R.rollup_daily(Tables(spark, root).telemetry)


def refresh_rollup(spark: SparkSession, root: str, known_at: dt.datetime = dt.datetime(2024, 3, 20),
                   since: dt.datetime = dt.datetime(2024, 3, 18),
                   until: dt.datetime = dt.datetime(2024, 3, 20, 12, 30)) -> DataFrame:
    """The hourly rollup as stored at ``known_at``, refreshed over ``[since, until)``
    after the late rows arrived."""
    tel = Tables(spark, root).telemetry
    arrival = arrival_time("processing_flags")
    known = tel.filter(arrival.isNull() | (arrival < utc(known_at)))
    # The stored rollup is written day-partitioned, then refreshed in place:
    # only the day partitions of the widened range are rewritten.
    path = scratch_path(spark, "rollup-hourly")
    stored = R.rollup_hourly(known).withColumn("day", F.to_date("bucket"))
    stored.write.partitionBy("day").parquet(path)
    schema = spark.read.parquet(path).schema
    refresh_rollup_table(spark, path, tel, since, until, R.rollup_hourly, schema)
    return spark.read.schema(schema).parquet(path).drop("day")


def join_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly herd activity joined with hourly farm weather."""
    t = Tables(spark, root)
    readings = R.livestock_readings(t.telemetry, t.entities, ["activity_level", "heart_rate"], ["farm_id"])
    return R.join_hourly_weather(readings, t.weather)


def herd_summary(spark: SparkSession, root: str) -> DataFrame:
    """Herd overview by farm and species, totals, and latest quality per sensor type."""
    t = Tables(spark, root)
    return R.herd_summary(t.entities, t.sensors, t.telemetry)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings by entity and sensor type and alerts by severity and type, with totals."""
    t = Tables(spark, root)
    return R.event_counts(t.telemetry, t.sensors, t.health_alerts)


def _busiest(df: DataFrame, key: str) -> str | None:
    """The value of ``key`` with the most rows, ties to the smallest (one small aggregate)."""
    row = df.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key).asc()).first()
    return None if row is None else row[key]


def list_entities(spark: SparkSession, root: str) -> DataFrame:
    """First page of active cattle of the farm with the most livestock."""
    e = Tables(spark, root).entities
    farm = _busiest(e.filter(F.col("entity_type") == "livestock"), "farm_id")
    return S.list_entities(e, farm, species="cattle", active=True, offset=0, limit=100)


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Newest thousand readings of every livestock animal in March 2024."""
    t = Tables(spark, root)
    ids = t.entities.filter(F.col("entity_type") == "livestock").select("id")
    return S.latest_readings(t.telemetry, ids, dt.datetime(2024, 3, 4),
                             dt.datetime(2024, 3, 31, 23, 59, 59, 999999), k=1000)


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Newest hundred open alerts of the farm with the most alerts."""
    t = Tables(spark, root)
    farms = t.health_alerts.join(t.entities.select(F.col("id").alias("entity_id"), "farm_id"), "entity_id")
    farm = _busiest(farms, "farm_id")
    return S.latest_alerts(t.health_alerts, t.entities, farm, status="open", k=100)


def rollup_15min(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute per-entity rollup (the general time rollup with another width)."""
    return R.time_rollup(Tables(spark, root).telemetry, "15 minutes", ["entity_id"], R.hourly_aggs())
