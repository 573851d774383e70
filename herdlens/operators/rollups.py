"""Aggregations: daily vitals, time rollups and their refresh, the hourly
weather join, herd overview and event counts.

All are hash aggregates with a partial (map-side) step before the shuffle, so
a hot entity costs one partial row per task rather than one row per reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.functions.fields import with_metadata, with_metrics
from herdlens.operators.staging import join_entities
from herdlens.session import broadcast_if_small, utc

VITAL_KEYS = ["heart_rate", "activity_level", "step_count", "lying_time", "eating_time", "rumination_time"]


def livestock_readings(telemetry: DataFrame, entities: DataFrame, keys: list[str] = VITAL_KEYS,
                       entity_columns: list[str] | None = None, active_only: bool = False) -> DataFrame:
    """Telemetry of livestock entities with metric keys parsed to doubles."""
    t = join_entities(telemetry, entities, "livestock", entity_columns or [], active_only=active_only)
    return with_metrics(t, keys)


def daily_vitals(readings: DataFrame) -> DataFrame:
    """Per entity and UTC date: heart rate, temperature, activity, device state,
    behaviour counters, reading and anomaly counts. Expects parsed metric columns."""
    return (readings.groupBy("entity_id", F.to_date("timestamp").alias("date")).agg(
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.min("heart_rate").alias("min_heart_rate"),
        F.max("heart_rate").alias("max_heart_rate"),
        F.stddev_samp("heart_rate").alias("std_heart_rate"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("activity_level").alias("avg_activity"),
        F.avg("data_quality_score").alias("avg_quality"),
        F.avg("signal_strength").alias("avg_signal"),
        F.avg("battery_level").alias("avg_battery"),
        F.min("battery_level").alias("min_battery"),
        F.sum("step_count").alias("total_steps"),
        F.sum("lying_time").alias("total_lying_time"),
        F.sum("eating_time").alias("total_eating_time"),
        F.sum("rumination_time").alias("total_rumination"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    ))


def bucket(time_col: str | Column, width: str) -> Column:
    """Start of the UTC bucket: 'hour', 'day', 'week', ... or an interval like '15 minutes'."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    if width in ("second", "minute", "hour", "day", "week", "month", "quarter", "year"):
        return F.date_trunc(width, c)
    return F.window(c, width).start


def time_rollup(df: DataFrame, width: str, keys: list[str], aggs: list[Column],
                time_col: str = "timestamp") -> DataFrame:
    """General rollup: one row per (keys, bucket) with caller-given aggregates."""
    return df.groupBy(*keys, bucket(time_col, width).alias("bucket")).agg(*aggs)


def hourly_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("battery_level").alias("avg_battery"),
        F.avg("data_quality_score").alias("avg_quality"),
    ]


def daily_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("battery_level").alias("avg_battery"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    ]


def rollup_hourly(readings: DataFrame) -> DataFrame:
    """Per entity and UTC hour: count, temperature mean/min/max, mean battery and quality."""
    return time_rollup(readings, "hour", ["entity_id"], hourly_aggs())


def rollup_daily(readings: DataFrame) -> DataFrame:
    """Per entity and UTC day: count, temperature mean/min/max, mean battery, anomalies."""
    return time_rollup(readings, "day", ["entity_id"], daily_aggs())


def widen_to_hours(since: dt.datetime, until: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Widen ``[since, until)`` outward to whole hours."""
    lo = since.replace(minute=0, second=0, microsecond=0)
    hi = until.replace(minute=0, second=0, microsecond=0)
    if hi < until:
        hi += dt.timedelta(hours=1)
    return lo, hi


def refresh_rollup(stored: DataFrame, readings: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The hourly rollup after recomputing every bucket the range touches.

    Buckets inside the widened range come from ``readings``; the others keep
    their stored values. Only the range's rows are read and aggregated.
    """
    lo, hi = widen_to_hours(since, until)
    lo_c, hi_c = utc(lo), utc(hi)
    fresh = rollup_hourly(readings.filter((F.col("timestamp") >= lo_c) & (F.col("timestamp") < hi_c)))
    kept = stored.filter(~((F.col("bucket") >= lo_c) & (F.col("bucket") < hi_c)))
    return kept.unionByName(fresh.select(*stored.columns))


def join_hourly_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly herd activity joined to hourly weather on (farm_id, date, hour).

    ``readings``: livestock readings with ``farm_id`` and parsed activity and heart rate.
    Both sides are aggregated before the join, so the join sees one row per farm hour.
    """
    keys = [F.col("farm_id"), F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")]
    herd = readings.groupBy(*keys).agg(
        F.avg("activity_level").alias("avg_activity"),
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.avg("temperature").alias("avg_body_temperature"),
        F.count(F.lit(1)).alias("active_animals"),
    )
    wx = weather.groupBy(*keys).agg(
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.avg("humidity_percent").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed"),
        F.sum("precipitation_mm").alias("total_precipitation"),
    )
    return herd.join(wx, ["farm_id", "date", "hour"], "inner")


def herd_summary(entities: DataFrame, sensors: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Active animals per farm and species, herd totals, and the mean latest
    quality per sensor type, in one long table tagged by ``level``."""
    animals = with_metadata(entities.filter(F.col("is_active") & (F.col("entity_type") == "livestock"))
                            .select("id", "farm_id", "entity_metadata")).select("id", "farm_id", "species")
    by_species = animals.groupBy("farm_id", "species").agg(F.count(F.lit(1)).alias("animal_count")) \
        .select(F.lit("farm_species").alias("level"), "farm_id", "species",
                F.lit(None).cast("bigint").alias("sensor_type_id"), "animal_count",
                F.lit(None).cast("bigint").alias("farm_count"),
                F.lit(None).cast("bigint").alias("species_count"),
                F.lit(None).cast("double").alias("avg_latest_quality"))
    totals = animals.agg(F.count(F.lit(1)).alias("animal_count"),
                         F.count_distinct("farm_id").alias("farm_count"),
                         F.count_distinct("species").alias("species_count")) \
        .select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("farm_id"),
                F.lit(None).cast("string").alias("species"),
                F.lit(None).cast("bigint").alias("sensor_type_id"), "animal_count", "farm_count",
                "species_count", F.lit(None).cast("double").alias("avg_latest_quality"))
    sens = sensors.select(F.col("id").alias("sensor_id"), "sensor_type_id")
    t = telemetry.filter(F.col("data_quality_score").isNotNull()) \
        .select("entity_id", "sensor_id", "timestamp", "data_quality_score") \
        .join(broadcast_if_small(sens), "sensor_id", "inner")
    latest = t.groupBy("entity_id", "sensor_type_id").agg(
        F.max_by("data_quality_score", F.struct("timestamp", "data_quality_score")).alias("q"))
    by_type = latest.groupBy("sensor_type_id").agg(F.avg("q").alias("avg_latest_quality")) \
        .select(F.lit("sensor_type").alias("level"), F.lit(None).cast("string").alias("farm_id"),
                F.lit(None).cast("string").alias("species"), F.col("sensor_type_id").cast("bigint"),
                F.lit(None).cast("bigint").alias("animal_count"),
                F.lit(None).cast("bigint").alias("farm_count"),
                F.lit(None).cast("bigint").alias("species_count"), "avg_latest_quality")
    return by_species.unionByName(totals).unionByName(by_type)


def event_counts(telemetry: DataFrame, sensors: DataFrame, alerts: DataFrame) -> DataFrame:
    """Readings by (entity, sensor type) and alerts by (severity, type), each with
    a total row, computed with grouping sets in one pass per source."""
    sens = sensors.select(F.col("id").alias("sensor_id"), "sensor_type_id")
    r = telemetry.select("entity_id", "sensor_id").join(broadcast_if_small(sens), "sensor_id", "inner") \
        .select(F.col("entity_id").alias("g1"), F.col("sensor_type_id").cast("string").alias("g2"))
    a = alerts.select(F.col("severity").alias("g1"), F.col("alert_type").alias("g2"))

    def counted(df, source):
        g = df.groupingSets([["g1", "g2"], []], "g1", "g2").agg(
            F.count(F.lit(1)).alias("event_count"), F.grouping_id().alias("gid"))
        return g.select(F.lit(source).alias("source"), F.col("g1").alias("group_1"),
                        F.col("g2").alias("group_2"), (F.col("gid") > 0).alias("is_total"),
                        "event_count")

    return counted(r, "readings").unionByName(counted(a, "alerts"))
