"""Staging views, range scans, reading features and paged lookups.

Every function is lazy: it declares filters and projections and lets Catalyst
push them to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.functions.fields import (
    as_double, band, parse_doc, point_lat, point_lon, with_metadata, with_metrics,
)
from herdlens.session import broadcast_if_small, utc

STAGED_METRICS = ["heart_rate", "activity_level", "rumination_time", "step_count", "lying_time",
                  "eating_time", "humidity", "air_pressure"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return utc(value) if isinstance(value, dt.datetime) else F.lit(str(value)).cast("timestamp")


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def stage_telemetry(telemetry: DataFrame, start: str | dt.date = "2024-01-01",
                    min_quality: float = 0.8) -> DataFrame:
    """Recent good-quality readings with coordinates, metric fields and time buckets.

    Rows at or after ``start`` with ``data_quality_score >= min_quality`` (NULL fails).
    ``day_of_week`` counts from Sunday = 0.
    """
    t = telemetry.filter((F.col("timestamp") >= _ts(start)) &
                         (F.col("data_quality_score") >= F.lit(min_quality)))
    doc = parse_doc("metrics", STAGED_METRICS + ["firmware_version"])
    t = t.withColumn("__m", doc)
    return t.select(
        "timestamp", "sensor_id", "entity_id",
        point_lon("location").alias("longitude"),
        point_lat("location").alias("latitude"),
        *[as_double(F.col("__m")[k]).alias(k) for k in STAGED_METRICS[:6]],
        "temperature",
        as_double(F.col("__m")["humidity"]).alias("humidity"),
        as_double(F.col("__m")["air_pressure"]).alias("air_pressure"),
        "battery_level", "signal_strength",
        F.col("__m")["firmware_version"].alias("firmware_version"),
        "data_quality_score", "is_anomaly",
        F.hour("timestamp").alias("hour_of_day"),
        (F.dayofweek("timestamp") - 1).alias("day_of_week"),
        F.date_trunc("hour", "timestamp").alias("hour_bucket"),
        F.date_trunc("day", "timestamp").alias("date_bucket"),
        F.col("metrics").alias("raw_metrics"),
        "processing_flags",
    )


def stage_entities(entities: DataFrame, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Active entities with livestock or aquaculture attributes from their metadata.

    Fields that do not belong to the row's ``entity_type`` (compared exactly) are NULL.
    """
    e = with_metadata(entities.filter(F.col("is_active")))
    live = F.col("entity_type") == "livestock"
    aqua = F.col("entity_type") == "aquaculture"

    def only(cond, name):
        return F.when(cond, F.col(name)).alias(name)

    return e.select(
        "id", "external_id", "entity_type", "entity_subtype", "name", "farm_id",
        only(live, "species"), only(live, "breed"), only(live, "gender"),
        only(live, "age_months"), only(live, "weight_kg"), only(live, "health_status"),
        only(live, "birth_date"),
        F.when(live, F.datediff(_date(as_of), F.col("birth_date"))).alias("age_days"),
        only(aqua, "tank_id"), only(aqua, "water_type"), only(aqua, "stocking_density"),
        "location", "created_at", "updated_at",
    )


def livestock(entities: DataFrame, active_only: bool = False) -> DataFrame:
    """Entities whose ``entity_type`` is exactly 'livestock'."""
    e = entities.filter(F.col("entity_type") == "livestock")
    if active_only:
        e = e.filter(F.col("is_active"))
    return e


def join_entities(readings: DataFrame, entities: DataFrame, entity_type: str | None = "livestock",
                  columns: list[str] | None = None, active_only: bool = False) -> DataFrame:
    """Inner equi-join of readings to their entity (optionally of one type).

    The dimension is projected to the needed columns first, and broadcast only
    when its estimated size is proven small.
    """
    dim = entities
    if entity_type is not None:
        dim = dim.filter(F.col("entity_type") == entity_type)
    if active_only:
        dim = dim.filter(F.col("is_active"))
    cols = columns or []
    dim = dim.select(F.col("id").alias("__eid"), *cols)
    joined = readings.join(broadcast_if_small(dim), readings["entity_id"] == F.col("__eid"), "inner")
    return joined.drop("__eid")


def scan_date_range(telemetry: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Telemetry with ``start <= timestamp < end + 1 day`` (UTC dates, end inclusive),
    plus ``date``, ``hour`` and ``day_of_week`` (Sunday = 1)."""
    lo = _date(start).cast("timestamp")
    hi = F.date_add(_date(end), 1).cast("timestamp")
    t = telemetry.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    return t.select(
        *telemetry.columns,
        F.to_date("timestamp").alias("date"),
        F.hour("timestamp").alias("hour"),
        F.dayofweek("timestamp").alias("day_of_week"),
    )


# The constant the cyclic encodings use (not math.pi).
CYCLE_PI = 3.14159


def calendar_features(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cyclic hour and weekday encodings (Sunday = 1) and 0/1 weekend and night flags."""
    hour = F.hour("timestamp")
    dow = F.dayofweek("timestamp")
    two_pi = 2 * CYCLE_PI
    keep = keep if keep is not None else ["timestamp", "sensor_id", "entity_id"]
    return readings.select(
        *keep,
        F.sin(F.lit(two_pi) * hour / 24).alias("hour_sin"),
        F.cos(F.lit(two_pi) * hour / 24).alias("hour_cos"),
        F.sin(F.lit(two_pi) * dow / 7).alias("dow_sin"),
        F.cos(F.lit(two_pi) * dow / 7).alias("dow_cos"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.when((hour >= 22) | (hour <= 6), 1).otherwise(0).alias("is_night"),
    )


def category_columns(age: Column, weight: Column, signal: Column, battery: Column) -> list[Column]:
    """Age, weight, signal and battery bands; NULL takes the last label."""
    return [
        band(age, [(age < 6, "young"), (age < 24, "adult")], "mature").alias("age_group"),
        band(weight, [(weight < 200, "light"), (weight < 500, "medium")], "heavy").alias("weight_category"),
        band(signal, [(signal > -70, "excellent"), (signal > -85, "good"), (signal > -100, "fair")],
             "poor").alias("signal_quality"),
        band(battery, [(battery > 80, "high"), (battery > 50, "medium"), (battery > 20, "low")],
             "critical").alias("battery_status"),
    ]


def category_features(telemetry: DataFrame, entities: DataFrame) -> DataFrame:
    """Band each reading by its animal's age and weight and its device's signal and battery."""
    dim = with_metadata(entities.select("id", "entity_metadata")).select("id", "age_months", "weight_kg")
    j = join_entities(telemetry, dim, entity_type=None, columns=["age_months", "weight_kg"])
    return j.select("timestamp", "sensor_id", "entity_id",
                    *category_columns(F.col("age_months"), F.col("weight_kg"),
                                      F.col("signal_strength"), F.col("battery_level")))


def list_entities(entities: DataFrame, farm: str, species: str | None = None,
                  health_status: str | None = None, active: bool | None = True,
                  ids: list[str] | None = None, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of a farm's livestock ordered by id, with optional filters."""
    e = with_metadata(entities.filter((F.col("farm_id") == farm) & (F.col("entity_type") == "livestock")))
    if species is not None:
        e = e.filter(F.col("species") == species)
    if health_status is not None:
        e = e.filter(F.col("health_status") == health_status)
    if active is not None:
        e = e.filter(F.col("is_active") == F.lit(active))
    if ids is not None:
        e = e.filter(F.col("id").isin(ids))
    # A global sort with offset and limit keeps only the page; the rank window
    # then runs over at most ``limit`` rows.
    page = e.orderBy("id").offset(offset).limit(limit)
    w = Window.orderBy("id")
    return page.select(F.row_number().over(w).cast("int").alias("rank"), "id", "external_id", "name",
                       "health_status")


def latest_readings(telemetry: DataFrame, entity_ids: DataFrame, start, end, k: int = 1000) -> DataFrame:
    """The newest ``k`` readings of each chosen entity within ``[start, end]``.

    ``entity_ids`` is a one-column DataFrame of ids (a semi join, so it may be large).
    The per-entity top-k is a window group limit: each partition keeps at most k
    rows per key before and after the shuffle.
    """
    t = telemetry.filter((F.col("timestamp") >= _ts(start)) & (F.col("timestamp") <= _ts(end)))
    ids = entity_ids.select(F.col(entity_ids.columns[0]).alias("entity_id")).distinct()
    t = t.join(broadcast_if_small(ids), "entity_id", "left_semi")
    w = Window.partitionBy("entity_id").orderBy(
        F.col("timestamp").desc(), F.col("sensor_id").asc_nulls_last(),
        F.col("metrics").asc_nulls_last(), F.col("processing_flags").asc_nulls_last(),
        # Rows equal on the keys above are ranked by their remaining values, so ranks are deterministic.
        F.col("temperature").asc_nulls_last(), F.col("data_quality_score").asc_nulls_last())
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("entity_id", F.col("rank").cast("int"), "timestamp", "sensor_id", "metrics",
                    "temperature", "data_quality_score"))


def latest_alerts(alerts: DataFrame, entities: DataFrame, farm: str, severity: str | None = None,
                  status: str | None = "open", k: int = 100) -> DataFrame:
    """The newest ``k`` alerts of one farm (newest first, ties by id)."""
    farm_ids = entities.filter(F.col("farm_id") == farm).select(F.col("id").alias("entity_id"))
    a = alerts.join(broadcast_if_small(farm_ids), "entity_id", "left_semi")
    if status is not None:
        a = a.filter(F.col("status") == status)
    if severity is not None:
        a = a.filter(F.col("severity") == severity)
    top = a.orderBy(F.col("alert_timestamp").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("alert_timestamp").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "entity_id",
                      "alert_timestamp", "alert_type", "severity", "title")


def metric_readings(telemetry: DataFrame, keys: list[str]) -> DataFrame:
    """Telemetry with the given metric keys as double columns."""
    return with_metrics(telemetry, keys)
