"""Machine-learning features per reading: rolling statistics over the last 12
readings, values 4 readings back, calendar and category features, and the
40-column training table.

All row-frame windows share one partitioning and ordering, so the whole
table needs a single shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.operators.sequences import context_order, partition_keys, real_rows, with_context
from herdlens.operators.staging import CYCLE_PI, category_columns

ROLL_ROWS = 12
LAG_ROWS = 4

TIE_COLUMNS = ["metrics", "location", "temperature", "battery_level", "signal_strength", "data_quality_score",
               "is_anomaly", "processing_flags"]


def reading_order(df: DataFrame) -> list[Column]:
    """Deterministic order of an entity's readings: time, sensor, then the other
    stored columns (ascending, NULLs first)."""
    return [F.col("timestamp"), F.col("sensor_id"), *[F.col(c) for c in TIE_COLUMNS if c in df.columns]]


def _sequence_windows(readings: DataFrame, rows: int, offset: int, with_lag: bool) -> DataFrame:
    order = reading_order(readings)
    ctx = with_context(readings, ["entity_id"], order, lookback=max(rows - 1, offset))
    w = Window.partitionBy(*partition_keys(["entity_id"])).orderBy(*context_order(order))
    roll = w.rowsBetween(-(rows - 1), 0)
    out = ctx.select(
        "*",
        F.avg("heart_rate").over(roll).alias("hr_mean_12"),
        F.stddev_samp("heart_rate").over(roll).alias("hr_std_12"),
        F.avg("activity_level").over(roll).alias("activity_mean_12"),
        F.max("activity_level").over(roll).alias("activity_max_12"),
        F.avg("temperature").over(roll).alias("temperature_mean_12"),
        F.sum("step_count").over(roll).alias("steps_sum_12"),
        *([F.lag("heart_rate", offset).over(w).alias("hr_lag_4"),
           F.lag("activity_level", offset).over(w).alias("activity_lag_4"),
           F.lag("temperature", offset).over(w).alias("temperature_lag_4")] if with_lag else []),
    )
    return real_rows(out)


def rolling_features(readings: DataFrame, rows: int = ROLL_ROWS) -> DataFrame:
    """Heart rate mean and deviation, activity mean and max, temperature mean and
    steps sum over the entity's current and previous ``rows - 1`` readings.

    Hot entities are split into time chunks that carry the rows before them,
    so no entity has to fit in one task.
    """
    return _sequence_windows(readings, rows, LAG_ROWS, with_lag=False)


def lag_features(readings: DataFrame, rows: int = ROLL_ROWS, offset: int = LAG_ROWS) -> DataFrame:
    """Rolling statistics plus values ``offset`` readings back, changes since, a
    heart-rate z-score and an activity ratio against the rolling means (zero
    divisors give NULL). All windows share one shuffle and sort."""
    out = _sequence_windows(readings, rows, offset, with_lag=True)
    return out.select(
        "*",
        (F.col("heart_rate") - F.col("hr_lag_4")).alias("hr_change"),
        (F.col("activity_level") - F.col("activity_lag_4")).alias("activity_change"),
        (F.col("temperature") - F.col("temperature_lag_4")).alias("temperature_change"),
        F.try_divide(F.col("heart_rate") - F.col("hr_mean_12"), F.coalesce("hr_std_12", F.lit(1.0))).alias("hr_zscore"),
        F.try_divide(F.col("activity_level"), F.coalesce("activity_mean_12", F.lit(1.0))).alias("activity_ratio"),
    )


ML_COLUMNS = [
    "entity_id", "timestamp", "farm_id", "date", "species", "breed",
    "heart_rate", "activity_level", "temperature", "step_count", "rumination_time", "battery_level",
    "signal_strength",
    "hour", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend", "is_night",
    "hr_mean_12", "hr_std_12", "activity_mean_12", "activity_max_12", "temperature_mean_12", "steps_sum_12",
    "hr_lag_4", "activity_lag_4", "temperature_lag_4", "hr_change", "activity_change", "temperature_change",
    "hr_zscore", "activity_ratio",
    "age_group", "weight_category", "signal_quality", "battery_status",
    "data_quality_score", "is_anomaly",
]


def ml_feature_table(readings: DataFrame) -> DataFrame:
    """The 40-column training table, one row per livestock reading.

    ``readings``: livestock telemetry with ``farm_id``, ``species``, ``breed``,
    ``age_months``, ``weight_kg`` and parsed heart_rate, activity_level, step_count and
    rumination_time.
    """
    hour = F.hour("timestamp")
    dow = F.dayofweek("timestamp")
    two_pi = 2 * CYCLE_PI
    base = readings.select(
        "*",
        F.to_date("timestamp").alias("date"), hour.alias("hour"),
        F.sin(F.lit(two_pi) * hour / 24).alias("hour_sin"), F.cos(F.lit(two_pi) * hour / 24).alias("hour_cos"),
        F.sin(F.lit(two_pi) * dow / 7).alias("dow_sin"), F.cos(F.lit(two_pi) * dow / 7).alias("dow_cos"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.when((hour >= 22) | (hour <= 6), 1).otherwise(0).alias("is_night"),
        *category_columns(F.col("age_months"), F.col("weight_kg"), F.col("signal_strength"), F.col("battery_level")),
    )
    return lag_features(base).select(*ML_COLUMNS)
