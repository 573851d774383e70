"""Weather impact: hourly heat and cold stress, comfort, activity responses,
and the daily farm environment report with one piece of advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.functions.fields import dec


def stress_columns(t, humidity, wind):
    """Heat stress, cold stress and comfort index of one hour; NULL inputs give 0 stress."""
    heat = F.coalesce(F.when(t > 25, (t - 25) * humidity / 100).otherwise(F.when(t.isNotNull(), F.lit(0.0))), F.lit(0.0))
    cold = F.coalesce(F.when(t < 5, (5 - t) * wind / 10).otherwise(F.when(t.isNotNull(), F.lit(0.0))), F.lit(0.0))
    comfort = (F.when((t >= 15) & (t <= 25) & (humidity <= 70) & (wind <= 20), F.lit(1.0))
               .when((t >= 10) & (t <= 30) & (humidity <= 80), F.lit(0.8)).otherwise(F.lit(0.5)))
    return heat, cold, comfort


def weather_stress(hourly: DataFrame) -> DataFrame:
    """Per farm hour of the hourly weather join: stress, comfort and responses."""
    t, hum, wind = F.col("avg_temperature"), F.col("avg_humidity"), F.col("avg_wind_speed")
    rain, act = F.col("total_precipitation"), F.col("avg_activity")
    heat, cold, comfort = stress_columns(t, hum, wind)
    temp_resp = (F.when(t > 30, F.when(act < 3, "heat_reduced_activity").otherwise("heat_tolerant"))
                 .when(t < 0, F.when(act < 2, "cold_reduced_activity").otherwise("cold_tolerant"))
                 .otherwise("normal_activity"))
    rain_resp = F.when(rain > 5, F.when(act < 2, "rain_avoidance").otherwise("rain_tolerant")) \
        .otherwise("no_precipitation_impact")
    return hourly.select("farm_id", "date", "hour", heat.alias("heat_stress"), cold.alias("cold_stress"),
                         comfort.alias("comfort"), temp_resp.alias("temperature_response"),
                         rain_resp.alias("precipitation_response"))


def environment_daily(hourly: DataFrame) -> DataFrame:
    """Per farm and date: mean heat, cold, comfort and activity, total rain,
    hourly temperature extremes and advice."""
    t, hum, wind = F.col("avg_temperature"), F.col("avg_humidity"), F.col("avg_wind_speed")
    heat, cold, comfort = stress_columns(t, hum, wind)
    h = hourly.select("farm_id", "date", "avg_activity", "avg_temperature", "total_precipitation",
                      heat.alias("heat"), cold.alias("cold"), comfort.alias("comfort"))
    d = h.groupBy("farm_id", "date").agg(
        F.avg("heat").alias("avg_heat_stress"), F.avg("cold").alias("avg_cold_stress"),
        F.avg(F.col("comfort").cast("decimal(6,4)")).alias("avg_comfort"), F.avg("avg_activity").alias("avg_activity"),
        F.sum("total_precipitation").alias("total_precipitation"),
        F.max("avg_temperature").alias("max_temperature"), F.min("avg_temperature").alias("min_temperature"))
    advice = (F.when(F.col("avg_heat_stress") > 2, "provide_shade_and_water")
              .when(F.col("avg_cold_stress") > 2, "provide_shelter")
              .when(F.col("total_precipitation") > 20, "ensure_dry_areas")
              .when(F.col("avg_comfort") < dec(.6), "monitor_animal_welfare")
              .otherwise("optimal_conditions"))
    return d.withColumn("advice", advice).withColumn("avg_comfort", F.col("avg_comfort").cast("double"))
