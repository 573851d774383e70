"""Behaviour analytics: hourly activity, daily behaviour and its score.

Two stacked aggregations: readings -> (entity, date, hour) -> (entity, date).
Both have partial aggregates, so busy animals never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.functions.fields import dec

FEEDING_ABOVE = 7
RESTING_BELOW = 2


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Per (entity_id, farm_id, date, hour): mean activity and heart rate, steps,
    count; feeding when mean activity > 7, resting when < 2."""
    keys = ["entity_id", "farm_id"] if "farm_id" in readings.columns else ["entity_id"]
    g = readings.groupBy(*keys, F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).agg(
        F.avg("activity_level").alias("avg_activity"),
        F.avg("heart_rate").alias("avg_heart_rate") if "heart_rate" in readings.columns else F.lit(None).alias("avg_heart_rate"),
        F.sum("step_count").alias("total_steps"),
        F.count(F.lit(1)).alias("reading_count"),
        # Exact, so that a mean right on a cut-off never falls past it.
        F.avg(F.col("activity_level").try_cast("decimal(28,6)")).alias("__exact"),
    )
    return g.withColumn("is_feeding", F.col("__exact") > FEEDING_ABOVE) \
        .withColumn("is_resting", F.col("__exact") < RESTING_BELOW).drop("__exact")


def daily_behavior(hourly: DataFrame) -> DataFrame:
    """Per (entity_id, date) over hours with a mean activity: feeding and resting
    hours, peak and minimum hourly activity, steps, mean hourly heart rate, the
    sample deviation of hourly activity, and the hourly activity ordered by hour."""
    keys = ["entity_id", "farm_id"] if "farm_id" in hourly.columns else ["entity_id"]
    h = hourly.filter(F.col("avg_activity").isNotNull())
    return h.groupBy(*keys, "date").agg(
        F.count_if("is_feeding").alias("feeding_hours"),
        F.count_if("is_resting").alias("resting_hours"),
        F.max("avg_activity").alias("peak_activity"),
        F.min("avg_activity").alias("min_activity"),
        F.sum("total_steps").cast("bigint").alias("total_steps"),
        F.avg("avg_heart_rate").alias("avg_heart_rate"),
        F.stddev_samp("avg_activity").alias("activity_stddev"),
        F.transform(F.sort_array(F.collect_list(F.struct("hour", "avg_activity"))),
                    lambda x: x["avg_activity"]).alias("hourly_activity"),
    )


def behavior_score(daily: DataFrame) -> DataFrame:
    """Regularity (.4), movement (.3) and rest (.3) scores, status and anomaly flag."""
    sd, steps, rest = F.col("activity_stddev"), F.col("total_steps"), F.col("resting_hours")
    regularity = F.when(sd < 2, dec(1)).when(sd < 3, dec(.8)).otherwise(dec(.6))
    movement = (F.when(steps >= 5000, dec(1)).when(steps >= 3000, dec(.8)).when(steps >= 1000, dec(.6))
                .otherwise(dec(.3)))
    rest_s = (F.when((rest >= 6) & (rest <= 10), dec(1)).when((rest >= 4) & (rest <= 12), dec(.8))
              .otherwise(dec(.5)))
    score = dec(.4) * regularity + dec(.3) * movement + dec(.3) * rest_s
    status = (F.when(score >= .8, "normal").when(score >= .6, "minor_concern")
              .when(score >= .4, "moderate_concern").otherwise("significant_concern"))
    anomaly = (score < .4) | F.coalesce(steps < 500, F.lit(False)) | F.coalesce(F.col("peak_activity") < 1, F.lit(False))
    return daily.withColumn("behavior_score", score.cast("double")) \
        .withColumn("behavior_status", status).withColumn("is_anomaly", anomaly)
