"""The batch processing jobs: behaviour patterns, weather impact, the
machine-learning feature table, and the run that writes all three outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.functions.fields import with_metadata, with_metrics
from herdlens.operators import behavior as B
from herdlens.operators import features as X
from herdlens.operators import health as H
from herdlens.operators import weather as W
from herdlens.operators.rollups import join_hourly_weather, livestock_readings
from herdlens.operators.staging import join_entities
from herdlens.operators.tables import refresh_statistics, store_partitioned, write_partitioned
from herdlens.plans.health import RANGE_END, RANGE_START, batch_readings
from herdlens.session import scratch_path
from herdlens.sources.tables import Tables

FEATURE_KEYS = ["heart_rate", "activity_level", "step_count", "rumination_time"]


def _range(df: DataFrame, start, end) -> DataFrame:
    lo = F.lit(str(start)).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp")
    return df.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


def behavior_patterns(telemetry: DataFrame, entities: DataFrame) -> DataFrame:
    """Daily behaviour of every livestock animal with its score and status."""
    readings = livestock_readings(telemetry, entities, ["activity_level", "step_count", "heart_rate"], ["farm_id"])
    daily = B.daily_behavior(B.hourly_activity(readings))
    return B.behavior_score(daily)


BEHAVIOR_COLUMNS = ["entity_id", "date", "feeding_hours", "resting_hours", "peak_activity", "min_activity",
                    "total_steps", "activity_stddev", "behavior_score", "behavior_status", "is_anomaly"]


def batch_behavior_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly activity rolled into daily behaviour scores for every animal."""
    t = Tables(spark, root)
    patterns = behavior_patterns(t.telemetry, t.entities).select(*BEHAVIOR_COLUMNS)
    return store_partitioned(patterns, scratch_path(spark, "behaviour"), ["date"], ["entity_id"])


def _hourly_weather(t: Tables) -> DataFrame:
    readings = livestock_readings(t.telemetry, t.entities, ["activity_level", "heart_rate"], ["farm_id"])
    return join_hourly_weather(readings, t.weather)


def weather_stress(spark: SparkSession, root: str) -> DataFrame:
    """Per farm hour: heat and cold stress, comfort and activity responses."""
    return W.weather_stress(_hourly_weather(Tables(spark, root)))


def batch_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per farm and day: stress, comfort, activity, rain and advice."""
    return W.environment_daily(_hourly_weather(Tables(spark, root)))


ANIMAL_COLUMNS = ["farm_id", "species", "breed", "age_months", "weight_kg"]


def feature_readings(telemetry: DataFrame, entities: DataFrame) -> DataFrame:
    """Livestock readings with farm, species, breed, age and weight for the feature table."""
    dim = with_metadata(entities.select("id", "entity_type", "farm_id", "entity_metadata")) \
        .select("id", "entity_type", *ANIMAL_COLUMNS)
    r = join_entities(telemetry, dim, "livestock", ANIMAL_COLUMNS)
    return with_metrics(r, FEATURE_KEYS)


def _sequence_readings(t: Tables) -> DataFrame:
    return livestock_readings(t.telemetry, t.entities, ["heart_rate", "activity_level", "step_count"])


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """12-reading rolling statistics of every livestock reading."""
    return X.rolling_features(_sequence_readings(Tables(spark, root))).select(
        "entity_id", "timestamp", "sensor_id", "hr_mean_12", "hr_std_12", "activity_mean_12",
        "activity_max_12", "temperature_mean_12", "steps_sum_12")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Values 4 readings back, changes, heart-rate z-score and activity ratio."""
    return X.lag_features(_sequence_readings(Tables(spark, root))).select(
        "entity_id", "timestamp", "sensor_id", "hr_lag_4", "activity_lag_4", "temperature_lag_4",
        "hr_change", "activity_change", "temperature_change", "hr_zscore", "activity_ratio")


def ml_features(telemetry: DataFrame, entities: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return X.ml_feature_table(feature_readings(_range(telemetry, start, end), entities))


def batch_ml_features(spark: SparkSession, root: str) -> DataFrame:
    """The 40-column training table for the batch date range, stored by farm and date."""
    t = Tables(spark, root)
    return store_partitioned(ml_features(t.telemetry, t.entities), scratch_path(spark, "ml-features"), ["farm_id", "date"],
                             ["entity_id", "timestamp"])


def batch_outputs(telemetry: DataFrame, entities: DataFrame, start=RANGE_START, end=RANGE_END) -> dict[str, DataFrame]:
    """The three outputs of the batch run over ``[start, end]``."""
    health = H.health_day_trend(H.health_daily_score(batch_readings(telemetry, entities, start, end)))
    behavior = behavior_patterns(_range(telemetry, start, end), entities)
    features = ml_features(telemetry, entities, start, end)
    return {"livestock_health": health, "behavior_patterns": behavior, "ml_features": features}


def run_batch_processing(spark: SparkSession, root: str, out_root: str, start=RANGE_START,
                         end=RANGE_END) -> DataFrame:
    """Write each output partitioned by (farm_id, date), replacing only the
    partitions written, one sorted file per partition; then register it,
    compute its table statistics and take the row count from them, so each
    output is counted once. One summary row per output."""
    t = Tables(spark, root)
    rows = []
    run = uuid.uuid4().hex[:12]
    for name, df in batch_outputs(t.telemetry, t.entities, start, end).items():
        path = f"{out_root.rstrip('/')}/{name}"
        cluster = ["entity_id", "timestamp"] if "timestamp" in df.columns else ["entity_id"]
        write_partitioned(df, path, ["farm_id", "date"], cluster)
        count = refresh_statistics(spark, path, f"{name}_{run}", df.schema, ["farm_id", "date"])
        rows.append((name, count, "success"))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, status string")


def batch_processing_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch jobs for March 2024 into a fresh folder under the
    checkpoint root and report one row per output with its row count."""
    return run_batch_processing(spark, root, scratch_path(spark, "batch-run"))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per animal, farm, date and hour: mean activity and heart rate, steps,
    readings, and the feeding and resting flags behind the behaviour scores."""
    t = Tables(spark, root)
    readings = livestock_readings(t.telemetry, t.entities, ["activity_level", "step_count", "heart_rate"], ["farm_id"])
    return B.hourly_activity(readings)
