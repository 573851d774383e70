"""Geofencing and movement jobs over the fixes, fences and entity tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.operators import geo as GO
from herdlens.operators.quality import validate_fences as validate_fences_op
from herdlens.operators.tables import store_partitioned
from herdlens.session import scratch_path
from herdlens.sources.tables import Tables, read_table, table_path
from herdlens.streaming import fences as SF

AS_OF = dt.datetime(2024, 4, 1)


def validate_fences(spark: SparkSession, root: str) -> DataFrame:
    """Validity and broken rules of every fence definition."""
    return validate_fences_op(Tables(spark, root).fences)


def locate_in_fences(spark: SparkSession, root: str) -> DataFrame:
    """Every fix against its farm's active fences: inside and signed distance."""
    t = Tables(spark, root)
    return GO.locate_in_fences(t.fixes, t.entities, t.fences).select(
        "entity_id", "timestamp", "latitude", "longitude", "fence_id", "inside", "distance_m")


def nearest_fence(spark: SparkSession, root: str) -> DataFrame:
    """The closest active fence of its farm for every fix."""
    t = Tables(spark, root)
    return GO.nearest_fence(t.fixes, t.entities, t.fences)


def within_fence_buffer(spark: SparkSession, root: str) -> DataFrame:
    """Fixes inside any active fence grown by fifty metres, across all farms."""
    t = Tables(spark, root)
    return GO.within_fence_buffer(t.fixes, t.fences, 50.0)


def fence_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box, centroid, UTM zone and area of every valid fence."""
    return GO.fence_geometry(Tables(spark, root).fences)


def _violations(t: Tables) -> DataFrame:
    return GO.scored_violations(t.fixes, t.entities, t.fences)


def fence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every fix against its farm's active fences."""
    return _violations(Tables(spark, root)).select(*GO.VIOLATION_COLUMNS)


def violation_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Confidence of every violation from accuracy, speed and distance."""
    return _violations(Tables(spark, root)).select(
        "violation_id", "entity_id", "fence_id", "timestamp", "violation_type", "confidence_score")


def kept_violations(t: Tables) -> DataFrame:
    return GO.alert_cooldown(_violations(t), fixes=t.fixes)


def alert_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """Violations left after each fence's alert delay."""
    return kept_violations(Tables(spark, root)).select(*GO.VIOLATION_COLUMNS)


def _last_day(t: Tables, as_of: dt.datetime) -> DataFrame:
    return GO.recent_cooldown(t.fixes, t.entities, t.fences, as_of - dt.timedelta(days=1), as_of)


def fence_status(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per active fence: violations and animals of the last day."""
    t = Tables(spark, root)
    return GO.fence_status(t.fences, _last_day(t, as_of), as_of)


def animal_status(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per animal: last fix, recent activity and position against its farm's fences."""
    t = Tables(spark, root)
    return GO.animal_status(t.fixes, t.entities, t.fences, _last_day(t, as_of), as_of)


def movement_summary(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per animal movement over the last day."""
    return GO.movement_summary(Tables(spark, root).fixes, as_of)


def track_segments(spark: SparkSession, root: str) -> DataFrame:
    """Distance, bearing, time and speed between consecutive fixes."""
    return GO.track_segments(Tables(spark, root).fixes)


def fence_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """The fence monitor's stored violations: every violation of every fix,
    graded, with confidence, after the per-fence alert delay."""
    kept = kept_violations(Tables(spark, root)).select(*GO.VIOLATION_COLUMNS, "confidence_score")
    by_day = store_partitioned(kept.withColumn("date", F.to_date("timestamp")), scratch_path(spark, "violations"), ["date"], ["fence_id", "timestamp"])
    return by_day.drop("date")


def stream_fence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the live fence monitor over the stored fixes as a stream and return
    the alerts it keeps (violations with confidence after each fence's delay)."""
    run = scratch_path(spark, "fence-stream")
    path = table_path(root, "fixes")
    head, _, name = path.rpartition("/")
    fixes = spark.readStream.schema(read_table(spark, root, "fixes").schema).parquet(f"{head}/[{name[0]}]{name[1:]}")
    q = SF.start_fence_alerts(spark, fixes, lambda s: read_table(s, root, "entities"),
                              lambda s: read_table(s, root, "fences"), f"{run}/fixes", f"{run}/alerts",
                              f"{run}/checkpoint")
    q.awaitTermination()
    return SF.read_alerts(spark, f"{run}/alerts")


def violation_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long and how far each animal strayed, one row per run of violations."""
    t = Tables(spark, root)
    return GO.violation_episodes(t.fixes, t.entities, t.fences)
