"""Enrichment of parsed readings with animal data, calendar fields and a
quick vital-sign score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.functions.fields import dec, with_metadata
from herdlens.session import broadcast_if_small

# Quick-score ranges: heart rate, activity (0-10), temperature. Any other species uses the default.
QUICK_RANGES = {
    "sheep": ((70, 90), (2, 7), (38.5, 40)),
    "goat": ((70, 95), (3, 8), (38.5, 40)),
}
DEFAULT_QUICK_RANGE = ((60, 80), (3, 8), (38, 39.5))


def entity_lookup(entities: DataFrame) -> DataFrame:
    """Active entities: id, name, species, breed and age in months."""
    e = with_metadata(entities.filter(F.col("is_active")).select("id", "name", "entity_metadata"))
    return e.select(F.col("id").alias("__eid"), F.col("name").alias("entity_name"), "species", "breed", "age_months")


def _factor(v, species, idx):
    expr = None
    for name, ranges in QUICK_RANGES.items():
        lo, hi = ranges[idx]
        inside = F.when((v >= lo) & (v <= hi), dec(1)).otherwise(dec(.7))
        expr = F.when(species == name, inside) if expr is None else expr.when(species == name, inside)
    lo, hi = DEFAULT_QUICK_RANGE[idx]
    return expr.otherwise(F.when((v >= lo) & (v <= hi), dec(1)).otherwise(dec(.7)))


def quick_health_score(heart, activity, temperature, species) -> F.Column:
    """.4 heart + .3 activity + .3 temperature, 1 in range else .7, to 3 places;
    NULL unless all three vitals are present."""
    s = dec(.4) * _factor(heart, species, 0) + dec(.3) * _factor(activity, species, 1) + \
        dec(.3) * _factor(temperature, species, 2)
    present = heart.isNotNull() & activity.isNotNull() & temperature.isNotNull()
    return F.when(present, F.round(s, 3).cast("double"))


def stream_enrich(readings: DataFrame, entities: DataFrame) -> DataFrame:
    """Left lookup of the animal, calendar fields (weekday Monday = 0) and the quick score.

    On a stream this is a stream-static join; the live job re-reads the
    entity table in each micro-batch so the lookup stays fresh.
    """
    j = readings.join(broadcast_if_small(entity_lookup(entities)), F.col("entity_id") == F.col("__eid"), "left")
    wd = F.weekday("timestamp")
    return j.select(
        "topic", "kafka_partition", "kafka_offset", "entity_id", "timestamp", "entity_name", "species", "breed",
        "age_months", F.hour("timestamp").alias("hour"), wd.alias("weekday"), (wd >= 5).alias("is_weekend"),
        quick_health_score(F.col("heart_rate"), F.col("activity_level"), F.col("temperature"),
                           F.col("species")).alias("health_score"))
