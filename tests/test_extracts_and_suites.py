"""Extracts, snapshots, quality suites and the known keys of a sync, on small tables written for each test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from herdlens import schemas
from herdlens.operators import quality as Q
from herdlens.operators import tables as U
from herdlens.session import scratch_path
from tests.helpers import entity_rows, table, telemetry_rows

AS_OF = dt.datetime(2024, 4, 1)


def stored(spark, telemetry, entities):
    root = scratch_path(spark, "tables-test")
    telemetry_rows(spark, telemetry).write.parquet(f"{root}/telemetry.parquet")
    entity_rows(spark, entities).write.parquet(f"{root}/entities.parquet")
    return root


def reading(hours_ago, **other):
    base = dict(timestamp=AS_OF - dt.timedelta(hours=hours_ago), sensor_id=f"s{hours_ago}", entity_id="cow", data_quality_score=0.85)
    return base | other


def test_snapshot_holds_the_last_days_and_survives_an_empty_selection(spark):
    mart = spark.createDataFrame([(d, i) for i, d in enumerate([dt.date(2024, 3, 24), dt.date(2024, 3, 25), dt.date(2024, 3, 31)])], "date date, n int")
    path = scratch_path(spark, "snapshot-test")
    assert U.publish_snapshot(mart, path, AS_OF) == 2
    assert U.publish_snapshot(mart, path, AS_OF + dt.timedelta(days=30)) == 0
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [1, 2]


def test_suites_report_each_broken_rule(spark):
    metrics = json.dumps({"heart_rate": 60, "activity_level": 5, "step_count": 100})
    telemetry = [reading(h, entity_id="cow", metrics=metrics, temperature=20.0, battery_level=50.0, signal_strength=-60.0,
                         location="POINT(5 51)", is_anomaly=False) for h in range(1, 4)]
    cow = dict(id="cow", farm_id="FARM_ABC123", entity_type="livestock", entity_metadata="{}", created_at=AS_OF)
    alert = dict(id="a", entity_id="cow", alert_type="t", severity="low", alert_timestamp=AS_OF, resolved_at=AS_OF)

    def run(telemetry, entities, alerts):
        rows = Q.run_quality_suites(telemetry_rows(spark, telemetry), entity_rows(spark, entities), table(spark, schemas.HEALTH_ALERTS, alerts), AS_OF)
        return {r.suite: r for r in rows.collect()}

    clean = run(telemetry, [cow], [alert])
    assert {s: r.rules for s, r in clean.items()} == {"telemetry": 16, "entities": 8, "health_alerts": 7, "overall": 3}
    assert (clean["entities"].success, clean["health_alerts"].success) == (True, True)
    broken = run([*telemetry, reading(4, temperature=51.0, battery_level=-1.0)],
                 [cow, dict(cow, farm_id="farm"), dict(cow, id="old", created_at=AS_OF - dt.timedelta(days=366))],
                 [dict(alert, severity="odd", resolved_at=AS_OF - dt.timedelta(seconds=1))])
    assert broken["entities"].passed == 8 - 3  # pattern of the farm, age, repeated id
    assert broken["health_alerts"].passed == 7 - 2 and broken["health_alerts"].pass_rate == pytest.approx(5 / 7)
    assert broken["telemetry"].passed <= clean["telemetry"].passed - 2
    assert not broken["overall"].success and broken["overall"].advice == "improve_data_quality"


def test_known_keys_are_read_from_the_loaded_days_only(spark):
    entities = entity_rows(spark, [dict(id="cow", farm_id="F")])
    hours = [24 * d + 1 for d in range(7)]
    telemetry = telemetry_rows(spark, [reading(h) for h in hours])
    path = scratch_path(spark, "sync-days-test")
    assert U.run_sync(spark, telemetry, entities, path, AS_OF) == 7
    late = telemetry.unionByName(telemetry_rows(spark, [reading(h, sensor_id="late") for h in (1, 25, 26)]))
    again = U.sync_incremental(late, entities, U.read_evolving(spark, path), AS_OF)
    assert sorted((r.sensor_id, r.timestamp) for r in again.collect()) == [
        ("late", AS_OF - dt.timedelta(hours=25)), ("late", AS_OF - dt.timedelta(hours=1))]
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert U.run_sync(spark, late, entities, path, AS_OF) == 2 and U.run_sync(spark, late, entities, path, AS_OF) == 0
