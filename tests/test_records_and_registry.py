"""Record rules, registry extension, violation episodes, dataset freshness and model comparison on small rows."""

import datetime as dt
import json

import pytest
from helpers import T0, entity_rows, table

from herdlens import schemas
from herdlens.operators import geo, scoring, tables


def broken(df, key):
    return {r[key]: list(r["broken_rules"]) for r in df.collect()}


def test_registry_accepts_only_new_keys_and_nothing_twice(spark, tmp_path):
    registry = str(tmp_path / "registry")
    def animal(name, key, day):
        return dict(id=name, external_id=key, farm_id="f", created_at=dt.datetime(2024, 1, day))

    def collar(name, device, animal_id):
        return dict(id=name, device_id=device, entity_id=animal_id)

    def decide(animals, collars):
        rows = tables.register(registry, entity_rows(spark, animals), table(spark, schemas.SENSORS, collars)).collect()
        return {r["record_id"]: r["reason"] for r in rows}

    assert decide([animal("a1", "x", 1)], [collar("c1", "d1", "a1")]) == {"a1": None, "c1": None}
    later = ([animal("a2", "x", 2), animal("a3", "y", 4), animal("a4", "y", 3)],
             [collar("c2", "d1", "a1"), collar("c3", "d2", "a1"), collar("c4", "d3", "a3"), collar("c5", "d4", "a4"), collar("c6", "d4", "a4")])
    assert decide(*later) == {"a2": "duplicate_key", "a3": "duplicate_key", "a4": None, "c2": "duplicate_key", "c3": None,
                              "c4": "unknown_parent", "c5": None, "c6": "duplicate_key"}
    assert None not in decide(*later).values()
    assert {r["id"] for r in spark.read.parquet(f"{registry}/animals").collect()} == {"a1", "a4"}


def test_episodes_are_runs_of_violations(spark):
    ring = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.01), (0.0, 0.01)]
    fences = table(spark, schemas.FENCES, [dict(fence_id="p", farm_id="f", boundary=ring, fence_type="containment", is_active=True)])
    places = [0.005, 0.02, 0.03, 0.005, 0.02]
    fixes = [dict(entity_id="e", timestamp=T0 + dt.timedelta(minutes=i), latitude=0.005, longitude=x) for i, x in enumerate(places)]
    rows = geo.violation_episodes(table(spark, schemas.FIXES, [*fixes, fixes[1]]), entity_rows(spark, [dict(id="e", farm_id="f")]), fences)
    found = sorted((r["started_at"], r["duration_seconds"], r["fix_count"], r["is_ongoing"], r["violation_type"]) for r in rows.collect())
    assert [f[1:] for f in found] == [(60.0, 3, False, "exit"), (0.0, 1, True, "exit")]


def test_models_are_compared_by_their_latest_predictions(spark):
    def said(number, image, model, species, confidence, minute=0):
        return dict(prediction_id=str(number), image_id=image, model_id=model, predicted_species_id=species, confidence=confidence,
                    created_at=T0 + dt.timedelta(minutes=minute))

    log = table(spark, schemas.PREDICTIONS, [
        said(1, "i", "m", 1, 0.5), said(2, "i", "m", 2, 0.7, 1), said(3, "i", "m", None, 0.9, 2), said(4, "i", "n", 2, 55.0),
        said(5, "j", "m", 3, 0.9), said(6, "j", "n", 4, 0.2), said(7, "j", "n", 4, 0.2), said(8, "k", "n", 4, 0.1)])
    (row,) = scoring.compare_models(log).collect()
    assert row[:4] == ("m", "n", 2, 0.5) and row[4:] == (pytest.approx(0.8), pytest.approx(0.2))
    stats = {(r["level"], r["model_id"]): r["predictions"] for r in scoring.prediction_stats(log, T0, T0 + dt.timedelta(days=1)).collect()}
    assert stats["total", None] == 7 and stats["by_model", "n"] == 3
