import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from herdlens.operators import quality as Q
from tests.helpers import T0, entity_rows, telemetry_rows


def test_gate_counts_extra_column_and_ranges(spark):
    rows = [dict(timestamp=T0, sensor_id="s", entity_id="e", metrics="{}", temperature=20.0, battery_level=50.0,
                 data_quality_score=0.9, processing_flags="{}"),
            dict(timestamp=T0, sensor_id="s", entity_id="e", metrics="{}", temperature=None)]
    v = Q.quality_gate(telemetry_rows(spark, rows)).first()
    assert v["checks_passed"] == 7 and v["score"] == pytest.approx(0.875) and v["passed"]
    bad = Q.quality_gate(telemetry_rows(spark, rows + [dict(timestamp=T0, sensor_id="s", entity_id="e", temperature=55.0)])).first()
    assert bad["checks_passed"] == 6 and not bad["passed"]
    empty = Q.quality_gate(telemetry_rows(spark, []).drop("processing_flags")).first()
    assert empty["row_count"] == 0 and not empty["passed"]


def test_check_rows_null_semantics(spark):
    rows = [dict(sensor_id=None, metrics=json.dumps({"heart_rate": "300"})),
            dict(sensor_id="s", metrics=json.dumps({"heart_rate": "abc", "step_count": None})),
            dict(sensor_id="s", metrics="not json", temperature=None)]
    out = {r["rule_id"]: r for r in Q.check_rows(telemetry_rows(spark, rows), Q.TELEMETRY_ROW_RULES, "telemetry").collect()}
    assert out["r1"]["rows_failed"] == 1 and out["r6"]["rows_failed"] == 2 and out["r2"]["rows_failed"] == 0
    assert out["r8"]["success"] and out["r1"]["rows_checked"] == 3


def test_scorecard_empty_and_duplicates(spark):
    empty = Q.quality_scorecard(telemetry_rows(spark, []), dt.datetime(2024, 4, 1)).first()
    assert empty["row_count"] == 0 and empty["score"] == 0.0
    row = dict(timestamp=T0, sensor_id="s", entity_id="e", metrics="{}", location="POINT(1 2)", temperature=20.0,
               battery_level=50.0, signal_strength=-50.0, data_quality_score=0.9, is_anomaly=False,
               processing_flags=json.dumps({"ingested_at": "2024-03-10T12:00:05Z"}))
    card = Q.quality_scorecard(telemetry_rows(spark, [row, row]), dt.datetime(2024, 4, 1),
                               arrival=Q.arrival_time("processing_flags")).first()
    assert card["duplicate_pct"] == pytest.approx(50.0) and card["completeness"] == pytest.approx(1.0)
    assert card["accuracy"] == pytest.approx(1.0) and card["consistency"] == pytest.approx(0.75)


def test_scorecard_groups_hashes_instead_of_whole_rows(spark):
    rows = telemetry_rows(spark, [dict(sensor_id="s"), dict(entity_id="s"), dict(entity_id="s"), dict(temperature=0.0), dict(temperature=-0.0)])
    card = Q.quality_scorecard(rows, dt.datetime(2024, 4, 1), arrival=Q.arrival_time("processing_flags"))
    assert card.first()["duplicate_pct"] == pytest.approx(40.0)
    shuffled = [line for line in card._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert not any("struct(" in line for line in shuffled)


def test_validate_records_and_fences(spark):
    ents = entity_rows(spark, [
        dict(id="a", external_id="x", farm_id="F", entity_type="livestock",
             entity_metadata=json.dumps({"species": "cow", "age_months": "abc", "weight_kg": "500"}), location="POINT(200 10)"),
        dict(id="b", external_id="y", farm_id="F", entity_type="livestock", entity_metadata=None)])
    out = {r["id"]: r["broken_rules"] for r in Q.validate_records(ents).collect()}
    assert out["a"] == ["species_enum", "age_range", "longitude_range"]
    assert out["b"] == ["species_required"]


def test_threshold_report_rounding(spark):
    rows = [dict(timestamp=dt.datetime(2024, 3, 31, 12), data_quality_score=q) for q in (0.9, 0.8, 0.5, None)] * 2 + \
        [dict(timestamp=dt.datetime(2024, 3, 31, 13), data_quality_score=0.9)]
    r = Q.quality_threshold_report(telemetry_rows(spark, rows), dt.datetime(2024, 4, 1)).first()
    assert r["total_rows"] == 9 and r["low_quality_rows"] == 2
    assert float(r["quality_percentage"]) == 55.56
