"""Alert delays against a plain loop over every violation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from herdlens.operators import geo as GO
from tests.helpers import T0, table
from herdlens import schemas

SCHEMA = ("violation_id string, entity_id string, fence_id string, violation_type string, timestamp timestamp, severity string, "
          "latitude double, longitude double, distance_from_boundary double, delay int")


def brute_force(rows):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[4], r[6], r[7], r[3])):
        pair = r[1:3]
        if pair not in last or (r[4] - last[pair]).total_seconds() >= r[9]:
            kept.append(r)
            last[pair] = r[4]
    return sorted(kept)


@pytest.fixture(scope="module")
def violations():
    r, rows = random.Random(1), []
    for animal in range(12):
        for fence, delay in (("f", 30), ("g", 0), ("h", 600)):
            t = 0
            for i in range(r.choice([1, 5, 80])):
                t += r.choice([0, 10, 15, 29, 30, 31, 100, 700] if animal else [0, 5, 9])
                rows.append((f"{animal}-{fence}-{i}", f"a{animal}", fence, r.choice(["exit", "approach"]), T0 + dt.timedelta(seconds=t), "low",
                             float(i), 0.0, 1.0, delay))
    return rows


@pytest.mark.parametrize("batch, target", [(10_000, 2_000_000), (7, 2_000_000), (7, 40), (10_000, 10)])
def test_kept_violations_equal_a_plain_loop(spark, violations, batch, target):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame(violations, SCHEMA).repartition(3)
        got = sorted(map(tuple, GO.alert_cooldown(df, target_rows=target).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(violations)


def test_a_day_read_back_to_restart_points_equals_the_whole_history(spark):
    ring = [dict(lon=0.0, lat=0.0), dict(lon=0.01, lat=0.0), dict(lon=0.01, lat=0.01), dict(lon=0.0, lat=0.01)]
    fences = table(spark, schemas.FENCES, [dict(fence_id=f, farm_id="F", fence_type="containment", boundary=ring, is_active=True,
                                                notification_delay_seconds=d) for f, d in (("f", 7_200), ("g", 3_000))])
    entities = table(spark, schemas.ENTITIES, [dict(id=a, external_id=a, entity_type="livestock", farm_id="F") for a in ("out", "roams", "rests")])
    fixes = []
    for i in range(3 * 24 * 4):  # one animal stays outside for three days, without a pause of any fence's delay
        at = T0 + dt.timedelta(minutes=15 * i)
        fixes.append(dict(entity_id="out", timestamp=at + dt.timedelta(seconds=i % 7), latitude=0.05, longitude=0.005))
        fixes.append(dict(entity_id="roams", timestamp=at, latitude=0.05 if i % 31 < 20 else 0.005, longitude=0.005))
    fixes.append(dict(entity_id="rests", timestamp=T0, latitude=0.05, longitude=0.005))
    fixes = table(spark, schemas.FIXES, fixes)
    since, until = T0 + dt.timedelta(hours=40, minutes=7), T0 + dt.timedelta(hours=64)
    whole = GO.alert_cooldown(GO.fence_violations(GO.locate_in_fences(fixes, entities, fences)))
    want = whole.where((F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(until)))
    got = GO.recent_cooldown(fixes, entities, fences, since, until)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert want.where("entity_id = 'out'").count() > 20
