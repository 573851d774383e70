import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from herdlens import schemas
from herdlens.functions import geometry as G
from herdlens.operators import geo as GO
from tests.helpers import T0, table

SQUARE = [{"lon": -0.001, "lat": -0.001}, {"lon": 0.001, "lat": -0.001}, {"lon": 0.001, "lat": 0.001},
          {"lon": -0.001, "lat": 0.001}]


def _fences(spark, extra=()):
    rows = [dict(fence_id="sq", name="square", farm_id="F1", boundary=SQUARE, fence_type="containment",
                 buffer_zone_meters=10.0, notification_delay_seconds=30, alert_on_entry=True, alert_on_exit=True,
                 is_active=True), *extra]
    return table(spark, schemas.FENCES, rows)


def _entities(spark):
    return spark.createDataFrame([("a", "F1"), ("b", "F1"), ("z", "F2")], "id string, farm_id string") \
        .withColumn("entity_type", F.lit("livestock"))


def _fixes(spark, pts):
    return table(spark, schemas.FIXES, [dict(entity_id=e, timestamp=t, longitude=x, latitude=y, accuracy_meters=acc)
                                       for e, t, x, y, acc in pts])


def test_locate_and_violation_examples(spark):
    fixes = _fixes(spark, [("a", T0, 0.0012, 0.0, 4.0), ("b", T0, 0.001, 0.0, None), ("a", T0 + dt.timedelta(seconds=1), 0.0, 0.0, 4.0)])
    loc = {(r["entity_id"], r["longitude"]): r for r in GO.locate_in_fences(fixes, _entities(spark), _fences(spark)).collect()}
    out = loc[("a", 0.0012)]
    assert not out["inside"] and out["distance_m"] == pytest.approx(22.264, abs=1e-3)
    assert not loc[("b", 0.001)]["inside"] and loc[("b", 0.001)]["distance_m"] == 0.0
    assert loc[("a", 0.0)]["inside"] and loc[("a", 0.0)]["distance_m"] < 0
    v = {(r["entity_id"], r["longitude"]): r for r in GO.fence_violations(
        GO.locate_in_fences(fixes, _entities(spark), _fences(spark))).collect()}
    assert v[("a", 0.0012)]["violation_type"] == "exit" and v[("a", 0.0012)]["severity"] == "high"
    assert v[("b", 0.001)]["violation_type"] == "exit" and v[("b", 0.001)]["severity"] == "low"
    assert ("a", 0.0) not in v


def test_track_segment_example(spark):
    fixes = _fixes(spark, [("a", T0, 10.7522, 59.9139, None), ("a", T0 + dt.timedelta(seconds=60), 10.7530, 59.9145, None)])
    s = GO.track_segments(fixes).collect()[0]
    assert s["distance_m"] == pytest.approx(80.248, abs=1e-3)
    assert s["bearing_deg"] == pytest.approx(33.758, abs=1e-3)
    assert s["speed_kmh"] == pytest.approx(80.248 / 60 * 3.6, rel=1e-4)


def test_cooldown_keeps_from_last_kept(spark):
    rows = [("v", "a", "sq", "exit", T0 + dt.timedelta(seconds=s), "low", 0.0, 0.0, 1.0, 30) for s in (0, 20, 40, 60, 70)]
    rows += [("w", "a", "sq2", "exit", T0 + dt.timedelta(seconds=s), "low", 0.0, 0.0, 1.0, 0) for s in (0, 0, 5)]
    df = spark.createDataFrame(rows, "violation_id string, entity_id string, fence_id string, violation_type string, "
                                     "timestamp timestamp, severity string, latitude double, longitude double, "
                                     "distance_from_boundary double, delay int").repartition(3)
    kept = GO.alert_cooldown(df).collect()
    secs = sorted(int((r["timestamp"] - T0).total_seconds()) for r in kept if r["fence_id"] == "sq")
    assert secs == [0, 40, 70]
    assert len([r for r in kept if r["fence_id"] == "sq2"]) == 3


def _brute_inside(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _brute_dist(px, py, ring):
    best = math.inf
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        dx, dy = x2 - x1, y2 - y1
        if dx == 0 and dy == 0:
            continue
        t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
        best = min(best, math.hypot(px - x1 - t * dx, py - y1 - t * dy))
    return best


def test_buffer_join_equals_brute_force(spark):
    ell = [{"lon": 0.0, "lat": 0.0}, {"lon": 0.02, "lat": 0.0}, {"lon": 0.02, "lat": 0.01},
           {"lon": 0.01, "lat": 0.01}, {"lon": 0.01, "lat": 0.02}, {"lon": 0.0, "lat": 0.02}, {"lon": 0.0, "lat": 0.0}]
    extra = [dict(fence_id="ell", farm_id="F2", boundary=ell, fence_type="exclusion", is_active=True),
             dict(fence_id="off", farm_id="F2", boundary=ell, fence_type="exclusion", is_active=False),
             dict(fence_id="bad", farm_id="F2", boundary=ell[:2], fence_type="exclusion", is_active=True)]
    fences = _fences(spark, extra)
    pts = []
    k = 0
    for x in [i * 0.0009 - 0.003 for i in range(30)]:
        for y in [j * 0.0011 - 0.003 for j in range(24)]:
            pts.append(("a", T0 + dt.timedelta(seconds=k), x, y, None))
            k += 1
    pts.append(("a", T0, 0.0, 0.0, None))
    pts.append(("a", T0, 0.0, 0.0, None))
    got = sorted((r["timestamp"], r["longitude"], r["latitude"], r["fence_id"])
                 for r in GO.within_fence_buffer(_fixes(spark, pts), fences, 50.0, cell_deg=0.005).collect())
    margin = 50 / 111320
    rings = {"sq": [(v["lon"], v["lat"]) for v in SQUARE], "ell": [(v["lon"], v["lat"]) for v in ell[:-1]]}
    want = sorted((t, x, y, fid) for _, t, x, y, _ in pts for fid, ring in rings.items()
                  if (_brute_inside(x, y, ring) and _brute_dist(x, y, ring) > 0) or _brute_dist(x, y, ring) <= margin)
    assert got == want


def test_large_fence_has_few_cells_and_equals_brute_force(spark):
    corners = [(-3.0, 0.0), (7.0, 1.0), (6.0, 9.0), (2.0, 4.0), (-2.0, 10.0)]
    ring = [dict(lon=x, lat=y) for x, y in corners]
    fences = table(spark, schemas.FENCES, [dict(fence_id="wide", fence_type="exclusion", boundary=ring, is_active=True)])
    cells = GO.fence_cells(GO.usable_fences(fences), 50 / 111320, 0.01)
    assert 3_000 < cells.count() < 20_000 and cells.where("within and level > 5").count() > 0
    r = random.Random(4)
    pts = [("a", T0 + dt.timedelta(seconds=k), r.uniform(-4, 8), r.uniform(-1, 11), None) for k in range(400)]
    for k in range(400):  # close to the ring, on both sides
        (x1, y1), (x2, y2) = corners[k % 5], corners[(k + 1) % 5]
        f = r.random()
        pts.append(("b", T0 + dt.timedelta(seconds=k), x1 + f * (x2 - x1) + r.uniform(-1, 1) * 1e-3, y1 + f * (y2 - y1), None))
    want = sorted((t, x, y) for _, t, x, y, _ in pts if _brute_inside(x, y, corners) or _brute_dist(x, y, corners) <= 50 / 111320)
    got = sorted((r.timestamp, r.longitude, r.latitude) for r in GO.within_fence_buffer(_fixes(spark, pts), fences, 50.0).collect())
    assert got == want and 300 < len(want) < 700


def test_nearest_fence_ties_to_smallest_id(spark):
    extra = [dict(fence_id="aa", farm_id="F1", boundary=SQUARE, fence_type="exclusion", is_active=True)]
    fixes = _fixes(spark, [("a", T0, 0.002, 0.0, None)])
    r = GO.nearest_fence(fixes, _entities(spark), _fences(spark, extra)).collect()[0]
    assert r["fence_id"] == "aa" and r["distance_m"] == pytest.approx(111.32)


def test_fence_geometry_square(spark):
    g = GO.fence_geometry(_fences(spark)).collect()[0]
    assert g["centroid_lon"] == pytest.approx(0.0, abs=1e-12) and g["utm_zone"] == 31
    # A 0.002-degree square at the equator is about 222.6 m x 221.1 m.
    assert g["area_m2"] == pytest.approx(49226, rel=0.01)


def test_movement_summary_zero_segments(spark):
    fixes = _fixes(spark, [("a", dt.datetime(2024, 3, 31, 12), 0.0, 0.0, None),
                           ("a", dt.datetime(2024, 3, 31, 12), 0.0, 0.0, None),
                           ("b", dt.datetime(2024, 3, 31, 12), 0.0, 0.0, None)])
    out = GO.movement_summary(fixes, dt.datetime(2024, 4, 1)).collect()
    assert len(out) == 1 and out[0]["segment_count"] == 0 and out[0]["active_ratio"] == 0.0


def test_parallel_cooldown_equals_scan(spark):
    rnd = random.Random(5)
    rows = []
    for key, delay in (("a", 30), ("b", 0), ("c", 45)):
        t = 0
        for i in range(120):
            t += rnd.choice([0, 5, 10, 20, 31, 60])
            rows.append((f"{key}{i}", key, "f", rnd.choice(["exit", "approach"]), T0 + dt.timedelta(seconds=t), "low",
                         float(rnd.randrange(3)), 0.0, 1.0, delay))
    rows += [("small", "d", "f", "exit", T0, "low", 0.0, 0.0, 1.0, 30)]
    df = spark.createDataFrame(rows, "violation_id string, entity_id string, fence_id string, violation_type string, "
                                     "timestamp timestamp, severity string, latitude double, longitude double, "
                                     "distance_from_boundary double, delay int")

    def kept(d):
        return sorted((r["entity_id"], r["timestamp"], r["latitude"], r["violation_type"]) for r in d.collect())

    scan = kept(GO.alert_cooldown(df))
    parallel = kept(GO.alert_cooldown(df, target_rows=50))
    assert parallel == scan
    assert len([k for k in scan if k[0] == "b"]) == 120
