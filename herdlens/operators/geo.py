"""Geofencing and movement: fence tests and distances, nearest fence, buffer
join, fence geometry, violations and their confidence, alert cooldown,
fence and animal status, track segments and movement summaries.

Fences are few per farm, so each farm's usable fences are gathered into one
array row and joined to the fixes on ``farm_id`` (an equi-join; broadcast
when proven small). Each fix is then tested against the array with
higher-order functions, with no cross join and no Python per row.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlens.functions import geometry as G
from herdlens.operators.quality import fence_errors
from herdlens.operators.sequences import (DEFAULT_TARGET_ROWS, context_order, global_row_number, partition_keys, real_rows, running_max,
                                          with_context)
from herdlens.session import BROADCAST_LIMIT_BYTES, EPOCH, broadcast_if_small, cut_lineage, utc

CELL_BYTES = 64  # of one fence cell in memory, at most
DEFAULT_BUFFER_M = 10.0
DEFAULT_DELAY_S = 30
DAWN = -62_135_596_800_000_000  # microseconds from 1970 back to the year 1


def usable_fences(fences: DataFrame, active_only: bool = True) -> DataFrame:
    """Valid fences (optionally active only) with their ring edges."""
    errs = fence_errors(F.col("boundary"), F.col("fence_type"), F.col("buffer_zone_meters"),
                        F.col("notification_delay_seconds"))
    f = fences.filter(F.size(errs) == 0)
    if active_only:
        f = f.filter(F.col("is_active"))
    return f.withColumn("edges", G.ring_edges(F.col("boundary")))


def _fence_struct() -> Column:
    return F.struct(
        F.col("fence_id"), F.col("fence_type"), F.col("edges"),
        F.coalesce(F.col("buffer_zone_meters"), F.lit(DEFAULT_BUFFER_M)).alias("buffer"),
        F.coalesce(F.col("notification_delay_seconds"), F.lit(DEFAULT_DELAY_S)).alias("delay"),
        F.coalesce(F.col("alert_on_entry"), F.lit(True)).alias("on_entry"),
        F.coalesce(F.col("alert_on_exit"), F.lit(True)).alias("on_exit"))


def farm_fence_sets(fences: DataFrame) -> DataFrame:
    """One row per farm with the array of its usable fences."""
    return usable_fences(fences).filter(F.col("farm_id").isNotNull()) \
        .groupBy("farm_id").agg(F.collect_list(_fence_struct()).alias("fence_set"))


def fixes_with_farm(fixes: DataFrame, entities: DataFrame) -> DataFrame:
    farms = entities.select(F.col("id").alias("entity_id"), F.col("farm_id"))
    return fixes.join(broadcast_if_small(farms), "entity_id", "inner")


def locate_in_fences(fixes: DataFrame, entities: DataFrame, fences: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each fix against each usable fence of its entity's farm: ``inside`` and
    signed distance in metres (negative inside)."""
    keep = keep if keep is not None else []
    sets = farm_fence_sets(fences)
    j = fixes_with_farm(fixes, entities).join(broadcast_if_small(sets), "farm_id", "inner")
    pairs = j.select("*", F.explode("fence_set").alias("f")).drop("fence_set")
    # The distance is computed once and the containment test reuses it.
    pairs = pairs.withColumn("d_deg", G.edge_distance_deg(F.col("longitude"), F.col("latitude"), F.col("f.edges")))
    pairs = pairs.withColumn("inside", G.strictly_inside(F.col("longitude"), F.col("latitude"), F.col("f.edges"),
                                                         F.col("d_deg")))
    dist = F.col("d_deg") * G.latitude_factor(F.col("latitude"))
    return pairs.select(
        "entity_id", "timestamp", "latitude", "longitude", *keep,
        F.col("f.fence_id").alias("fence_id"), "inside",
        F.when(F.col("inside"), -dist).otherwise(dist).alias("distance_m"),
        F.col("f.fence_type").alias("fence_type"), F.col("f.buffer").alias("buffer"),
        F.col("f.delay").alias("delay"), F.col("f.on_entry").alias("on_entry"),
        F.col("f.on_exit").alias("on_exit"))


def nearest_fence(fixes: DataFrame, entities: DataFrame, fences: DataFrame) -> DataFrame:
    """For each fix, its farm's usable fence with the closest boundary (ties to
    the smallest id) and that distance as degrees x 111320."""
    sets = farm_fence_sets(fences)
    j = fixes_with_farm(fixes, entities).join(broadcast_if_small(sets), "farm_id", "inner")
    px, py = F.col("longitude"), F.col("latitude")
    best = F.array_min(F.transform("fence_set", lambda f: F.struct(
        G.edge_distance_deg(px, py, f["edges"]).alias("d"), f["fence_id"].alias("fence_id"))))
    return j.withColumn("__b", best).select(
        "entity_id", "timestamp", "latitude", "longitude", F.col("__b.fence_id").alias("fence_id"),
        (F.col("__b.d") * G.METERS_PER_DEGREE).alias("distance_m"))


CELL_LEVELS = 10  # the largest cells are 2^10 times as wide as the smallest


def fence_cells(fences: DataFrame, margin: float, cell_deg: float) -> DataFrame:
    """Cells that cover each fence and ``margin`` degrees around it: ``fence_id``, ``level``, ``cx``, ``cy``, ``within``.

    A cell that the ring or its margin may cross is cut into four, down to ``cell_deg``; one
    that lies inside the fence as a whole stays large and is marked ``within``. So the number
    of cells grows with the length of a ring, not with its area. Cells of a fence don't overlap.
    """
    def width(level: Column) -> Column:
        return F.lit(cell_deg) * F.pow(F.lit(2.0), level)

    def judged(cell: Column, level: Column) -> Column:
        """A cell with the distance of its centre to the ring, and whether the centre is inside."""
        x, y = (cell["x"] + 0.5) * width(level), (cell["y"] + 0.5) * width(level)
        d = G.edge_distance_deg(x, y, F.col("edges"))
        return F.struct(cell["x"].alias("x"), cell["y"].alias("y"), d.alias("d"), G.strictly_inside(x, y, F.col("edges"), d).alias("inside"))

    def step(state: Column, level: Column) -> Column:
        reach = width(level) * (math.sqrt(0.5) * 1.000001) + F.lit(margin * 1.000001)
        cells = state["seen"]
        crossed = F.filter(cells, lambda c: c["d"] <= reach)
        done = F.filter(cells, lambda c: (c["d"] > reach) & c["inside"])
        leaves = F.transform(done, lambda c: F.struct(level.alias("level"), c["x"].alias("cx"), c["y"].alias("cy"), F.lit(True).alias("within")))
        last = F.transform(crossed, lambda c: F.struct(level.alias("level"), c["x"].alias("cx"), c["y"].alias("cy"), F.lit(False).alias("within")))
        parts = F.flatten(F.transform(crossed, lambda c: F.array(*[
            F.struct((c["x"] * 2 + i).alias("x"), (c["y"] * 2 + j).alias("y")) for i in (0, 1) for j in (0, 1)])))
        return F.struct(
            F.when(level > 0, F.transform(parts, lambda c: judged(c, level - 1))).otherwise(F.slice(cells, 1, 0)).alias("seen"),
            F.concat(state["leaves"], leaves, F.when(level == 0, last).otherwise(F.slice(last, 1, 0))).alias("leaves"))

    top = cell_deg * 2**CELL_LEVELS
    lons, lats = F.col("boundary.lon"), F.col("boundary.lat")
    xs, ys = (F.sequence(G.grid_cell(F.array_min(v) - margin, top), G.grid_cell(F.array_max(v) + margin, top)) for v in (lons, lats))
    corners = fences.select("fence_id", "edges", F.explode(xs).alias("x"), ys.alias("ys")).select("fence_id", "edges", "x", F.explode("ys").alias("y"))
    first = F.array(judged(F.struct("x", "y"), F.lit(CELL_LEVELS)))
    none = F.expr("cast(array() as array<struct<level: int, cx: bigint, cy: bigint, within: boolean>>)")
    leaves = F.aggregate(F.sequence(F.lit(CELL_LEVELS), F.lit(0)), F.struct(first.alias("seen"), none.alias("leaves")), step, lambda state: state["leaves"])
    return corners.select("fence_id", F.inline(leaves))


def within_fence_buffer(fixes: DataFrame, fences: DataFrame, meters: float = 50.0,
                        cell_deg: float = 0.01) -> DataFrame:
    """Every (fix, fence) pair, across all farms, with the fix strictly inside
    the fence or within ``meters`` of its ring.

    An equi-join on the cells of ``fence_cells``: a fix looks its own cell up on
    every level in use. A fence has one cell for each place at most, so no pair
    repeats. The exact test runs only in cells that a ring may cross.
    """
    margin = meters / G.METERS_PER_DEGREE
    usable = usable_fences(fences).select("fence_id", "boundary", "edges")
    cells = cut_lineage(fence_cells(usable, margin, cell_deg))
    levels, total = cells.agg(F.collect_set("level"), F.count("*")).first()
    if total * CELL_BYTES <= BROADCAST_LIMIT_BYTES:
        cells = F.broadcast(cells)
    level = F.explode(F.array(*[F.lit(n) for n in sorted(levels)]).cast("array<int>"))
    cx, cy = (G.grid_cell(F.col(c), cell_deg) for c in ("longitude", "latitude"))
    pts = fixes.select("entity_id", "timestamp", "latitude", "longitude", cx.alias("x"), cy.alias("y"), level.alias("level")) \
        .withColumns({"cx": F.expr("shiftright(x, level)"), "cy": F.expr("shiftright(y, level)")})
    j = pts.join(cells, ["level", "cx", "cy"]).join(broadcast_if_small(usable.select("fence_id", "edges")), "fence_id")
    px, py = F.col("longitude"), F.col("latitude")
    d = F.when(~F.col("within"), G.edge_distance_deg(px, py, F.col("edges")))
    j = j.withColumn("d_deg", d)
    hit = F.col("within") | G.strictly_inside(px, py, F.col("edges"), F.col("d_deg")) | (F.col("d_deg") <= margin)
    return j.filter(hit).select("entity_id", "timestamp", "latitude", "longitude", "fence_id")


def fence_geometry(fences: DataFrame) -> DataFrame:
    """Per valid fence: bounding box, planar area-weighted centroid, UTM zone
    and area in square metres in that zone."""
    f = usable_fences(fences, active_only=False)
    ring = G.open_ring(F.col("boundary"))
    area, cx, cy = G.planar_centroid(ring)
    f = f.select("fence_id", "boundary", ring.alias("ring"), area.alias("__a"), cx.alias("centroid_lon"),
                 cy.alias("centroid_lat"))
    f = f.withColumn("utm_zone", (F.floor((F.col("centroid_lon") + 180) / 6) + 1).cast("int"))
    proj = F.transform("ring", lambda v: F.struct(
        G.utm_xy(v["lon"], v["lat"], F.col("utm_zone"))[0].alias("x"),
        G.utm_xy(v["lon"], v["lat"], F.col("utm_zone"))[1].alias("y")))
    area_m2 = F.when(F.col("utm_zone").isNull(), F.lit(0.0)).otherwise(F.abs(G.shoelace(proj)))
    lons = F.transform("boundary", lambda v: v["lon"])
    lats = F.transform("boundary", lambda v: v["lat"])
    return f.select("fence_id", F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                    F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
                    "centroid_lon", "centroid_lat", "utm_zone", area_m2.alias("area_m2"))


def fence_violations(located: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exits from containment, entries into exclusion zones and approaches
    within the buffer, graded by distance. Fires on position, not crossing."""
    keep = keep or []
    d = F.abs(F.col("distance_m"))
    b = F.col("buffer")
    inside = F.col("inside")
    cont = F.col("fence_type") == "containment"
    excl = F.col("fence_type") == "exclusion"
    vtype = (F.when(cont & ~inside & F.col("on_exit"), "exit")
             .when(cont & inside & (d <= b), "approach")
             .when(excl & inside & F.col("on_entry"), "entry")
             .when(excl & ~inside & (d <= b), "approach"))
    sev = (F.when(F.col("violation_type") == "approach", "low").when(d > 3 * b, "critical")
           .when(d > 2 * b, "high").when(d > b, "medium").otherwise("low"))
    v = located.withColumn("violation_type", vtype).filter(F.col("violation_type").isNotNull())
    vid = F.concat_ws("_", "entity_id", "fence_id", F.floor(F.unix_micros("timestamp") / 1_000_000).cast("string"))
    return v.select(vid.alias("violation_id"), "entity_id", "fence_id", "violation_type", "timestamp",
                    sev.alias("severity"), "latitude", "longitude", d.alias("distance_from_boundary"),
                    "delay", *keep)


def violation_episodes(fixes: DataFrame, entities: DataFrame, fences: DataFrame) -> DataFrame:
    """Longest runs of consecutive fixes in which an animal breaks a fence.

    Outside a containment fence is an exit, inside an exclusion fence an entry. An
    episode is ongoing while no later fix follows. Repeated fixes are counted but
    stand at one place of the track.
    """
    repeats = fixes.groupBy("entity_id", "timestamp", "latitude", "longitude").agg(F.count("*").alias("copies"))
    kind = (F.when((F.col("fence_type") == "containment") & ~F.col("inside") & F.col("on_exit"), "exit")
            .when((F.col("fence_type") == "exclusion") & F.col("inside") & F.col("on_entry"), "entry"))
    pair = ["entity_id", "fence_id"]
    spots = (locate_in_fences(repeats, entities, fences, keep=["copies"])
             .select(*pair, "timestamp", "latitude", "longitude", "copies", F.abs("distance_m").alias("distance"),
                     kind.alias("violation_type"), kind.isNotNull().alias("broken")))
    order = track_order(spots)
    # Within a run, the place in the whole track and the place among its kind grow together.
    spots = global_row_number(spots, pair, order, "timestamp", "place")
    spots = global_row_number(spots, [*pair, "broken"], order, "timestamp", "place_in_kind")
    ends = spots.groupBy(*pair).agg(F.max("place").alias("last_place"))
    return (spots.where("broken").groupBy(*pair, "violation_type", (F.col("place") - F.col("place_in_kind")).alias("run"))
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.sum("copies").alias("fix_count"),
                 F.max("distance").alias("max_distance_m"), F.max("place").alias("place"))
            .join(ends, pair)
            .select(*pair, "violation_type", "started_at", "ended_at",
                    ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
                    "fix_count", "max_distance_m", (F.col("place") == F.col("last_place")).alias("is_ongoing")))


def track_order(df: DataFrame) -> list[Column]:
    return [F.col("timestamp"), F.col("latitude"), F.col("longitude")]


def with_previous_fix(fixes: DataFrame) -> DataFrame:
    """Each fix with its predecessor's position and time in the entity's track.

    Very long tracks are cut into time chunks that carry their previous fix.
    """
    order = track_order(fixes)
    ctx = with_context(fixes, ["entity_id"], order, lookback=1)
    w = Window.partitionBy(*partition_keys(["entity_id"])).orderBy(*context_order(order))
    out = ctx.select("*", F.lag("latitude").over(w).alias("prev_lat"), F.lag("longitude").over(w).alias("prev_lon"),
                     F.lag("timestamp").over(w).alias("prev_time"))
    return real_rows(out)


def segment_columns() -> list[Column]:
    dist = G.haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude"))
    secs = (F.unix_micros("timestamp") - F.unix_micros("prev_time")) / 1e6
    return [
        dist.alias("distance_m"),
        G.bearing_deg(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude")).alias("bearing_deg"),
        secs.alias("seconds"),
        F.when(secs > 0, dist / secs * 3.6).alias("speed_kmh"),
    ]


def track_segments(fixes: DataFrame) -> DataFrame:
    """Great-circle distance, initial bearing, seconds and speed between each
    fix and its predecessor."""
    p = with_previous_fix(fixes).filter(F.col("prev_time").isNotNull())
    return p.select("entity_id", F.col("prev_time").alias("start_time"), F.col("timestamp").alias("end_time"),
                    *segment_columns())


def fixes_with_speed(fixes: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Fixes with the speed of the segment from their predecessor, kept only
    when the gap is positive and at most ``max_gap_hours``."""
    p = with_previous_fix(fixes)
    secs = (F.unix_micros("timestamp") - F.unix_micros("prev_time")) / 1e6
    dist = G.haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude"))
    ok = (secs > 0) & (secs <= max_gap_hours * 3600)
    return p.withColumn("prev_speed_kmh", F.when(ok, dist / secs * 3.6)).drop("prev_lat", "prev_lon", "prev_time")


def confidence(accuracy: Column, speed: Column, distance: Column) -> Column:
    """.5 plus accuracy, plausible-speed and near-boundary bonuses, capped at 1."""
    acc = F.when(accuracy <= 5, 0.3).when(accuracy <= 10, 0.2).when(accuracy <= 20, 0.1).otherwise(0.0)
    spd = F.when(speed <= 25, 0.2).otherwise(0.0)
    near = F.when(distance <= 5, 0.2).when(distance <= 10, 0.1).otherwise(0.0)
    total = (F.lit(0.5).cast("decimal(4,2)") + acc.cast("decimal(4,2)") + spd.cast("decimal(4,2)")
             + near.cast("decimal(4,2)"))
    return F.least(total, F.lit(1).cast("decimal(4,2)")).cast("double")


def scored_violations(fixes: DataFrame, entities: DataFrame, fences: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Violations of every fix with confidence; one window shuffle for the
    track, then the farm-fence join."""
    f = fixes_with_speed(fixes)
    keep = ["accuracy_meters", "prev_speed_kmh", *(keep or [])]
    v = fence_violations(locate_in_fences(f, entities, fences, keep=keep), keep=keep)
    return v.withColumn("confidence_score", confidence(F.col("accuracy_meters"), F.col("prev_speed_kmh"),
                                                       F.col("distance_from_boundary")))


VIOLATION_COLUMNS = ["violation_id", "entity_id", "fence_id", "violation_type", "timestamp", "severity",
                     "latitude", "longitude", "distance_from_boundary"]

_COOLDOWN_KEYS = ["entity_id", "fence_id"]


def _cooldown_batches(batches):
    """Mark kept rows of batches sorted by pair and time.

    Rows are cut into runs at restart points: the first row of a pair, and every row at
    least ``delay`` after the one before it, is kept whatever came earlier. All runs of a
    batch are then walked at once, one place at a time.
    """
    pair, seen, kept_at = None, 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = [batch.column(c) for c in (*_COOLDOWN_KEYS, "__segment")]
        times = batch.column("__us").to_numpy()
        delays = batch.column("delay").to_numpy(zero_copy_only=False).astype(np.int64) * 1_000_000
        restarts = np.ones(n, bool)
        restarts[1:] = np.diff(times) >= delays[1:]
        for column in keys:
            restarts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        goes_on = pair == tuple(column[0].as_py() for column in keys) and times[0] - seen < delays[0]
        starts = np.flatnonzero(restarts)
        lengths = np.diff(np.append(starts, n))
        keep = restarts
        last = times[starts]
        if goes_on:  # the first run began in an earlier batch
            keep[0] = times[0] - kept_at >= delays[0]
            last[0] = times[0] if keep[0] else kept_at
        runs = np.arange(len(starts))
        for place in range(1, lengths.max()):
            runs = runs[lengths[runs] > place]
            rows = starts[runs] + place
            far = times[rows] - last[runs] >= delays[rows]
            keep[rows[far]] = True
            last[runs[far]] = times[rows[far]]
        pair, seen, kept_at = tuple(column[n - 1].as_py() for column in keys), times[-1], last[-1]
        yield batch.filter(pa.array(keep))


def _scan_cooldown(v: DataFrame) -> DataFrame:
    keys = [*_COOLDOWN_KEYS, "__segment"]
    ordered = v.repartition(*keys).sortWithinPartitions(*keys, "timestamp", "latitude", "longitude", "violation_type")
    return ordered.mapInArrow(_cooldown_batches, ordered.schema).drop("__segment")


def with_restarts(v: DataFrame, target_rows: int, known_from: Column | None = None) -> DataFrame:
    """Add ``__segment``: the time of the last restart point, at or before each row of its pair.

    A violation at least ``delay`` after the one before it is kept for certain, so what
    follows it doesn't depend on what came before, and any task can go on from there.
    If ``v`` only holds violations since ``known_from`` (in microseconds, NULL for all), rows before the
    first certain restart point get NULL.
    """
    order = [F.col(c) for c in ("timestamp", "latitude", "longitude", "violation_type")]
    ctx = with_context(v, _COOLDOWN_KEYS, order, lookback=1, target_rows=target_rows)
    before = F.lag("__us").over(Window.partitionBy(*partition_keys(_COOLDOWN_KEYS)).orderBy(*context_order(order)))
    rows = real_rows(ctx.withColumn("__before", before))
    before = F.coalesce("__before", F.lit(None).cast("long") if known_from is None else known_from)
    restart = F.when(before.isNull() | (F.col("__us") - before >= F.col("delay").cast("long") * 1_000_000), F.col("__us"))
    rows = rows.withColumn("__restart", restart).drop("__before")
    return running_max(rows, _COOLDOWN_KEYS, order, "timestamp", F.col("__restart"), "__segment", target_rows).drop("__restart")


def _doubling_cooldown(v: DataFrame, target_rows: int) -> DataFrame:
    """Cooldown of hot (entity, fence) pairs without a sequential scan.

    Rows get their position i in the pair's order; next(i) is the first position
    whose time is at least t_i + delay, found as a rank in the merged order of
    times and thresholds. The kept rows are the chain 0, next(0), next(next(0)),
    ..., collected by pointer doubling: after round k the set holds the first
    2^k chain members, so log2(n) rounds of joins suffice.
    """
    keys = _COOLDOWN_KEYS
    order = [F.col("timestamp"), F.col("latitude"), F.col("longitude"), F.col("violation_type")]
    idx = cut_lineage(global_row_number(v, keys, order, "timestamp", "__i", target_rows))
    data = idx.select(*keys, F.col("__us").alias("__t"), F.lit(1).alias("__kind"), F.col("__i"))
    queries = idx.select(*keys, (F.col("__us") + F.col("delay").cast("long") * 1_000_000).alias("__t"),
                         F.lit(0).alias("__kind"), F.col("__i"))
    merged = data.unionByName(queries).withColumn("timestamp", F.timestamp_micros("__t"))
    # Thresholds sort before equal times, so the data rows before a threshold
    # are exactly those strictly earlier than it.
    pos = global_row_number(merged, keys, [F.col("__t"), F.col("__kind"), F.col("__i")], "timestamp", "__p", target_rows)
    nxt = pos.filter(F.col("__kind") == 0).select(*keys, F.col("__i"), (F.col("__p") - F.col("__i")).alias("__j"))
    sizes = idx.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # With a zero delay the threshold equals the row's own time, so the next
    # kept row is simply the following one.
    jump = cut_lineage(nxt.join(sizes, keys).withColumn("__j", F.greatest(F.col("__j"), F.col("__i") + 1)).select(
        *keys, "__i", F.when(F.col("__j") < F.col("__n"), F.col("__j")).alias("__j")))
    chain = cut_lineage(idx.filter(F.col("__i") == 0).select(*keys, "__i"))
    while True:
        step = chain.join(jump, [*keys, "__i"]).filter(F.col("__j").isNotNull()) \
            .select(*keys, F.col("__j").alias("__i"))
        new = cut_lineage(step.join(chain, [*keys, "__i"], "left_anti").distinct())
        if new.isEmpty():
            break
        chain = cut_lineage(chain.unionByName(new))
        j2 = jump.alias("a").join(jump.alias("b"), [*[F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys],
                                                   F.col("a.__j") == F.col("b.__i")], "left")
        jump = cut_lineage(j2.select(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.__i").alias("__i"),
                                     F.col("b.__j").alias("__j")))
    return idx.join(chain, [*keys, "__i"], "left_semi").drop("__i")


def alert_cooldown(violations: DataFrame, target_rows: int = 2_000_000, fixes: DataFrame | None = None) -> DataFrame:
    """Per (entity, fence): keep the first violation, then each one at least the
    fence's delay after the last kept one.

    Ordinary pairs are hash-partitioned, sorted within partitions and scanned
    in Arrow batches, holding one key and one time as state. Pairs with more
    than ``target_rows`` rows are cut at restart points first, so that many
    tasks share them. Only runs that are still longer, without any pause of the
    delay's length, take the parallel pointer-doubling path.

    ``fixes`` may name the positions that the violations come from. An animal has
    at most one violation of a fence for each fix, so counting its fixes finds all
    busy pairs without deriving the violations a second time.
    """
    v = violations.withColumn("__us", F.unix_micros("timestamp"))
    keys = _COOLDOWN_KEYS if fixes is None else ["entity_id"]
    counts = (v if fixes is None else fixes).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")) \
        .filter(F.col("__n") > target_rows).select(*keys)
    if counts.isEmpty():
        return _scan_cooldown(v.withColumn("__segment", F.lit(0).cast("long"))).select(*violations.columns)
    counts = cut_lineage(counts)
    # Fewer than total_rows / target_rows keys can be hot, which bounds this side.
    hot = F.broadcast(counts.withColumn("__hot", F.lit(True)))
    tagged = v.join(hot, keys, "left")
    normal = tagged.filter(F.col("__hot").isNull()).drop("__hot").withColumn("__segment", F.lit(0).cast("long"))
    busy = cut_lineage(with_restarts(tagged.filter(F.col("__hot").isNotNull()).drop("__hot"), target_rows))
    segment = [*_COOLDOWN_KEYS, "__segment"]
    endless = busy.groupBy(*segment).count().filter(F.col("count") > target_rows).select(*segment)
    if endless.isEmpty():
        return _scan_cooldown(normal.unionByName(busy)).select(*violations.columns)
    endless = F.broadcast(cut_lineage(endless))  # as few as the hot keys
    scanned = _scan_cooldown(normal.unionByName(busy.join(endless, segment, "left_anti")))
    doubled = _doubling_cooldown(busy.join(endless, segment, "left_semi").drop("__segment"), target_rows)
    return scanned.unionByName(doubled).select(*violations.columns)


def recent_cooldown(fixes: DataFrame, entities: DataFrame, fences: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The violations from ``since`` to before ``until`` that ``alert_cooldown`` keeps over the whole history."""
    start = _micros(since)

    def read(low: int) -> DataFrame:
        return fixes.filter((F.col("timestamp") >= F.timestamp_micros(F.lit(low))) & (F.col("timestamp") < utc(until))) \
            .withColumn("__since", F.lit(start))
    return cooldown_since(read, start, lambda part: fence_violations(locate_in_fences(part, entities, fences, keep=["__since"]), keep=["__since"]))


def cooldown_since(read: Callable[[int], DataFrame], earliest: int, violations: Callable[[DataFrame], DataFrame],
                   reach: dt.timedelta = dt.timedelta(hours=6), lead: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """The violations from each animal's ``__since`` on that ``alert_cooldown`` keeps over the whole history.

    ``read`` gives the fixes from a moment on, with the column ``__since``, the same for
    all rows of an animal and ``earliest`` at least (all in microseconds); ``violations``
    derives violations and keeps that column. Fixes are read back only to a restart point
    of each pair: ``reach`` before ``__since`` at first, and four times as far for animals
    that broke a fence without a pause. ``lead`` is how much earlier the fixes begin that
    a violation depends on.
    """
    first_fix, animals, kept = None, None, []
    while True:
        reach_us, lead_us = (t // dt.timedelta(microseconds=1) for t in (reach, lead))
        start = F.col("__since") - F.lit(reach_us)
        part = read(earliest - reach_us - lead_us).filter(F.col("timestamp") >= F.timestamp_micros(start - F.lit(lead_us)))
        if animals is not None:
            part = part.join(broadcast_if_small(animals), "entity_id", "left_semi")
        v = violations(part).withColumn("__us", F.unix_micros("timestamp")).filter(F.col("__us") >= start)
        known_from = F.when(start > F.lit(first_fix), start) if first_fix is not None else start
        v = cut_lineage(with_restarts(v, DEFAULT_TARGET_ROWS, known_from))
        recent = F.col("__us") >= F.col("__since")
        open_animals = v.filter(F.col("__segment").isNull() & recent).select("entity_id").distinct()
        done = open_animals.isEmpty()
        sure = v.filter(F.col("__segment").isNotNull())
        if not done:
            open_animals = cut_lineage(open_animals)
            sure = sure.join(broadcast_if_small(open_animals), "entity_id", "left_anti")
        kept.append(alert_cooldown(sure.drop("__segment")).filter(recent).drop("__us", "__since"))
        if done:
            return reduce(DataFrame.unionByName, kept)
        if first_fix is None:
            first_fix = read(DAWN).agg(F.min(F.unix_micros("timestamp"))).first()[0]
        animals, reach = open_animals, reach * 4


def _micros(moment: dt.datetime) -> int:
    return (moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def fence_status(fences: DataFrame, kept: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Per active fence: violations and distinct animals in the last day, zeros included."""
    lo = utc(as_of - dt.timedelta(hours=hours))
    hi = utc(as_of)
    recent = kept.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)) \
        .groupBy("fence_id").agg(F.count(F.lit(1)).alias("violation_count"),
                                 F.count_distinct("entity_id").alias("animal_count"))
    f = fences.filter(F.col("is_active")).select("fence_id", "name", "fence_type")
    return f.join(recent, "fence_id", "left").select(
        "fence_id", "name", "fence_type", F.coalesce("violation_count", F.lit(0)).cast("bigint").alias("violation_count"),
        F.coalesce("animal_count", F.lit(0)).cast("bigint").alias("animal_count"))


def animal_status(fixes: DataFrame, entities: DataFrame, fences: DataFrame, kept: DataFrame,
                  as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Per animal: last fix, fixes in the day before it, recent violations, and
    its position against each usable fence of its farm."""
    order = F.struct("timestamp", "latitude", "longitude")
    last = fixes.groupBy("entity_id").agg(F.max(order).alias("__l")).select(
        "entity_id", F.col("__l.timestamp").alias("last_fix_time"), F.col("__l.latitude").alias("last_latitude"),
        F.col("__l.longitude").alias("last_longitude"))
    counted = fixes.select("entity_id", "timestamp").join(broadcast_if_small(last.select("entity_id", "last_fix_time")), "entity_id") \
        .filter((F.col("timestamp") > F.col("last_fix_time") - F.expr(f"INTERVAL {hours} HOURS")) &
                (F.col("timestamp") <= F.col("last_fix_time"))) \
        .groupBy("entity_id").agg(F.count(F.lit(1)).alias("fixes_24h"))
    lo, hi = utc(as_of - dt.timedelta(hours=hours)), utc(as_of)
    viol = kept.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)) \
        .groupBy("entity_id").agg(F.count(F.lit(1)).alias("violations_24h"))
    base = last.join(counted, "entity_id", "left").join(viol, "entity_id", "left")
    farms = entities.select(F.col("id").alias("entity_id"), "farm_id")
    sets = farm_fence_sets(fences)
    b = base.join(broadcast_if_small(farms), "entity_id", "left").join(broadcast_if_small(sets), "farm_id", "left")
    b = b.select("*", F.explode_outer("fence_set").alias("f"))
    px, py = F.col("last_longitude"), F.col("last_latitude")
    b = b.withColumn("__d", G.edge_distance_deg(px, py, F.col("f.edges")))
    inside = G.strictly_inside(px, py, F.col("f.edges"), F.col("__d"))
    dist = F.col("__d") * G.latitude_factor(py)
    return b.select(
        "entity_id", "last_fix_time", "last_latitude", "last_longitude",
        F.coalesce("fixes_24h", F.lit(0)).cast("bigint").alias("fixes_24h"),
        F.coalesce("violations_24h", F.lit(0)).cast("bigint").alias("violations_24h"),
        F.col("f.fence_id").alias("fence_id"),
        F.when(F.col("f").isNotNull(), inside).alias("inside"),
        F.when(F.col("f").isNotNull(), dist).alias("distance_m"),
        F.when(F.col("f").isNotNull(), dist <= F.col("f.buffer")).alias("within_buffer"))


def movement_summary(fixes: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Per animal over the last ``hours``: distance, speed statistics and
    stationary versus active segments (only segments with positive duration)."""
    lo, hi = utc(as_of - dt.timedelta(hours=hours)), utc(as_of)
    win = fixes.filter((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))
    p = with_previous_fix(win).select("entity_id", "prev_time", *segment_columns())
    enough = win.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    seg = p.filter(F.col("seconds") > 0)
    g = seg.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("segment_count"), F.sum("distance_m").alias("total_distance_m"),
        F.avg("speed_kmh").alias("avg_speed_kmh"), F.max("speed_kmh").alias("max_speed_kmh"),
        F.var_pop("speed_kmh").alias("speed_variance"),
        F.count_if(F.col("speed_kmh") <= 0.5).alias("stationary_count"))
    j = enough.join(g, "entity_id", "left")
    n = F.coalesce(F.col("segment_count"), F.lit(0))
    return j.select(
        "entity_id", n.cast("bigint").alias("segment_count"),
        F.coalesce("total_distance_m", F.lit(0.0)).alias("total_distance_m"),
        F.coalesce("avg_speed_kmh", F.lit(0.0)).alias("avg_speed_kmh"),
        F.coalesce("max_speed_kmh", F.lit(0.0)).alias("max_speed_kmh"),
        F.coalesce("speed_variance", F.lit(0.0)).alias("speed_variance"),
        F.coalesce("stationary_count", F.lit(0)).cast("bigint").alias("stationary_count"),
        (n - F.coalesce("stationary_count", F.lit(0))).cast("bigint").alias("active_count"),
        F.when(n > 0, (n - F.coalesce("stationary_count", F.lit(0))) / n).otherwise(F.lit(0.0)).alias("active_ratio"))
