-- Per animal: last fix, recent fixes and violations, and position against its farm's fences (reference for animal_status).
WITH RECURSIVE f AS (
  SELECT fence_id, farm_id, boundary FROM fences
  WHERE is_active AND len(boundary) >= 3 AND fence_type IN ('containment', 'exclusion')
    AND COALESCE(buffer_zone_meters, 10) BETWEEN 0 AND 1000 AND COALESCE(notification_delay_seconds, 30) BETWEEN 0 AND 3600
    AND len(list_filter(boundary, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL OR v.lon NOT BETWEEN -180 AND 180
                                  OR v.lat NOT BETWEEN -90 AND 90)) = 0),
ring AS (
  SELECT fence_id, farm_id,
         CASE WHEN boundary[len(boundary)] = boundary[1] THEN boundary[1:len(boundary) - 1] ELSE boundary END AS r FROM f),
edges AS (
  SELECT fence_id, farm_id,
         list_filter(list_transform(range(len(r)), lambda i: {'x1': r[i + 1].lon, 'y1': r[i + 1].lat,
                                                           'x2': r[(i + 1) % len(r) + 1].lon, 'y2': r[(i + 1) % len(r) + 1].lat}),
                     lambda e: e.x1 <> e.x2 OR e.y1 <> e.y2) AS es FROM ring),
pairs AS (
  SELECT x.entity_id, x."timestamp", x.latitude AS py, x.longitude AS px, x.accuracy_meters, g.fence_id, g.es
  FROM fixes x JOIN entities e ON x.entity_id = e.id JOIN edges g ON g.farm_id = e.farm_id),
m AS (
  SELECT *,
    list_min(list_transform(es, lambda e: sqrt(pow(px - (e.x1 + greatest(0, least(1, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.x2 - e.x1)), 2)
                                + pow(py - (e.y1 + greatest(0, least(1, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.y2 - e.y1)), 2)))) AS d,
    len(list_filter(es, lambda e: (e.y1 > py) <> (e.y2 > py) AND px < (e.x2 - e.x1) * (py - e.y1) / (e.y2 - e.y1) + e.x1)) % 2 = 1 AS odd
  FROM pairs),
fl AS (SELECT fence_id, fence_type, COALESCE(buffer_zone_meters, 10) AS b, COALESCE(alert_on_entry, true) AS on_entry,
              COALESCE(alert_on_exit, true) AS on_exit FROM fences),
v AS (
  SELECT m.*, fl.fence_type, fl.b, odd AND d > 0 AS inside, d * 111320 * (1 + cos(radians(py))) / 2 AS dm,
         CASE WHEN fl.fence_type = 'containment' AND NOT (odd AND d > 0) AND fl.on_exit THEN 'exit'
              WHEN fl.fence_type = 'containment' AND (odd AND d > 0) AND d * 111320 * (1 + cos(radians(py))) / 2 <= fl.b THEN 'approach'
              WHEN fl.fence_type = 'exclusion' AND (odd AND d > 0) AND fl.on_entry THEN 'entry'
              WHEN fl.fence_type = 'exclusion' AND NOT (odd AND d > 0) AND d * 111320 * (1 + cos(radians(py))) / 2 <= fl.b THEN 'approach'
         END AS violation_type
  FROM m JOIN fl USING (fence_id)),
viol AS (
  SELECT entity_id || '_' || fence_id || '_' || CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS violation_id,
         entity_id, fence_id, violation_type, "timestamp",
         CASE WHEN violation_type = 'approach' THEN 'low' WHEN dm > 3 * b THEN 'critical' WHEN dm > 2 * b THEN 'high'
              WHEN dm > b THEN 'medium' ELSE 'low' END AS severity,
         py AS latitude, px AS longitude, dm AS distance_from_boundary
  FROM v WHERE violation_type IS NOT NULL),
dl AS (SELECT fence_id, COALESCE(notification_delay_seconds, 30) AS delay FROM fences),
n AS (SELECT viol.*, dl.delay, ROW_NUMBER() OVER (PARTITION BY entity_id, fence_id ORDER BY "timestamp", latitude, longitude, violation_type) AS rn
      FROM viol JOIN dl USING (fence_id)),
nx AS (SELECT a.entity_id, a.fence_id, a.rn, MIN(b.rn) AS nrn FROM n a LEFT JOIN n b
       ON a.entity_id = b.entity_id AND a.fence_id = b.fence_id AND b.rn > a.rn
          AND epoch_us(b."timestamp") >= epoch_us(a."timestamp") + a.delay * 1000000
       GROUP BY a.entity_id, a.fence_id, a.rn),
chain(entity_id, fence_id, rn) AS (
  SELECT entity_id, fence_id, 1 FROM n WHERE rn = 1
  UNION ALL
  SELECT c.entity_id, c.fence_id, nx.nrn FROM chain c JOIN nx ON c.entity_id = nx.entity_id AND c.fence_id = nx.fence_id
    AND c.rn = nx.rn WHERE nx.nrn IS NOT NULL),
kept AS (SELECT n.* FROM n JOIN chain USING (entity_id, fence_id, rn)),
lastfix AS (SELECT entity_id, arg_max("timestamp", ("timestamp", latitude, longitude)) AS lt,
                   arg_max(latitude, ("timestamp", latitude, longitude)) AS lat, arg_max(longitude, ("timestamp", latitude, longitude)) AS lon
            FROM fixes GROUP BY entity_id),
cnt AS (SELECT x.entity_id, COUNT(*) AS fixes_24h FROM fixes x JOIN lastfix l USING (entity_id)
        WHERE epoch_us(x."timestamp") > epoch_us(l.lt) - 86400000000 AND x."timestamp" <= l.lt GROUP BY x.entity_id),
vc AS (SELECT entity_id, COUNT(*) AS violations_24h FROM kept
       WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY entity_id),
fa AS (SELECT l.*, g.fence_id, g.es, fb.b FROM lastfix l LEFT JOIN entities e ON l.entity_id = e.id
       LEFT JOIN edges g ON g.farm_id = e.farm_id
       LEFT JOIN (SELECT fence_id, COALESCE(buffer_zone_meters, 10) AS b FROM fences) fb ON fb.fence_id = g.fence_id),
mm AS (SELECT *,
    list_min(list_transform(es, lambda e: sqrt(pow(lon - (e.x1 + greatest(0, least(1, ((lon - e.x1) * (e.x2 - e.x1) + (lat - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.x2 - e.x1)), 2)
                                + pow(lat - (e.y1 + greatest(0, least(1, ((lon - e.x1) * (e.x2 - e.x1) + (lat - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.y2 - e.y1)), 2)))) AS dd,
    len(list_filter(es, lambda e: (e.y1 > lat) <> (e.y2 > lat) AND lon < (e.x2 - e.x1) * (lat - e.y1) / (e.y2 - e.y1) + e.x1)) % 2 = 1 AS odd2
  FROM fa)
SELECT mm.entity_id, timezone('UTC', lt) AS last_fix_time, lat AS last_latitude, lon AS last_longitude,
       COALESCE(fixes_24h, 0) AS fixes_24h, COALESCE(violations_24h, 0) AS violations_24h, fence_id,
       CASE WHEN fence_id IS NOT NULL THEN odd2 AND dd > 0 END AS inside,
       CASE WHEN fence_id IS NOT NULL THEN dd * 111320 * (1 + cos(radians(lat))) / 2 END AS distance_m,
       CASE WHEN fence_id IS NOT NULL THEN dd * 111320 * (1 + cos(radians(lat))) / 2 <= b END AS within_buffer
FROM mm LEFT JOIN cnt USING (entity_id) LEFT JOIN vc USING (entity_id)
