-- Violations of every fix against its farm's active fences (reference for fence_violations).
WITH f AS (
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
  FROM m JOIN fl USING (fence_id))
SELECT entity_id || '_' || fence_id || '_' || CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS violation_id,
       entity_id, fence_id, violation_type, timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN violation_type = 'approach' THEN 'low' WHEN dm > 3 * b THEN 'critical' WHEN dm > 2 * b THEN 'high'
            WHEN dm > b THEN 'medium' ELSE 'low' END AS severity,
       py AS latitude, px AS longitude, dm AS distance_from_boundary
FROM v WHERE violation_type IS NOT NULL
