-- Fixes inside any active fence grown by fifty metres, across all farms (reference for within_fence_buffer).
WITH f AS (
  SELECT fence_id, farm_id, boundary, list_min(list_transform(boundary, lambda v: v.lon)) AS x0,
         list_max(list_transform(boundary, lambda v: v.lon)) AS x1, list_min(list_transform(boundary, lambda v: v.lat)) AS y0,
         list_max(list_transform(boundary, lambda v: v.lat)) AS y1 FROM fences
  WHERE is_active AND len(boundary) >= 3 AND fence_type IN ('containment', 'exclusion')
    AND COALESCE(buffer_zone_meters, 10) BETWEEN 0 AND 1000 AND COALESCE(notification_delay_seconds, 30) BETWEEN 0 AND 3600
    AND len(list_filter(boundary, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL OR v.lon NOT BETWEEN -180 AND 180
                                  OR v.lat NOT BETWEEN -90 AND 90)) = 0),
ring AS (
  SELECT fence_id, farm_id, x0, x1, y0, y1,
         CASE WHEN boundary[len(boundary)] = boundary[1] THEN boundary[1:len(boundary) - 1] ELSE boundary END AS r FROM f),
edges AS (
  SELECT fence_id, farm_id, x0, x1, y0, y1,
         list_filter(list_transform(range(len(r)), lambda i: {'x1': r[i + 1].lon, 'y1': r[i + 1].lat,
                                                           'x2': r[(i + 1) % len(r) + 1].lon, 'y2': r[(i + 1) % len(r) + 1].lat}),
                     lambda e: e.x1 <> e.x2 OR e.y1 <> e.y2) AS es FROM ring),
pairs AS (
  SELECT x.entity_id, x."timestamp", x.latitude AS py, x.longitude AS px, g.fence_id, g.es
  FROM fixes x JOIN edges g
    ON x.longitude BETWEEN g.x0 - 50 / 111320.0 AND g.x1 + 50 / 111320.0
   AND x.latitude BETWEEN g.y0 - 50 / 111320.0 AND g.y1 + 50 / 111320.0),
m AS (
  SELECT *,
    list_min(list_transform(es, lambda e: sqrt(pow(px - (e.x1 + greatest(0, least(1, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.x2 - e.x1)), 2)
                                + pow(py - (e.y1 + greatest(0, least(1, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1))
                                   / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.y2 - e.y1)), 2)))) AS d,
    len(list_filter(es, lambda e: (e.y1 > py) <> (e.y2 > py) AND px < (e.x2 - e.x1) * (py - e.y1) / (e.y2 - e.y1) + e.x1)) % 2 = 1 AS odd
  FROM pairs)
SELECT entity_id, timezone('UTC', "timestamp") AS "timestamp", py AS latitude, px AS longitude, fence_id
FROM m WHERE (odd AND d > 0) OR d <= 50 / 111320.0
