-- Per animal movement over the day before 2024-04-01 (reference for movement_summary).
WITH w AS (SELECT * FROM fixes WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
n AS (SELECT entity_id FROM w GROUP BY entity_id HAVING COUNT(*) >= 2),
f AS (SELECT entity_id, "timestamp" AS t2, latitude AS lat2, longitude AS lon2,
             LAG("timestamp") OVER o AS t1, LAG(latitude) OVER o AS lat1, LAG(longitude) OVER o AS lon1
      FROM w WINDOW o AS (PARTITION BY entity_id ORDER BY "timestamp", latitude, longitude)),
s AS (SELECT entity_id, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
             + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS d,
             (epoch_us(t2) - epoch_us(t1)) / 1e6 AS secs FROM f WHERE t1 IS NOT NULL),
g AS (SELECT entity_id, COUNT(*) AS c, SUM(d) AS dist, AVG(d / secs * 3.6) AS av, MAX(d / secs * 3.6) AS mx,
             VAR_POP(d / secs * 3.6) AS vr, COUNT(*) FILTER (WHERE d / secs * 3.6 <= 0.5) AS st
      FROM s WHERE secs > 0 GROUP BY entity_id)
SELECT n.entity_id, COALESCE(c, 0) AS segment_count, COALESCE(dist, 0.0) AS total_distance_m, COALESCE(av, 0.0) AS avg_speed_kmh,
       COALESCE(mx, 0.0) AS max_speed_kmh, COALESCE(vr, 0.0) AS speed_variance, COALESCE(st, 0) AS stationary_count,
       COALESCE(c, 0) - COALESCE(st, 0) AS active_count,
       CASE WHEN COALESCE(c, 0) > 0 THEN (c - st) / c ELSE 0.0 END AS active_ratio
FROM n LEFT JOIN g USING (entity_id)
