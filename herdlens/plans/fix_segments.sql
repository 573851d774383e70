-- Distance, bearing, time and speed between consecutive fixes (reference for track_segments).
WITH f AS (
  SELECT entity_id, "timestamp" AS t2, latitude AS lat2, longitude AS lon2,
         LAG("timestamp") OVER w AS t1, LAG(latitude) OVER w AS lat1, LAG(longitude) OVER w AS lon1
  FROM fixes WINDOW w AS (PARTITION BY entity_id ORDER BY "timestamp", latitude, longitude)),
s AS (
  SELECT *, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
             + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS d,
         (epoch_us(t2) - epoch_us(t1)) / 1e6 AS secs
  FROM f WHERE t1 IS NOT NULL)
SELECT entity_id, timezone('UTC', t1) AS start_time, timezone('UTC', t2) AS end_time, d AS distance_m,
       fmod(fmod(degrees(atan2(sin(radians(lon2 - lon1)) * cos(radians(lat2)),
            cos(radians(lat1)) * sin(radians(lat2)) - sin(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon2 - lon1)))) + 360, 360) + 360, 360) AS bearing_deg,
       secs AS seconds, CASE WHEN secs > 0 THEN d / secs * 3.6 END AS speed_kmh
FROM s
