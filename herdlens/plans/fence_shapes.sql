-- Bounding box, planar centroid, UTM zone and UTM area of every valid fence (reference for fence_geometry).
WITH f AS (
  SELECT fence_id, boundary FROM fences
  WHERE len(boundary) >= 3 AND fence_type IN ('containment', 'exclusion')
    AND COALESCE(buffer_zone_meters, 10) BETWEEN 0 AND 1000 AND COALESCE(notification_delay_seconds, 30) BETWEEN 0 AND 3600
    AND len(list_filter(boundary, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL OR v.lon NOT BETWEEN -180 AND 180
                                  OR v.lat NOT BETWEEN -90 AND 90)) = 0),
r AS (SELECT fence_id, boundary,
             CASE WHEN boundary[len(boundary)] = boundary[1] THEN boundary[1:len(boundary) - 1] ELSE boundary END AS ring FROM f),
c AS (
  SELECT *, list_transform(range(len(ring)), lambda i: {
      'c': (ring[i + 1].lon - ring[1].lon) * (ring[(i + 1) % len(ring) + 1].lat - ring[1].lat)
           - (ring[(i + 1) % len(ring) + 1].lon - ring[1].lon) * (ring[i + 1].lat - ring[1].lat),
      'sx': (ring[i + 1].lon - ring[1].lon) + (ring[(i + 1) % len(ring) + 1].lon - ring[1].lon),
      'sy': (ring[i + 1].lat - ring[1].lat) + (ring[(i + 1) % len(ring) + 1].lat - ring[1].lat)}) AS terms
  FROM r),
g AS (
  SELECT fence_id, boundary, ring,
         list_sum(list_transform(terms, lambda t: t.c)) / 2 AS a,
         list_sum(list_transform(terms, lambda t: t.sx * t.c)) AS cx, list_sum(list_transform(terms, lambda t: t.sy * t.c)) AS cy
  FROM c),
z AS (
  SELECT *, CASE WHEN a <> 0 THEN cx / (6 * a) + ring[1].lon END AS centroid_lon,
            CASE WHEN a <> 0 THEN cy / (6 * a) + ring[1].lat END AS centroid_lat FROM g),
zz AS (SELECT *, CAST(floor((centroid_lon + 180) / 6) + 1 AS INTEGER) AS utm_zone FROM z),
k AS (SELECT *, 1 / 298.257223563 AS fl FROM zz),
e AS (SELECT *, fl * (2 - fl) AS e2 FROM k),
p AS (
  SELECT *, list_transform(ring, lambda v: {
      'phi': radians(v.lat), 'a': cos(radians(v.lat)) * (radians(v.lon) - radians((utm_zone - 1) * 6 - 180 + 3))}) AS pa
  FROM e),
q AS (
  SELECT *, list_transform(pa, lambda u: {
      'x': 0.9996 * (6378137.0 / sqrt(1 - e2 * sin(u.phi) * sin(u.phi))) * (u.a
            + (1 - tan(u.phi) * tan(u.phi) + (e2 / (1 - e2)) * cos(u.phi) * cos(u.phi)) * pow(u.a, 3) / 6
            + (5 - 18 * tan(u.phi) * tan(u.phi) + pow(tan(u.phi), 4) + 72 * (e2 / (1 - e2)) * cos(u.phi) * cos(u.phi)
               - 58 * (e2 / (1 - e2))) * pow(u.a, 5) / 120),
      'y': 0.9996 * (6378137.0 * ((1 - e2 / 4 - 3 * e2 * e2 / 64 - 5 * e2 * e2 * e2 / 256) * u.phi
              - (3 * e2 / 8 + 3 * e2 * e2 / 32 + 45 * e2 * e2 * e2 / 1024) * sin(2 * u.phi)
              + (15 * e2 * e2 / 256 + 45 * e2 * e2 * e2 / 1024) * sin(4 * u.phi) - (35 * e2 * e2 * e2 / 3072) * sin(6 * u.phi))
            + (6378137.0 / sqrt(1 - e2 * sin(u.phi) * sin(u.phi))) * tan(u.phi) * (u.a * u.a / 2
              + (5 - tan(u.phi) * tan(u.phi) + 9 * (e2 / (1 - e2)) * cos(u.phi) * cos(u.phi)
                 + 4 * pow((e2 / (1 - e2)) * cos(u.phi) * cos(u.phi), 2)) * pow(u.a, 4) / 24
              + (61 - 58 * tan(u.phi) * tan(u.phi) + pow(tan(u.phi), 4) + 600 * (e2 / (1 - e2)) * cos(u.phi) * cos(u.phi)
                 - 330 * (e2 / (1 - e2))) * pow(u.a, 6) / 720))}) AS xy
  FROM p)
SELECT fence_id,
  list_min(list_transform(boundary, lambda v: v.lon)) AS min_lon, list_min(list_transform(boundary, lambda v: v.lat)) AS min_lat,
  list_max(list_transform(boundary, lambda v: v.lon)) AS max_lon, list_max(list_transform(boundary, lambda v: v.lat)) AS max_lat,
  centroid_lon, centroid_lat, utm_zone,
  CASE WHEN utm_zone IS NULL THEN 0.0 ELSE abs(list_sum(list_transform(range(len(xy)), lambda i:
      (xy[i + 1].x - xy[1].x) * (xy[(i + 1) % len(xy) + 1].y - xy[1].y) - (xy[(i + 1) % len(xy) + 1].x - xy[1].x) * (xy[i + 1].y - xy[1].y))) / 2) END AS area_m2
FROM q
