-- Parsed readings with animal data, calendar fields and the quick vital score (reference for stream_enrich).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text FROM messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (
  SELECT topic, kafka_partition, kafka_offset, CAST(ts_text AS TIMESTAMPTZ) AS ts,
         json_extract_string(value, '$.entity_id') AS entity_id,
         TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS t,
         TRY_CAST(json_extract_string(value, '$.metrics.heart_rate') AS DOUBLE) AS h,
         TRY_CAST(json_extract_string(value, '$.metrics.activity_level') AS DOUBLE) AS a
  FROM m
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)')
    AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
    AND COALESCE(json_extract_string(value, '$.sensor_id'), '') <> ''
    AND COALESCE(json_extract_string(value, '$.entity_id'), '') <> ''),
e AS (SELECT id, name, json_extract_string(entity_metadata, '$.species') AS species,
             json_extract_string(entity_metadata, '$.breed') AS breed,
             TRY_CAST(json_extract_string(entity_metadata, '$.age_months') AS DOUBLE) AS age_months
      FROM entities WHERE is_active)
SELECT topic, kafka_partition, kafka_offset, p.entity_id, timezone('UTC', ts) AS "timestamp", e.name AS entity_name,
       e.species, e.breed, e.age_months, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
       CAST(isodow(timezone('UTC', ts)) - 1 AS INTEGER) AS weekday, isodow(timezone('UTC', ts)) >= 6 AS is_weekend,
       CASE WHEN h IS NOT NULL AND a IS NOT NULL AND t IS NOT NULL THEN CAST(ROUND(
         0.4 * (CASE WHEN h BETWEEN (CASE e.species WHEN 'sheep' THEN 70 WHEN 'goat' THEN 70 ELSE 60 END)
                               AND (CASE e.species WHEN 'sheep' THEN 90 WHEN 'goat' THEN 95 ELSE 80 END) THEN 1 ELSE 0.7 END)
       + 0.3 * (CASE WHEN a BETWEEN (CASE e.species WHEN 'sheep' THEN 2 ELSE 3 END)
                               AND (CASE e.species WHEN 'sheep' THEN 7 ELSE 8 END) THEN 1 ELSE 0.7 END)
       + 0.3 * (CASE WHEN t BETWEEN (CASE e.species WHEN 'sheep' THEN 38.5 WHEN 'goat' THEN 38.5 ELSE 38 END)
                               AND (CASE e.species WHEN 'sheep' THEN 40 WHEN 'goat' THEN 40 ELSE 39.5 END) THEN 1 ELSE 0.7 END), 3) AS DOUBLE)
       END AS health_score
FROM p LEFT JOIN e ON p.entity_id = e.id
