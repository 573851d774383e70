-- Validity and broken rules of every fence definition (reference for validate_fences).
WITH r AS (
  SELECT fence_id, list_filter([
    CASE WHEN COALESCE(len(boundary), 0) < 3 THEN 'too_few_points' END,
    CASE WHEN len(list_filter(boundary, lambda v: v IS NULL OR v.lon IS NULL OR v.lat IS NULL OR v.lon NOT BETWEEN -180 AND 180
                              OR v.lat NOT BETWEEN -90 AND 90)) > 0 THEN 'coordinate_out_of_range' END,
    CASE WHEN fence_type IS NULL OR fence_type NOT IN ('containment', 'exclusion') THEN 'invalid_type' END,
    CASE WHEN buffer_zone_meters NOT BETWEEN 0 AND 1000 THEN 'buffer_out_of_range' END,
    CASE WHEN notification_delay_seconds NOT BETWEEN 0 AND 3600 THEN 'delay_out_of_range' END], lambda x: x IS NOT NULL) AS errors
  FROM fences)
SELECT fence_id, len(errors) = 0 AS is_valid, errors FROM r
