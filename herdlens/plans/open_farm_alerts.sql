-- Newest hundred open alerts of the farm with the most alerts (reference for latest_alerts).
WITH fa AS (SELECT a.*, e.farm_id FROM health_alerts a JOIN entities e ON a.entity_id = e.id),
farm AS (SELECT farm_id FROM fa GROUP BY farm_id ORDER BY COUNT(*) DESC, farm_id LIMIT 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY alert_timestamp DESC, id) AS INTEGER) AS rank, id, entity_id,
       timezone('UTC', alert_timestamp) AS alert_timestamp, alert_type, severity, title
FROM fa WHERE farm_id = (SELECT farm_id FROM farm) AND status = 'open'
ORDER BY alert_timestamp DESC, id LIMIT 100
