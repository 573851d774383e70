"""Live telemetry: parsing, dead letters, enrichment, anomaly detection,
event-time windows, alerts and publishing. Stateless steps are plain
DataFrame transforms usable on batch and streaming input alike."""
