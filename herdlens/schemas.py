"""Declared schemas of the stored tables. Schemas are never inferred from data."""

from pyspark.sql import types as T

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TELEMETRY = _struct(
    ("timestamp", TS), ("sensor_id", S), ("entity_id", S), ("metrics", S), ("location", S),
    ("temperature", D), ("battery_level", D), ("signal_strength", D), ("data_quality_score", D),
    ("is_anomaly", B), ("processing_flags", S))

ENTITIES = _struct(
    ("id", S), ("external_id", S), ("entity_type", S), ("entity_subtype", S), ("name", S),
    ("description", S), ("entity_metadata", S), ("location", S), ("farm_id", S), ("is_active", B),
    ("created_at", TS), ("updated_at", TS))

SENSORS = _struct(
    ("id", S), ("device_id", S), ("sensor_type_id", L), ("entity_id", S), ("firmware_version", S),
    ("battery_level", D), ("configuration", S), ("is_active", B))

WEATHER = _struct(
    ("timestamp", TS), ("farm_id", S), ("temperature_celsius", D), ("humidity_percent", D),
    ("wind_speed_kmh", D), ("precipitation_mm", D), ("pressure_hpa", D))

VERTEX = T.StructType([T.StructField("lon", D), T.StructField("lat", D)])

FENCES = _struct(
    ("fence_id", S), ("name", S), ("farm_id", S), ("boundary", T.ArrayType(VERTEX)), ("fence_type", S),
    ("buffer_zone_meters", D), ("notification_delay_seconds", I), ("alert_on_entry", B),
    ("alert_on_exit", B), ("is_active", B))

FIXES = _struct(
    ("entity_id", S), ("timestamp", TS), ("latitude", D), ("longitude", D), ("accuracy_meters", D),
    ("speed_kmh", D), ("heading_degrees", D))

MESSAGES = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("message_key", S), ("value", S),
    ("kafka_timestamp", TS))

HEALTH_ALERTS = _struct(
    ("id", S), ("entity_id", S), ("alert_timestamp", TS), ("alert_type", S), ("severity", S),
    ("title", S), ("confidence_score", D), ("status", S), ("resolved_at", TS))

CATALOG_COLUMNS = _struct(
    ("dataset_id", S), ("table_schema", S), ("table_name", S), ("column_name", S),
    ("ordinal_position", I), ("data_type", S), ("is_nullable", B), ("captured_at", TS))

LINEAGE_EDGES = _struct(
    ("edge_id", S), ("source_dataset_id", S), ("target_dataset_id", S), ("operation_type", S),
    ("pipeline_name", S), ("execution_id", S), ("created_at", TS), ("column_mappings", S))

JOB_RUNS = _struct(
    ("execution_id", S), ("pipeline_name", S), ("start_time", TS), ("end_time", TS), ("status", S),
    ("input_datasets", S), ("output_datasets", S), ("metrics", S))

API_REQUESTS = _struct(
    ("request_id", S), ("logged_at", TS), ("method", S), ("path", S), ("status_code", I),
    ("process_time_ms", D), ("client_ip", S), ("user_agent", S))

IMAGES = _struct(
    ("image_id", S), ("uploaded_at", TS), ("entity_id", S), ("image_path", S), ("content", T.BinaryType()))

PREDICTIONS = _struct(
    ("prediction_id", S), ("image_id", S), ("model_id", S), ("model_version", S), ("predicted_species_id", L),
    ("confidence", D), ("inference_time_ms", I), ("created_at", TS))

EMBEDDINGS = _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

TABLES = {
    "telemetry": TELEMETRY, "entities": ENTITIES, "sensors": SENSORS, "weather": WEATHER,
    "fences": FENCES, "fixes": FIXES, "messages": MESSAGES, "health_alerts": HEALTH_ALERTS,
    "catalog_columns": CATALOG_COLUMNS, "lineage_edges": LINEAGE_EDGES, "job_runs": JOB_RUNS,
    "api_requests": API_REQUESTS, "embeddings": EMBEDDINGS,
    "images": IMAGES, "predictions": PREDICTIONS,
}
