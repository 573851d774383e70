"""Readers for the stored tables and the telemetry message stream."""
