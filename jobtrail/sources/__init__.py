"""Telemetry readers, payload decoding and result table storage."""
