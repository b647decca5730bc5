"""Structured Streaming jobs over radio telemetry and what-if requests."""
