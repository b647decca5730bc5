"""Data sources and sinks: source tables, CSV exports, scratch storage and the warehouse."""
