"""Scans, ingestion and sinks for the meter tables."""
