"""Structured Streaming jobs: incremental ingestion, hourly windows and flood alerts."""
