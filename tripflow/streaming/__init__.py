"""Structured Streaming ingest and running reports over arriving trip files."""
