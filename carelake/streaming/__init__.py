"""Structured Streaming forms of the ingest, the dashboards and run health."""
