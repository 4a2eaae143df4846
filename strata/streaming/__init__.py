"""Incremental jobs on Structured Streaming: landing ingest, silver filter, full refresh."""
