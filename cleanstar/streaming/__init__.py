"""Structured Streaming versions of the ingest, tagging and loading jobs."""
