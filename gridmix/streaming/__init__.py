"""Structured Streaming jobs: refresh, append and upsert as downloads arrive."""
