"""Structured Streaming jobs: lake upsert, partial-sum counts, run helpers."""
