"""Incremental ingestion of daily answer files (Structured Streaming)."""
