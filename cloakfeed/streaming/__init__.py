"""Resumable Structured Streaming jobs."""
