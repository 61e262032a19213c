"""Structured Streaming jobs: per-batch output, exact event-time windows and stateful processors."""
