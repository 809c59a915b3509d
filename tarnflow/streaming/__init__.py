"""Structured Streaming jobs: micro-batch loading, monitoring, archiving."""
