"""Structured Streaming jobs that update results as logs, polls and listings arrive."""
