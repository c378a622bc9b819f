"""Structured Streaming jobs that incrementally update output tables with exactly-once semantics across restarts."""
