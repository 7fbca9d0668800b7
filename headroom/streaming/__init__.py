"""Incremental table updates using Structured Streaming, with exactly-once semantics across restarts."""
