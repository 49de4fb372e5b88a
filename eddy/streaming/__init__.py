"""Structured Streaming jobs and helpers: micro-batch runners, replay-safe sinks, keyed
state and the growing-file source."""
