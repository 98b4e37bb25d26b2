"""Structured Streaming forms: sources, carried state and idempotent sinks."""
