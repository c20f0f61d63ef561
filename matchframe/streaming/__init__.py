"""Structured Streaming jobs that keep the store and derived tables current as files land."""
