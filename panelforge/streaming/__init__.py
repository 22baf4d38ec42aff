"""Structured Streaming jobs that keep the current tables and the panel up to date as files land."""
