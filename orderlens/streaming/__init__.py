"""Structured Streaming jobs that keep results current while raw rows keep arriving."""
