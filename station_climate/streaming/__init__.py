"""Structured Streaming jobs that keep results current as data lands."""
