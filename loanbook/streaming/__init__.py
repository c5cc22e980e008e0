"""Structured Streaming jobs that keep loan tables and counts current as versions and files arrive."""
