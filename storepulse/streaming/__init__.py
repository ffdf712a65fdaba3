"""Structured Streaming jobs that keep the sales tables current as rows arrive."""
