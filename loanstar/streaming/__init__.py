"""Structured Streaming jobs over staged loan rows and landing folders."""
