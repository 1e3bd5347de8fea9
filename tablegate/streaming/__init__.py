"""Structured Streaming jobs over landing folders, with exactly-once sinks."""
