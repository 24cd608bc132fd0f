"""Structured Streaming jobs over landed price files."""
