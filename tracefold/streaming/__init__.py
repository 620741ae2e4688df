"""Structured Streaming jobs over landed lines, listings and the packet store."""
