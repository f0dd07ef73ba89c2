"""Structured Streaming jobs for incoming files and change messages."""
