"""Structured Streaming jobs for the live sensor feed and incoming extract files."""
