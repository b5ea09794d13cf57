"""Structured Streaming jobs that process files landing in an inbox directory."""
