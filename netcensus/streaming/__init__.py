"""Structured Streaming jobs that process the individual reports arriving between dumps."""
