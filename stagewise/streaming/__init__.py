"""Structured Streaming jobs that incrementally update tables from the stage log stream."""
