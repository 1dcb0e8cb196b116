"""Structured Streaming jobs: sources, sinks and the long-running alerters."""
