"""Structured Streaming jobs: incremental bronze and silver loads, the
catastrophe alert stream and periodic snapshot refreshes."""
