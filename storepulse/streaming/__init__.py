"""Structured Streaming jobs: the cooldown, live pick rates and the live monitor."""
