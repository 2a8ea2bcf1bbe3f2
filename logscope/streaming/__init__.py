"""Structured Streaming jobs: live error windows, running reports, quarantine."""
