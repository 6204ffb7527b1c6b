"""Structured Streaming jobs that keep report tables up to date as input arrives."""
