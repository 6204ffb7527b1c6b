"""Idempotent writers: reruns overwrite previous output instead of appending to it."""
