"""Additional analytics beyond the four report tables."""
