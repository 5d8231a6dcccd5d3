"""cardwatch.functions."""
