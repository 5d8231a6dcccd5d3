"""cardwatch.operators."""
