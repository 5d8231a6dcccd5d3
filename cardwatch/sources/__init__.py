"""cardwatch.sources."""
