"""Core analytics: DataFrame transformations that process all builds at once."""
