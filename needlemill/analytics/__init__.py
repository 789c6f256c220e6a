"""Statistics and models built on pattern matches."""
