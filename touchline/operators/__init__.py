"""General-purpose, skew-resistant operators that avoid sending an oversized group to one task."""
