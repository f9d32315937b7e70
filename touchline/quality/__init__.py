"""Data quality checks that detect invalid pages and rows before they affect ratings."""
