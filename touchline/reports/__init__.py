"""Rankings and reports for fantasy managers."""
