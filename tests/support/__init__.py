"""Test data and slow but simple reference implementations for validating the jobs."""
