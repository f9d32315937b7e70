"""Pipelines that write several tables in dependency order or update them in place."""
