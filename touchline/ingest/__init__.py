"""Ingest the crawl archive into typed tables."""
