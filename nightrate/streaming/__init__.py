"""Structured Streaming jobs for incoming CSV exports and the scrape feed."""
