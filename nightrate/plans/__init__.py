"""Batch jobs for listings, grouped by pipeline stage."""
