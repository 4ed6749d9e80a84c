"""Cleanse scraped rental listings and model their nightly price on Apache Spark."""

__version__ = "0.1.0"
