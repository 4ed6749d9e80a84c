"""Generic DataFrame operators with no listing-specific logic."""
