"""Loading and validating uploaded CSV exports."""
