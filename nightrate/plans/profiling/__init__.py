"""Column profiling for the raw listings."""
