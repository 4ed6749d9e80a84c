"""Jobs that apply incremental scrapes to the stored tables and saved models."""
