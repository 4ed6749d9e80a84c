"""Training, tuning, comparing and explaining the price models."""
