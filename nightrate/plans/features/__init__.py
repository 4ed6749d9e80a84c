"""Feature engineering, exploration and screening for the price models."""
