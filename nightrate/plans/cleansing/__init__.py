"""Jobs that cast, impute and filter raw listings to produce the input table for modeling."""
