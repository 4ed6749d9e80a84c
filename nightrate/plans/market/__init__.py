"""Reports on prices, hosts and neighborhoods."""
