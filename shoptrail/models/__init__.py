"""Models that are fitted with Spark aggregations and evaluated on held-out data."""
