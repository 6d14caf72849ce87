"""General-purpose joins, windows and aggregations that handle data skew."""
