"""General-purpose DataFrame operators: data quality rules and skew-tolerant joins and windows."""
