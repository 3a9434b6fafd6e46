"""Reports on the lake's tables. Each takes DataFrames and returns a DataFrame."""
