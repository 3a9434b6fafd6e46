"""Column expressions that parse, split, bucket and format values."""
