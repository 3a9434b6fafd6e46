"""Jobs that build and maintain the data lake: landing, cleaning, aggregating and merging."""
