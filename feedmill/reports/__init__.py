"""Reports over the feeds and tables. Each takes DataFrames and returns a DataFrame."""
