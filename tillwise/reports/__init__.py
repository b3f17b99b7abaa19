"""Read-only reports and dashboard metrics. Each takes DataFrames and returns a DataFrame."""
