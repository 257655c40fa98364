"""DataFrame operators. Each takes and returns DataFrames; anything learned from
data has a fit step that returns small tables and an apply step that only joins
and projects, so batch training, batch scoring and stream scoring share code."""
