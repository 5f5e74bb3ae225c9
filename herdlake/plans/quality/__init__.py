"""Star schema quality checks: keys, nulls, referential integrity, grain and rate denominators."""
