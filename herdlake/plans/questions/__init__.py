"""Star schema queries for recurring public health questions."""
