"""Data profiling for the raw sheets."""
