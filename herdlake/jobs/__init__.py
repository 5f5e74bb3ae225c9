"""Batch jobs that read an input directory and publish tables."""
