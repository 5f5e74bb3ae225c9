"""Readers and writers: raw tables, spreadsheet files, CSV and versioned output folders."""
