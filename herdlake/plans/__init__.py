"""The data model and the analyses, declared as DataFrames."""
