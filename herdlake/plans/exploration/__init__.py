"""Exploratory data analysis: lightly cleaned DataFrames and the dataset for each chart."""
