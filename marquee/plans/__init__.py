"""Batch analyses.  Each function takes DataFrames of the tables and returns a DataFrame; none collects."""
