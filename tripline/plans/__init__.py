"""Pipelines and reports composed from the operators: each job reads the trip
tables from a data folder and returns a DataFrame (or the table it wrote, read back)."""
