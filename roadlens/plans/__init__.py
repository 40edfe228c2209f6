"""Batch jobs and reports, each a function of DataFrames plus a job function
that reads an export folder, runs it and returns the result."""
