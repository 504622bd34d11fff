"""Batch jobs that take paths or DataFrames and publish their outputs."""
