"""Extraction audits and catalog analyses. Each report takes and returns DataFrames."""
