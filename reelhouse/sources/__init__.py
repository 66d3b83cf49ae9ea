"""Data sources: input tables, landing directories, and live or archived API responses."""
