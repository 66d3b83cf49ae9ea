"""Output sinks: versioned tables, named CSV files and the cluster's shared scratch directory."""
